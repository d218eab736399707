"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the raw tables registered as views
under their own names.  The test suite runs them next to the Spark queries of
the same name and compares the rows; they are checks, never used to compute.
"""

# Current sheet per respondent, usable labels, and the seeded train/eval split.
_LABELLED = """
WITH typed AS (
  SELECT resp_id, nullif(COLUMNS(* EXCLUDE (resp_id, received_at)), 'NaN'::DOUBLE), received_at
  FROM responses),
d AS (SELECT DISTINCT * FROM typed),
l AS (SELECT *, max(received_at) OVER (PARTITION BY resp_id) AS _mx FROM d),
l2 AS (SELECT * EXCLUDE (_mx) FROM l WHERE received_at = _mx),
cur AS (SELECT * FROM l2 WHERE resp_id IN
          (SELECT resp_id FROM l2 GROUP BY resp_id HAVING count(*) = 1)),
lab AS (SELECT resp_id, min(label) AS label FROM outcomes GROUP BY resp_id
        HAVING count(*) = count(label) AND min(label) = max(label) AND min(label) IN (-1, 1)),
labelled AS (SELECT c.*, l.label, CAST((l.label + 1) / 2 AS INTEGER) AS y
             FROM cur c JOIN lab l USING (resp_id)),
hashed AS (SELECT *, CAST('0x' || substr(md5('0:eval:' || CAST(resp_id AS VARCHAR)), 1, 15)
                          AS BIGINT) AS _h FROM labelled),
ranked AS (SELECT *, row_number() OVER (ORDER BY _h, resp_id) - 1 AS pos,
                  count(*) OVER () AS _n FROM hashed),
split AS (SELECT * EXCLUDE (_h, _n),
                 CASE WHEN pos < floor(_n * 0.9::DOUBLE) THEN 'train' ELSE 'eval' END AS split
          FROM ranked),
design AS (SELECT resp_id, split, pos, y, CASE WHEN y = 1 THEN 4.0 ELSE 1.0 END AS weight,
                  1.0 AS c, genhlth, sleptim1, ageg5yr
           FROM split
           WHERE genhlth BETWEEN 1 AND 5 AND sleptim1 BETWEEN 1 AND 24
             AND ageg5yr BETWEEN 1 AND 13)
"""

TRAIN_EVAL_SPLIT = _LABELLED + "SELECT resp_id, pos, split FROM split"

ATTACH_LABELS = _LABELLED + "SELECT resp_id, label, y FROM labelled"

REMAP_LABELS = _LABELLED + "SELECT resp_id, y, 2 * y - 1 AS back FROM labelled"

CLASS_WEIGHTS = _LABELLED + """
SELECT resp_id, y, CASE WHEN y = 1 THEN 4.0 ELSE 1.0 END AS weight FROM labelled"""

SEEDED_SHUFFLE = _LABELLED + """
SELECT resp_id, row_number() OVER (
  ORDER BY CAST('0x' || substr(md5('0:shuffle:' || CAST(resp_id AS VARCHAR)), 1, 15) AS BIGINT),
           resp_id) - 1 AS pos
FROM labelled"""

HOLDOUT_SPLIT = _LABELLED + """,
tr AS (SELECT resp_id, row_number() OVER (
          ORDER BY CAST('0x' || substr(md5('0:holdout:' || CAST(resp_id AS VARCHAR)), 1, 15)
                        AS BIGINT), resp_id) - 1 AS pos,
          count(*) OVER () AS _m
       FROM split WHERE split = 'train')
SELECT resp_id, pos,
       CASE WHEN pos < floor(_m * 0.2::DOUBLE) THEN 'validation' ELSE 'fit' END AS role
FROM tr"""

FOLDS_ROUND_ROBIN = _LABELLED + """
SELECT resp_id, CAST((row_number() OVER (
  ORDER BY CAST('0x' || substr(md5('0:folds:' || CAST(resp_id AS VARCHAR)), 1, 15) AS BIGINT),
           resp_id) - 1) % 5 AS INTEGER) AS fold
FROM split WHERE split = 'train'"""

SYSTEMATIC_SAMPLE = _LABELLED + """,
r AS (SELECT resp_id, y, row_number() OVER (ORDER BY resp_id) - 1 AS rk FROM labelled)
SELECT resp_id, y FROM r WHERE rk % 50 = 0"""

ACCURACY = _LABELLED + """
SELECT split, count(*) AS n,
       avg(CASE WHEN (CASE WHEN genhlth >= 4 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM split WHERE genhlth IS NOT NULL GROUP BY split"""

F1_SCORE = _LABELLED + """,
p AS (SELECT split, y, CASE WHEN genhlth >= 4 THEN 1 ELSE 0 END AS p
      FROM split WHERE genhlth IS NOT NULL),
c AS (SELECT split, count(*) AS n,
             count(*) FILTER (WHERE p = 1 AND y = 1) AS tp,
             count(*) FILTER (WHERE p = 1 AND y <> 1) AS fp,
             count(*) FILTER (WHERE p <> 1 AND y = 1) AS fn
      FROM p GROUP BY split)
SELECT split, n, tp, fp, fn,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c"""

WEIGHTED_GRAM = _LABELLED + """,
t AS (SELECT * FROM design WHERE split = 'train'),
cells AS (
  SELECT r.name AS row_feature, k.name AS col_feature,
         sum(t.weight * r.v * k.v) AS value
  FROM t,
       LATERAL (VALUES ('c', t.c), ('genhlth', t.genhlth), ('sleptim1', t.sleptim1),
                       ('ageg5yr', t.ageg5yr)) AS r(name, v),
       LATERAL (VALUES ('c', t.c), ('genhlth', t.genhlth), ('sleptim1', t.sleptim1),
                       ('ageg5yr', t.ageg5yr), ('y', CAST(t.y AS DOUBLE))) AS k(name, v)
  GROUP BY 1, 2)
SELECT row_feature, col_feature, value FROM cells"""

MSE_LOSS = _LABELLED + """
SELECT count(*) AS n,
       avg(power(y - (0.5 * c + 0.1 * genhlth + 0.01 * sleptim1 + 0.02 * ageg5yr), 2)) / 2
         AS loss
FROM design WHERE split = 'train'"""

MSE_GRADIENT = _LABELLED + """,
t AS (SELECT *, y - (0.5 * c + 0.1 * genhlth + 0.01 * sleptim1 + 0.02 * ageg5yr) AS r
      FROM design WHERE split = 'train')
SELECT 'c' AS feature, -sum(r * c) / count(*) AS value FROM t
UNION ALL SELECT 'genhlth', -sum(r * genhlth) / count(*) FROM t
UNION ALL SELECT 'sleptim1', -sum(r * sleptim1) / count(*) FROM t
UNION ALL SELECT 'ageg5yr', -sum(r * ageg5yr) / count(*) FROM t"""

LOGISTIC_LOSS = _LABELLED + """,
t AS (SELECT *, -3 * c + 0.3 * genhlth - 0.05 * sleptim1 + 0.05 * ageg5yr AS z
      FROM design WHERE split = 'train')
SELECT sum(weight * (ln(1 + exp(z)) - y * z)) / sum(weight)
       + 0.01 * (9 + 0.09 + 0.0025 + 0.0025) AS loss
FROM t"""

LOGISTIC_GRADIENT = _LABELLED + """,
t AS (SELECT *, weight * (1 / (1 + exp(-(-3 * c + 0.3 * genhlth - 0.05 * sleptim1
                                          + 0.05 * ageg5yr))) - y) AS r
      FROM design WHERE split = 'train')
SELECT 'c' AS feature, sum(r * c) / sum(weight) + 2 * 0.01 * -3 AS value FROM t
UNION ALL SELECT 'genhlth', sum(r * genhlth) / sum(weight) + 2 * 0.01 * 0.3 FROM t
UNION ALL SELECT 'sleptim1', sum(r * sleptim1) / sum(weight) + 2 * 0.01 * -0.05 FROM t
UNION ALL SELECT 'ageg5yr', sum(r * ageg5yr) / sum(weight) + 2 * 0.01 * 0.05 FROM t"""

_SCORE_CURRENT = """
WITH typed AS (
  SELECT resp_id, nullif(COLUMNS(* EXCLUDE (resp_id, received_at)), 'NaN'::DOUBLE), received_at
  FROM score_requests),
d AS (SELECT DISTINCT * FROM typed),
l AS (SELECT *, max(received_at) OVER (PARTITION BY resp_id) AS _mx FROM d),
l2 AS (SELECT * EXCLUDE (_mx) FROM l WHERE received_at = _mx),
cur AS (SELECT * FROM l2 WHERE resp_id IN
          (SELECT resp_id FROM l2 GROUP BY resp_id HAVING count(*) = 1)),
sd AS (SELECT resp_id, 1.0 AS c, genhlth, sleptim1, ageg5yr FROM cur
       WHERE genhlth BETWEEN 1 AND 5 AND sleptim1 BETWEEN 1 AND 24
         AND ageg5yr BETWEEN 1 AND 13)
"""

INGEST_SCORE_REQUESTS = _SCORE_CURRENT + "SELECT * FROM cur"

PREDICT_RIDGE = _SCORE_CURRENT + """,
z AS (SELECT resp_id, 0.5 * c + 0.1 * genhlth + 0.01 * sleptim1 + 0.02 * ageg5yr AS z FROM sd)
SELECT resp_id, z, CASE WHEN z > 0.5 THEN 1 ELSE 0 END AS prediction FROM z"""

PREDICT_PROBABILITY = _SCORE_CURRENT + """,
z AS (SELECT resp_id, greatest(least(-3 * c + 0.3 * genhlth - 0.05 * sleptim1
                                     + 0.05 * ageg5yr, 50), -50) AS z FROM sd)
SELECT resp_id, 1 / (1 + exp(-z)) AS probability FROM z"""

PREDICT_LOGISTIC = _SCORE_CURRENT + """,
z AS (SELECT resp_id, -3 * c + 0.3 * genhlth - 0.05 * sleptim1 + 0.05 * ageg5yr AS z FROM sd)
SELECT resp_id, CASE WHEN 1 / (1 + exp(-z)) > 0.5 THEN 1 ELSE 0 END AS prediction FROM z"""

PREDICT_SVM = _SCORE_CURRENT + """,
z AS (SELECT resp_id, -1 * c + 0.3 * genhlth - 0.02 * sleptim1 + 0.05 * ageg5yr AS z FROM sd)
SELECT resp_id, CASE WHEN z > 0 THEN 1 ELSE 0 END AS prediction FROM z"""

INGEST_RAW = _LABELLED + "SELECT * FROM cur"

SCAN_FEATURES_CSV = """
SELECT resp_id, nullif(COLUMNS(* EXCLUDE (resp_id, received_at)), 'NaN'::DOUBLE)
FROM responses"""

SCAN_LABELS_CSV = "SELECT CAST(resp_id AS BIGINT) AS resp_id, CAST(label AS INTEGER) AS label " \
                  "FROM outcomes"

SCAN_CODEBOOK = "SELECT DISTINCT var_name, code, description FROM codebook"

VALIDATE_TRAINING_DATA = _LABELLED + """,
j AS (SELECT c.resp_id, c.bmi5, c.genhlth, c.sleptim1, o.label
      FROM cur c LEFT JOIN outcomes o USING (resp_id))
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE bmi5 IS NULL OR genhlth IS NULL OR sleptim1 IS NULL)
         AS n_missing_feature,
       count(*) FILTER (WHERE label IS NULL) AS n_missing_label,
       count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (-1, 1)) AS n_bad_label,
       count(*) - count(DISTINCT resp_id) AS n_repeated_ids,
       (count(*) FILTER (WHERE bmi5 IS NULL OR genhlth IS NULL OR sleptim1 IS NULL) = 0
        AND count(*) FILTER (WHERE label IS NULL) = 0
        AND count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (-1, 1)) = 0
        AND count(*) - count(DISTINCT resp_id) = 0) AS ok
FROM j"""

BEST_HYPERPARAMS = """
WITH d AS (SELECT DISTINCT * FROM sweep_results),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, variant, model
                                   ORDER BY val_score DESC NULLS LAST, candidate) AS rk
      FROM d)
SELECT run_id, variant, model, candidate, val_score, eval_score FROM r WHERE rk = 1"""

BEST_COMBINATION = BEST_HYPERPARAMS.replace(
    "SELECT run_id, variant, model, candidate, val_score, eval_score FROM r WHERE rk = 1", """,
w AS (SELECT * FROM r WHERE rk = 1),
v AS (SELECT *, row_number() OVER (PARTITION BY run_id, variant
                                   ORDER BY val_score DESC NULLS LAST, model_ord) AS vk FROM w),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id
                                   ORDER BY val_score DESC NULLS LAST, variant_ord) AS bk
      FROM v WHERE vk = 1)
SELECT run_id, variant, model, candidate, val_score FROM b WHERE bk = 1""")

SCORE_SUMMARY = BEST_HYPERPARAMS.replace(
    "SELECT run_id, variant, model, candidate, val_score, eval_score FROM r WHERE rk = 1", """
SELECT variant, model, count(*) AS n_runs, round_even(avg(eval_score), 3) AS mean,
       round_even(stddev_pop(eval_score), 3) AS std
FROM r WHERE rk = 1 AND eval_score IS NOT NULL GROUP BY variant, model""")

SCAN_RUN_RESULTS = BEST_HYPERPARAMS.replace(
    "SELECT run_id, variant, model, candidate, val_score, eval_score FROM r WHERE rk = 1", """
SELECT run_id, variant, model, candidate, eval_score FROM r
WHERE rk = 1 AND run_id IN (SELECT run_id FROM sweep_results WHERE init_state = 0)""")

SCORE_GRID = """
WITH d AS (SELECT DISTINCT * FROM sweep_results WHERE model = 'ridge'),
p AS (SELECT val_score,
             CAST(list_filter(params, lambda x: x.name = 'reg_mul')[1].value AS DOUBLE) AS reg_mul,
             CAST(list_filter(params, lambda x: x.name = 'pos_weight')[1].value AS DOUBLE)
               AS pos_weight
      FROM d)
SELECT reg_mul, pos_weight, count(val_score) AS n, avg(val_score) AS mean_val_score
FROM p GROUP BY reg_mul, pos_weight"""

_HISTORY = """
WITH d AS (SELECT DISTINCT * FROM train_history),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, variant, step, split
                                   ORDER BY logged_at DESC, loss ASC NULLS LAST) AS rk FROM d),
clean AS (SELECT * EXCLUDE (rk) FROM r WHERE rk = 1)
"""

CLEAN_TRAIN_HISTORY = _HISTORY + """
SELECT run_id, variant, step, epoch, split, loss, f1, elapsed_s, logged_at, w FROM clean"""

HISTORY_BEST_STEP = _HISTORY + """,
b AS (SELECT run_id, variant, split, arg_min(step, (loss, step)) AS best_step,
             min(loss) AS best_loss
      FROM clean WHERE NOT isnan(loss) GROUP BY ALL),
l AS (SELECT run_id, variant, split, max(step) AS last_step FROM clean GROUP BY ALL),
lf AS (SELECT c.run_id, c.variant, c.split, c.f1 AS last_f1
       FROM clean c JOIN l USING (run_id, variant, split) WHERE c.step = l.last_step)
SELECT l.run_id, l.variant, l.split, b.best_step, b.best_loss, l.last_step, lf.last_f1
FROM l LEFT JOIN b USING (run_id, variant, split) JOIN lf USING (run_id, variant, split)"""

HISTORY_GAPS = """
WITH g AS (SELECT run_id, variant, split, max(step) AS mx FROM train_history GROUP BY ALL),
s AS (SELECT run_id, variant, split, CAST(unnest(range(0, mx + 1)) AS INTEGER) AS step FROM g)
SELECT s.run_id, s.variant, s.split, s.step FROM s
WHERE NOT EXISTS (SELECT 1 FROM train_history t WHERE t.run_id = s.run_id
                  AND t.variant = s.variant AND t.split = s.split AND t.step = s.step)"""

CLASSIFY_CODEBOOK = r"""
WITH d AS (SELECT DISTINCT var_name, code, description FROM codebook),
a AS (SELECT var_name, regexp_replace(code, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code,
             regexp_replace(description, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS t FROM d),
r AS (SELECT var_name, code,
             CASE WHEN starts_with(t, 'None') OR starts_with(t, 'Not at any time')
                       OR starts_with(t, 'Never') THEN 'zero'
                  WHEN contains(t, 'Refused') OR contains(t, 'Don''t know') THEN 'missing'
             END AS action
      FROM a)
SELECT var_name, CAST(code AS DOUBLE) AS code,
       CASE WHEN bool_or(action = 'zero') THEN 'zero' ELSE 'missing' END AS action
FROM r WHERE action IS NOT NULL AND regexp_full_match(code, '[+-]?[0-9]+')
GROUP BY var_name, CAST(code AS DOUBLE)"""

HYPERPARAMETER_GRIDS = """
WITH r AS (SELECT row_number() OVER () AS id, model, params,
                  CASE WHEN NOT isnan(val_score) THEN val_score END AS score
           FROM (SELECT DISTINCT * FROM sweep_results)),
e AS (SELECT id, model, score, unnest(params) AS p FROM r),
v AS (SELECT id, model, score, p.name AS name, TRY_CAST(p.value AS DOUBLE) AS value FROM e),
usable AS (SELECT id FROM v GROUP BY id
           HAVING count(*) = count(DISTINCT name) AND count(*) = count(value))
SELECT a.model, a.name AS x_name, a.value AS x_value, b.name AS y_name, b.value AS y_value,
       count(a.score) AS n, avg(a.score) AS mean_val_score
FROM v a JOIN v b ON a.id = b.id AND a.name < b.name JOIN usable u ON a.id = u.id
GROUP BY ALL
"""
