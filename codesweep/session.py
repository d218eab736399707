"""Session helpers: a configured SparkSession and a reliable place for checkpoints.

Iterative fits run one Spark job per update over the same modelling table, so
that table is materialised once.  Materialisation goes to the checkpoint folder
named by ``spark.checkpoint.dir`` (shared storage on a cluster), so a lost
executor never forces the whole preparation to be recomputed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "codesweep",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library's plans assume.

    AQE re-plans shuffles at run time (coalescing small partitions and
    splitting skewed ones); timestamps are read in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder and return it.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder; on a cluster the
    setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running iterative fits")
        configured = tempfile.mkdtemp(prefix="codesweep-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return configured


@contextmanager
def compiled_code(spark: SparkSession) -> Iterator[None]:
    """Run jobs over wide tables in code that the Java machine compiles.

    It only interprets methods above 8000 bytes.  Spark's default lets one method
    handle all columns of a row, which is several times slower on wide rows.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint and keep it cached.

    Used before loops that scan the same rows many times.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    with compiled_code(df.sparkSession):
        saved = staged.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    staged.unpersist()
    return saved


def cached(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and return a scan of it.

    For rows that several steps of one computation read.  Each call computes
    them anew, so a changed input is seen, and nothing stays in memory.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex[:12]}"
    with compiled_code(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
