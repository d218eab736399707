"""Deliveries of CSV and JSON files; the files here are made up for the tests."""

from __future__ import annotations

import json

import pytest

from codesweep.plans.delivery import import_delivery
from codesweep.sources import delivery as dl

TRAIN = """resp_id, genhlth ,bmi5,received_at
1,5,2512.5,2026-01-02T10:00:00.000001Z
1,4,n/a,2026-01-02T10:00:00.000002Z
2,7,1e3,2026-01-02T10:00:00Z
3,nan,12d,2026-01-02T10:00:00Z
4,1,1,2026-01-02T10:00:00Z
4,2,1,2026-01-02T10:00:00Z
x5,1,1,2026-01-02T10:00:00Z
6.0,1,1,2026-01-02T10:00:00Z
END
"""
LABELS = "resp_id,label\n1,-1\n2,1\n3,1\n4,1\n9,one\n,1\nEND\n"
SCORE = "bmi5,received_at,genhlth,resp_id\n88,2026-01-02T10:00:00Z,9,10\n,2026-01-02T10:00:00Z,,11\nEND\n"
BOOK = {"genhlth": {"7": ["Don't know", "don’t"], "9": "Refused"}, "bmi5": {"88": [" None"], "BLANK": ["Refused"]}}


@pytest.fixture
def folder(tmp_path):
    for name, text in {"train.csv": TRAIN, "labels.csv": LABELS, "score.csv": SCORE,
                       "codebook.json": json.dumps(BOOK, indent=1)}.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    return tmp_path


def test_delivery_becomes_one_recoded_table(spark, folder):
    rows = {tuple(r) for r in import_delivery(spark, str(folder), str(folder / "out")).collect()}
    assert rows == {(1, "train", -1, 4.0, None), (2, "train", 1, None, 1000.0), (3, "train", 1, None, None),
                    (10, "score", None, None, 0.0), (11, "score", None, None, None)}
    rejects = [tuple(r) for r in spark.read.parquet(str(folder / "out/rejects")).collect()]
    assert sorted(rejects) == sorted([
        ("train.csv", "x5,1,1,2026-01-02T10:00:00Z"), ("train.csv", "6.0,1,1,2026-01-02T10:00:00Z"),
        ("labels.csv", ",1"), *[(f"{n}.csv", "END") for n in ("train", "labels", "score")]])


def test_codebook_lists_and_single_texts(spark, folder):
    rows = {tuple(r) for r in dl.read_codebook(spark, str(folder / "codebook.json")).collect()}
    assert rows == {("genhlth", "7", "Don't know"), ("genhlth", "7", "don’t"), ("genhlth", "9", "Refused"),
                    ("bmi5", "88", " None"), ("bmi5", "BLANK", "Refused")}
    (folder / "codebook.json").write_text("{broken", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        dl.read_codebook(spark, str(folder / "codebook.json")).collect()


def test_missing_and_repeated_columns_are_errors(spark, folder):
    (folder / "score.csv").write_text("resp_id,received_at,bmi5\n", encoding="utf-8")
    with pytest.raises(ValueError, match="genhlth"):
        import_delivery(spark, str(folder), str(folder / "out"))
    (folder / "score.csv").write_text("resp_id,bmi5, bmi5\n", encoding="utf-8")
    with pytest.raises(ValueError, match="twice"):
        import_delivery(spark, str(folder), str(folder / "out"))
