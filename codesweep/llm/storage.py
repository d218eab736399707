"""Intermediate tables and output files in the cluster's shared folder.

Intermediate results are Parquet tables below ``spark.checkpoint.dir``, so a
lost executor costs only its running tasks.  Binary output files are written by
tasks under temporary names; only the names that the finished job reports are
moved to their final place, so a task that ran twice leaves one file.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from codesweep.session import ensure_checkpoint_dir

TEMPORARY = "_temporary"


def new_folder(spark: SparkSession, name: str) -> str:
    """Name of a fresh folder below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared table and return a scan of it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class OutputFile:
    """A binary file written under a temporary name that no other attempt uses."""

    def __init__(self, folder: str, name: str):
        self.system, root = fs.FileSystem.from_uri(folder)
        self.temporary = posixpath.join(root, TEMPORARY, f"{uuid.uuid4().hex}-{name}")
        self.name = name
        self.system.create_dir(posixpath.dirname(self.temporary), recursive=True)
        self.stream = self.system.open_output_stream(self.temporary)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        self.stream.close()


def open_input(folder: str, name: str):
    system, root = fs.FileSystem.from_uri(folder)
    return system.open_input_stream(posixpath.join(root, name))


def spread(files: DataFrame) -> DataFrame:
    """Deal the rows of a manifest over as many tasks as there are files.

    A stated number of partitions stays as it is; Spark would merge others,
    whose rows are few and small, into one task that reads every file.
    """
    return files.repartition(max(1, files.count()))


def commit(written: DataFrame, folder: str) -> DataFrame:
    """Move finished files to their names and return the manifest, one row per file.

    ``written`` has at least the columns ``temporary`` and ``name``.  It is
    evaluated once; the manifest lies beside the files in ``_manifest``.
    A repeated move finds the file in place and changes nothing.
    """
    finished = stored(written, "finished-files")

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch["temporary"], batch["name"]):
                target = posixpath.join(root, name)
                if system.get_file_info(temporary).type != fs.FileType.NotFound:
                    system.move(temporary, target)
                elif system.get_file_info(target).type == fs.FileType.NotFound:
                    raise FileNotFoundError(f"{name}: neither temporary nor final file exists")
            yield batch

    path = f"{folder}/_manifest"
    finished.mapInPandas(move, finished.schema).drop("temporary").write.parquet(path)
    return finished.sparkSession.read.schema(finished.drop("temporary").schema).parquet(path)
