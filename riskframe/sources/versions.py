"""Folders that readers see whole or not at all.

A table, model or batch is stored under a name. Each attempt to write it gets
a folder of its own, and an entry in the ``_finished`` list when all its files
are there. Readers follow the list: they never see a half-written folder, and
the last finished version stays readable while the next one is written or
after it has failed. Nothing is overwritten or removed. One writer at a time
may write a name.

All paths may be on any Hadoop file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

FINISHED = "_finished"


def _path(spark: SparkSession, path: str):
    """The file system of a path, and the path on it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _path(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _path(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    files, place = _path(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []


@contextmanager
def new_version(spark: SparkSession, target: str, name: str) -> Iterator[str]:
    """A new folder under ``target`` for one attempt to write ``name``; it counts once the block ends without an error."""
    begun = [int(found.split("=")[1]) for found in names_in(spark, f"{target}/{name}") if found.startswith("attempt=")]
    attempt = max(begun, default=0) + 1
    folder = f"{target}/{name}/attempt={attempt}"
    yield folder
    files, entry = _path(spark, f"{target}/{FINISHED}/{name}.{attempt}")
    files.create(entry, False).close()


def finished_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """The newest finished folder of each name under ``target``."""
    newest: dict[str, int] = {}
    for entry in names_in(spark, f"{target}/{FINISHED}"):
        name, _, attempt = entry.rpartition(".")
        if attempt.isdigit():
            newest[name] = max(newest.get(name, 0), int(attempt))
    return {name: f"{target}/{name}/attempt={attempt}" for name, attempt in newest.items()}
