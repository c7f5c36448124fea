"""Tables published in versions under one folder.

``<root>/version=N/`` holds the tables of publication N.  An empty file marks it as done; creating that file is the single
step by which readers switch to it.  A publication that fails leaves no mark, so readers stay with the version before, and
nothing of an older version is ever changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

_STARTED = "_STARTED"
_DONE = "_DONE"


def _files(spark: SparkSession, root: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, root: str, mark: str) -> list[int]:
    path, files = _files(spark, root)
    if not files.exists(path):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(path)]
    return sorted(int(name[8:]) for name in names if name.startswith("version=") and files.exists(_files(spark, f"{root}/{name}/{mark}")[0]))


def versions(spark: SparkSession, root: str) -> list[int]:
    """The finished versions under ``root``, oldest first; the last one is current."""
    return _numbers(spark, root, _DONE)


def publish_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> int:
    """Let ``write`` fill the folder of a new version, then make it the current one.  Returns its number.

    Publishers that run at the same time get numbers of their own.
    """
    number = max(_numbers(spark, root, _STARTED), default=0) + 1
    while True:
        path, files = _files(spark, f"{root}/version={number}/{_STARTED}")
        if files.createNewFile(path):
            break
        number += 1
    write(f"{root}/version={number}")
    path, files = _files(spark, f"{root}/version={number}/{_DONE}")
    files.createNewFile(path)
    return number


def publish_tables(spark: SparkSession, root: str, tables: Iterable[tuple[str, DataFrame]]) -> int:
    """Publish named tables together as one version."""
    def write(folder: str) -> None:
        for name, table in tables:
            table.write.parquet(f"{folder}/{name}")
    return publish_version(spark, root, write)


def version_folder(spark: SparkSession, root: str, version: int | None = None) -> str:
    """The folder of a finished version, by default the current one; ``LookupError`` if there is none."""
    found = versions(spark, root)
    if not found or version not in (None, *found):
        raise LookupError(f"no version {version or ''} under {root}")
    return f"{root}/version={version or found[-1]}"
