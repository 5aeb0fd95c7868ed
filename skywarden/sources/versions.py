"""Tables that are replaced as a whole: each new version is a folder of its own.

A version counts once its write has finished, so a stop at any time leaves the
version before it in place. Old versions stay; they can be deleted by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; errors other than its absence are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_once(df: DataFrame, path: str) -> None:
    """Store ``df`` unless that was finished before.

    What a stopped write left stays and the rows are written beside it, so
    readers that can't bear repeated rows take distinct ones.
    """
    if not is_complete(df.sparkSession, path):
        df.write.mode("append").parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    names = [status.getPath().getName() for status in found]
    return sorted(int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit())


def has_version(spark: SparkSession, path: str) -> bool:
    return any(is_complete(spark, f"{path}/v{n}") for n in _versions(spark, path))


def latest_path(spark: SparkSession, path: str) -> str:
    """Folder of the last complete version, or ``path`` itself if the table has none."""
    complete = [n for n in _versions(spark, path) if is_complete(spark, f"{path}/v{n}")]
    return f"{path}/v{max(complete)}" if complete else path


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the table at ``path``."""
    return spark.read.parquet(latest_path(spark, path))


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Store ``df``, which may read the versions before, as the new version."""
    number = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.parquet(f"{path}/v{number}")
    return df.sparkSession.read.parquet(f"{path}/v{number}")
