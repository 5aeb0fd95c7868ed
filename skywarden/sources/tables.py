"""Declared-schema access to the stored and landed tables.

A table lives below a root folder either as ``<root>/<name>.parquet`` (one file
or folder) or as ``<root>/<name>/``, which may hold versions; or ``root`` is a store. Reads always pass the declared schema so
types never depend on inference, and filters and projections applied later
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from .store import has_table, read_stored
from .versions import latest_path, path_exists


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    spark = SparkSession.active()
    return candidate if path_exists(spark, candidate) else latest_path(spark, f"{root}/{name}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored or landed table with its declared schema."""
    if has_table(spark, root, name):
        return read_stored(spark, root, name, schemas.TABLES[name])
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_station")


def fact_observation(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """Stored readings, optionally limited to instants in ``[since, until]``.

    When the table is laid out by UTC date (an ``obs_date`` partition
    column), the bounds also become partition filters, so only the folders of
    the days involved are listed and read. The bounds are timestamp Columns.
    """
    from pyspark.sql import functions as F

    from ..functions.timefns import utc_date
    df = read_table(spark, root, "fact_observation")
    if "obs_date" not in df.columns:
        return df
    if since is not None:
        df = df.where(F.col("obs_date") >= utc_date(since))
    if until is not None:
        df = df.where(F.col("obs_date") <= utc_date(until))
    return df.select(*schemas.FACT_OBSERVATION.fieldNames())


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_requests")


def station_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_payloads")


def observation_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed observation responses, spread over the cluster for parsing.

    Decoding the bodies is the CPU-heavy step of every landing job. A landing
    that arrives as a few large files scans in fewer partitions than there
    are cores, so it is spread round-robin first; a landing that already
    scans in enough partitions is left as it is.
    """
    df = read_table(spark, root, "observation_payloads")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a stream of files, with its declared schema.

    A table stored as a folder is streamed file by file as files arrive; a
    table stored as one ``<name>.parquet`` file is picked out of ``root``
    with a file-name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return reader.parquet(path)
