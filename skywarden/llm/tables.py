"""Access to the corpus tables below a root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"  # ASCII white space separates words; every other character belongs to one.


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``benchmark`` or ``labels``)."""
    return spark.read.parquet(table_path(root, name))


def fold(doc_id: Column, parts: int) -> Column:
    """Stable fold of a document, 0 to ``parts - 1``, from its id alone (NULL id: NULL)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def word_count(text: Column) -> Column:
    """Number of white-space separated words; NULL text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")
