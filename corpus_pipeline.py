"""From raw documents to a mixed, sharded training corpus, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywarden.llm.mixing import mixed_documents
from skywarden.llm.near_duplicates import link_near_duplicates
from skywarden.llm.phrase_index import find_phrases
from skywarden.llm.quality_rules import fit_quality_rules, judge_quality
from skywarden.llm.sharding import sharded_documents
from skywarden.llm.tables import corpus_table
from skywarden.session import materialize

SHARDS = 40


def packed(docs: DataFrame) -> DataFrame:
    """Id and text of each row, and the whole row in ``row``, where no other column's name can clash."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the base rule and the rules learned from ``labels``."""
    rules = fit_quality_rules(docs.select("doc_id", "text"), corpus_table(spark, root, "labels"))
    return judge_quality(packed(docs), rules).where("verdict.kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of its repeated rows.

    Documents are told apart by id and text, so those without an id, or with
    one that several texts share, are grouped like all others.
    """
    own = F.xxhash64("doc_id", "text")
    kept = link_near_duplicates(docs.select(own.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("own")).distinct()
    return docs.select(own.alias("own"), F.struct("*").alias("row")).join(kept, "own", "left_semi").dropDuplicates(["own"]).select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a ten-word phrase, or a whole shorter item, of ``benchmark``."""
    found = find_phrases(packed(docs), corpus_table(spark, root, "benchmark"))
    return found.where("overlap.n_hit = 0").select("row.*")


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents of each source, some twice, up to the source's target."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharded_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each is stored as Parquet and read again by the next."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return docs
