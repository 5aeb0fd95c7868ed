"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``), one root for each component.

    Each step points every node at its least neighbour (or itself) and joins
    the groups this makes, so at least half of the nodes go. Steps are stored;
    their pointers are followed from the last step back to the first. A node
    with many links is summed up before any shuffle.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges")
    steps = []
    while True:
        steps.append(materialize(spark, edges.groupBy(F.col("a").alias("node"))
                                 .agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root")), "roots"))
        of_a, of_b = (steps[-1].select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        edges = materialize(spark, edges.join(of_a, "a").join(of_b, "b").where("root_a != root_b")
                            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            break
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("group"), F.col("root").alias("last"))
        step = steps.pop()
        roots = step.join(later, step["root"] == later["group"], "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
