"""Global prefix sums over a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def with_running_totals(rows: DataFrame, order: list[str], totals: dict[str, str | Column],
                        within: str | None = None) -> DataFrame:
    """Add, for each ``name: value`` of ``totals``, the sum of ``value`` over all earlier rows.

    Rows are ordered by the ``order`` columns, separately for each value of the
    column ``within`` if one is given. They are range-partitioned and stored
    once, so that range boundaries stay fixed. Each range then sums its own
    rows, and the totals of the ranges before it are added. Only the table of
    range totals (a row for each range and group) is summed across ranges.

    ``order`` should make rows distinct: rows equal in all of it always lie in
    one range. NULL values sort first and count as 0 in a sum. An empty table
    stays empty. ``_range`` is used as a working column.
    """
    groups = [within] if within else []
    values = {name: F.coalesce(F.expr(v) if isinstance(v, str) else v, F.lit(0)) for name, v in totals.items()}
    ranged = materialize(rows.sparkSession, rows.repartitionByRange(*groups, *order)
                         .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range", *groups).agg(*(F.sum(v).alias(name) for name, v in values.items()))
               .select(F.col("_range").alias("_of"), *(F.col(g).alias("_in") for g in groups),
                       *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in values)))
    match = F.col("_range") == F.col("_of")
    if within:
        match &= F.col(within).eqNullSafe(F.col("_in"))
    inside = (Window.partitionBy("_range", *groups).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(name)
                                  for name, v in values.items()))
    return (summed.join(offsets, match)
            .select(*rows.columns, *((F.col(name) + F.col(f"_{name}")).alias(name) for name in values)))
