"""Jobs that turn the stored readings into climate products: degree days and daily maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import numeric as nf
from ..functions import timefns as tf
from ..operators import grid
from ..operators.profiles import exact_zone
from ..session import use_utc
from ..sources import tables as src

TS = "observation_timestamp"
SAME_PLACE_KM = 0.001


def monthly_degree_days(spark: SparkSession, root: str, base: str = "18.00") -> DataFrame:
    """Heating and cooling degree days per station and month of its local calendar.

    A date's mean lies halfway between its lowest and highest temperature; the
    sums of its distance below and above ``base`` are exact. Dates without a
    temperature are left out.
    """
    use_utc(spark)
    zones = src.dim_station(spark, root).select("station_sk", "station_id", exact_zone("station_timezone").alias("_zone"))
    known = src.fact_observation(spark, root).where("temperature is not null").select("station_sk", TS, "temperature")
    local = known.join(zones, "station_sk").withColumn("_date", F.to_date(F.from_utc_timestamp(TS, F.col("_zone"))))
    # Twice the mean in hundredths is a whole number, so nothing is rounded.
    twice = nf.to_cents(F.min("temperature")) + nf.to_cents(F.max("temperature"))
    above = F.col("_twice") - 2 * nf.to_cents(F.lit(base).cast("decimal(5,2)"))
    days = local.groupBy("station_id", "_date").agg(twice.alias("_twice")).select("station_id", "_date", above.alias("_above"))

    def total(distance):
        return (F.sum(F.greatest(distance, F.lit(0))).cast("decimal(12,0)") * F.lit("0.005").cast("decimal(4,3)")).cast("decimal(12,3)")

    return (days.groupBy("station_id", F.trunc("_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), total(-F.col("_above")).alias("heating_degree_days"),
                 total(F.col("_above")).alias("cooling_degree_days")))


def daily_temperature_map(spark: SparkSession, root: str, radius: float = 100.0) -> DataFrame:
    """Temperature at every whole-degree grid point within ``radius`` km of a station, per UTC date.

    The stations' daily means count by the inverse square of their distance;
    stations within a metre of a point decide it alone. Grid points are looked up
    once per station, not once per day.
    """
    use_utc(spark)
    placed = (src.dim_station(spark, root).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .select("station_sk", F.col("latitude").cast("double"), F.col("longitude").cast("double")))
    points = grid.grid_points_near(placed, radius).select("station_sk", "grid_lat", "grid_lon", "distance_km")
    means = (src.fact_observation(spark, root).where("temperature is not null")
             .groupBy("station_sk", tf.utc_date(TS).alias("obs_date"))
             .agg((F.sum(nf.to_cents(F.col("temperature"))) / F.count(F.lit(1)) / 100).alias("_mean")))
    here = F.col("distance_km") <= SAME_PLACE_KM
    weight = F.when(~here, 1 / (F.col("distance_km") * F.col("distance_km")))
    return (means.join(points, "station_sk").groupBy("obs_date", F.col("grid_lat").alias("latitude"), F.col("grid_lon").alias("longitude"))
            .agg(F.count(F.lit(1)).alias("n_stations"), F.min("distance_km").alias("nearest_km"),
                 F.coalesce(F.avg(F.when(here, F.col("_mean"))), F.sum(weight * F.col("_mean")) / F.sum(weight)).alias("temperature")))
