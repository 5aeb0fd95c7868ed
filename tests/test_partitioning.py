"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from skywarden.plans import history, ingest, insights


@pytest.mark.parametrize("job", [insights.max_wind_speed_change, insights.station_avg_temperature,
                                 ingest.load_stations, ingest.load_observations,
                                 history.daily_max_wind_change_history])
def test_same_rows_for_any_shuffle_partition_count(spark, data_dir, job):
    root = f"{data_dir}/odd"
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(tuple(r) for r in job(spark, root).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]
