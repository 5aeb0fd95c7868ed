"""The two insights and their per-station variants on a scenario built for the edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

import tables
from skywarden.plans import insights

AS_OF = "2024-01-24 12:00:00"


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    tables.golden_star(spark, root)
    return root


def by_id(df, col):
    return {r.station_id: r[col] for r in df.collect()}


def test_last_week_average_uses_closed_calendar_week(spark, star):
    got = by_id(insights.avg_temperature_last_week(spark, star, AS_OF), "avg_temperature")
    assert set(got) == {"ST001", "ST002", "ST003"}
    assert got["ST001"] == pytest.approx(70 / 3)
    assert got["ST002"] == -0.005
    assert got["ST003"] is None


def test_rounded_average_ties_go_away_from_zero(spark, star):
    got = by_id(insights.station_avg_temperature(spark, star, AS_OF), "avg_temperature")
    assert got == {"ST001": Decimal("23.33"), "ST002": Decimal("-0.01"), "ST003": None}


def test_wind_change_is_signed_and_bridges_nulls_inside_the_window(spark, star):
    got = by_id(insights.max_wind_speed_change(spark, star, AS_OF), "max_wind_speed_change")
    assert got == {"ST001": Decimal("7.50"), "ST002": Decimal("-3.00"), "ST005": Decimal("4.25")}
    one = by_id(insights.station_max_wind_speed_change(spark, star, AS_OF), "max_wind_speed_change")
    assert one == got


def test_null_name_is_kept(spark, star):
    rows = {r.station_id: r.station_name for r in insights.max_wind_speed_change(spark, star, AS_OF).collect()}
    assert rows["ST002"] is None


def test_insight_report_tells_missing_from_null(spark, star):
    rows = {r.station_id: r for r in insights.insight_report(spark, star, AS_OF).collect()}
    assert set(rows) == {"ST001", "ST002", "ST003", "ST004", "ST005", "st001"}
    assert (rows["ST003"].avg_found, rows["ST003"].avg_temperature) == (True, None)
    assert (rows["ST003"].wind_found, rows["ST003"].max_wind_speed_change) == (False, None)
    assert (rows["ST004"].avg_found, rows["ST004"].wind_found) == (False, False)
    assert (rows["st001"].avg_found, rows["st001"].wind_found) == (False, False)
    assert rows["ST005"].max_wind_speed_change == Decimal("4.25")


def test_station_insights_cover_every_station(spark, star):
    rows = {r.station_id: r for r in insights.station_insights(spark, star, AS_OF).collect()}
    assert len(rows) == 5
    assert rows["ST004"].avg_found is False and rows["ST004"].wind_found is False
    assert rows["ST001"].avg_temperature == Decimal("23.33")


def test_one_large_value_among_many_zeros_rounds_to_zero(spark, tmp_path):
    root = str(tmp_path)
    tables.write(spark, root, "dim_station", [(1, "ST001", "Alpha", None, None, None, None)])
    start = tables.ts("2024-01-15 00:00:00")
    import datetime as dt
    rows = [(1, start + dt.timedelta(seconds=i), Decimal("0.00"), None, None) for i in range(20_000)]
    rows.append((1, start + dt.timedelta(days=1), Decimal("100.00"), None, None))
    tables.write(spark, root, "fact_observation", rows)
    tables.write(spark, root, "load_requests", [(1, tables.ts("2024-01-24 11:00:00"), "ST001", "manual")])
    got = by_id(insights.station_avg_temperature(spark, root, AS_OF), "avg_temperature")
    assert got == {"ST001": Decimal("0.00")}


def test_top_stations_rank_ties_by_id(spark, star):
    rows = insights.wind_change_top_stations(spark, star, AS_OF).collect()
    assert [(r.rank, r.station_id) for r in rows] == [(1, "ST001"), (2, "ST005"), (3, "ST002")]


def test_rise_events_are_inclusive_of_the_threshold(spark, star):
    rows = insights.wind_rise_events(spark, star, AS_OF, threshold="7.50").collect()
    assert [(r.station_id, str(r.change)) for r in rows] == [("ST001", "7.50")]


def test_time_filters_reach_the_parquet_scan(spark, star):
    plan = insights.avg_temperature_last_week(spark, star, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(observation_timestamp), GreaterThanOrEqual(observation_timestamp" in plan


def test_no_python_evaluation_in_insight_plans(spark, star):
    for job in (insights.avg_temperature_last_week, insights.max_wind_speed_change, insights.insight_report):
        plan = job(spark, star, AS_OF)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
