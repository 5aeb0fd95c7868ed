"""Small stored tables built by the tests, written where the jobs read them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skywarden import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def dec(text):
    return None if text in (None, "") else Decimal(text)


def write(spark, root: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def golden_star(spark, root: str) -> None:
    """Five stations and the readings of the insight scenario (all times UTC)."""
    write(spark, root, "dim_station", [
        (1, "ST001", "Alpha", None, None, None, None),
        (2, "ST002", None, None, None, None, None),
        (3, "ST003", "Gamma", None, None, None, None),
        (4, "ST004", "Delta", None, None, None, None),
        (5, "ST005", "Echo", None, None, None, None),
    ])
    readings = [
        (1, "2024-01-14 23:59:59", "99.00", "1.00"), (1, "2024-01-15 00:00:00", "10.00", "2.00"),
        (1, "2024-01-17 11:59:59", "", "0.00"), (1, "2024-01-17 12:00:00", "20.00", "50.00"),
        (1, "2024-01-18 00:00:00", "", ""), (1, "2024-01-22 00:00:00", "40.00", "57.50"),
        (1, "2024-01-22 00:00:01", "99.00", "5.00"), (2, "2024-01-18 00:00:00", "-0.01", "30.00"),
        (2, "2024-01-19 00:00:00", "0.00", "20.00"), (2, "2024-01-20 00:00:00", "", "17.00"),
        (3, "2024-01-18 00:00:00", "", "12.00"), (5, "2024-01-23 00:00:00", "5.00", "10.00"),
        (5, "2024-01-25 00:00:00", "6.00", "14.25"),
    ]
    write(spark, root, "fact_observation",
          [(sk, ts(t), dec(temp), dec(wind), None) for sk, t, temp, wind in readings])
    # Requests as typed, with white space and a repeat; made up for the test.
    write(spark, root, "load_requests", [
        (1, ts("2024-01-24 11:55:00"), " ST001\t", "schedule"),
        (2, ts("2024-01-24 11:56:00"), "ST002", "schedule"),
        (3, ts("2024-01-24 11:57:00"), "ST003\n", "manual"),
        (4, ts("2024-01-24 11:58:00"), "ST004", "schedule"),
        (5, ts("2024-01-24 11:59:00"), "ST005", "schedule"),
        (6, ts("2024-01-24 11:59:30"), "ST001", "manual"),
        (7, ts("2024-01-24 11:59:40"), "  ", "manual"),
        (8, ts("2024-01-24 11:59:50"), "st001", "manual"),
    ])


def plan(df) -> str:
    """The optimized plan of ``df``, for tests of how much work a job does."""
    return df._jdf.queryExecution().optimizedPlan().toString()
