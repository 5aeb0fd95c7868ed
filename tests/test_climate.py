"""Spells and grid points on small made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

import tables
from skywarden.operators.grid import grid_points_near
from skywarden.operators.spells import constant_spells

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("min_hours", [0, 3, 30])
def test_spells_equal_grouping_a_sorted_list(spark, min_hours):
    rng = random.Random(3)
    rows = []
    for station in range(6):
        at = START
        for _ in range(250):
            # Gaps of several days, and readings exactly at midnight.
            at += dt.timedelta(hours=rng.choice([1, 1, 2, 5, 70 if rng.random() < 0.1 else 1]))
            rows.append((station, at, rng.choice([None, 0, 0, 1]) if station else None, rng.choice([7] * (station * 4) + [None])))
    want = set()
    for station, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = list(group)
        for column, measure in ((2, "a"), (3, "b")):
            for value, spell in itertools.groupby(group, key=lambda r: r[column]):
                spell = list(spell)
                if len(spell) >= 3 and spell[-1][1] - spell[0][1] >= dt.timedelta(hours=min_hours):
                    want.add((station, measure, spell[0][1], spell[-1][1], len(spell), value, spell[-1] == group[-1]))
    df = spark.createDataFrame(rows, "k int, t timestamp, a int, b int")
    got = [tuple(r) for r in constant_spells(df.repartition(3), "k", "t", ["a", "b"], min_hours, 3).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("radius", [1.0, 150.0, 2500.0, 30000.0])
def test_grid_points_equal_measuring_all_of_them(spark, radius):
    places = [(0, 0.0, 0.0), (1, 90.0, 12.0), (2, -89.4, -180.0), (3, 45.5, 179.9), (4, -12.2, -179.8), (5, 67.0, 180.0), (6, 88.0, 3.3)]

    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    want = set()
    for lat in range(-90, 91):
        for lon in range(-180, 180):
            there = vector(lat, lon)
            for i, a, b in places:
                if 2 * 6371 * math.asin(min(1.0, math.dist(vector(a, b), there) / 2)) <= radius:
                    want.add((i, lat, lon))
    df = spark.createDataFrame(places, "i int, latitude double, longitude double")
    got = [(r.i, r.grid_lat, r.grid_lon) for r in grid_points_near(df, radius).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_spells_of_a_day_end_without_grouping_all_readings(spark):
    """Most readings are a spell of their own, so only what is left of the days is grouped."""
    df = spark.createDataFrame([(1, START, 1, 2)], "k int, t timestamp, a int, b int")
    plan = tables.plan(constant_spells(df, "k", "t", ["a", "b"], 24, 3))
    assert plan.count("Aggregate [") == 1
