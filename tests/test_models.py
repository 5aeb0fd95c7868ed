"""Fitted temperature models: neighbour lookup, held-out imputation accuracy, anomaly flags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

import tables
from skywarden.operators import forecasts

TS = "observation_timestamp"


def test_forecast_brings_a_stations_hours_together_once(spark):
    hours = spark.createDataFrame([(1, 1, 5, 4.0)], "station_sk long, day int, hour int, t double")
    plan = tables.plan(forecasts._expected(hours, 1, forecasts.TRAINING_DAYS))
    assert "Join" not in plan and plan.count("Repartition") == 1
