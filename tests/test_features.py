"""Price history, customer features and data checks on small made-up tables with worked answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from retentio.operators import features, history, quality

D = dt.date


CUSTOMER = {"id": "a", "channel_sales": "  ", "has_gas": "t", "cons_12m": 1200.0, "cons_last_month": 50.0, "cons_gas_12m": 400.0,
            "net_margin": 60.0, "pow_max": 10.0, "forecast_price_energy_off_peak": 6.0, "forecast_price_pow_off_peak": 22.0,
            "date_activ": D(2014, 1, 1), "date_end": D(2016, 3, 31), "date_modif_prod": D(2015, 10, 1),
            "date_renewal": D(2015, 12, 31), "churn": 1}


def test_repeated_columns(spark):
    rows = spark.createDataFrame([("a", 1.0, 1.0, 1.0 + 9e-6, 1), ("b", None, None, None, None), ("c", 3.0, 3.0, 4.0, 3)],
                                 "id string, x double, y double, z double, k int")
    assert [tuple(r) for r in quality.duplicate_columns(rows, ["x", "y", "z", "k"]).collect()] == [("y", "x")]
    got = quality.near_equal_columns(rows, "x", "z").first()
    assert (got["train_rows"], got["close_share"], got["redundant"]) == (3, pytest.approx(2 / 3), False)
