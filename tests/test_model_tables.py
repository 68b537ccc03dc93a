"""Model tables built from raw files: right for every timeframe, rebuilt when files change, no customer lost."""

from __future__ import annotations

import datetime as dt

import pytest
from retentio.plans import model_table


def test_a_lost_customer_fails_the_build(spark):
    table = spark.createDataFrame([("a", "train"), ("b", "test")], "id string, split string")
    model_table.check_split(table, table)
    with pytest.raises(model_table.StageCheckError):
        model_table.check_split(table.where("id = 'a'"), table)
