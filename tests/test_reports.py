"""CSV report export reads back with the report's own types."""

from __future__ import annotations

import tempfile

from retentio.plans.reports import write_report


def test_round_trip_with_odd_values(spark):
    rows = [("a", 1, 0.1, [1.0, 2.0], True),
            ("", None, float("nan"), None, None),
            (None, -3, float("inf"), [], False),
            ("comma, \"quote\"\nnew line", 2**31 - 1, 1e-300, [0.5], True),
            ("a", 1, 0.1, [1.0, 2.0], True)]
    df = spark.createDataFrame(rows, "name string, n int, x double, xs array<double>, b boolean")
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    count, width, equal = write_report(df, path)
    assert (count, width, equal) == (5, 5, True)
    again = write_report(df.limit(2), path)
    assert again == (2, 5, True)
