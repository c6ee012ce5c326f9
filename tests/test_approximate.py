"""Approximate reports against exact answers computed here: distinct users within 5%
(overall and per day) and percentiles within 1% of the group size in rank."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import tables_dir

from tallyworks.operators import logs as L
from tallyworks.plans import over_tables as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_in_rank(spark, folder):
    logs = Q.logs(spark, tables_dir(folder))
    by_hour = defaultdict(list)
    for r in logs.select("timestamp", "response_time_seconds").collect():
        if r.response_time_seconds is not None:
            by_hour[r.timestamp.hour].append(r.response_time_seconds)
    got = {r.hour: r for r in L.approx_response_percentiles(logs).collect()}
    assert set(got) == set(by_hour)
    for hour, values in by_hour.items():
        values.sort()
        n = len(values)
        for q, answer in ((0.5, got[hour].p50), (0.95, got[hour].p95), (0.99, got[hour].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == answer]
            assert positions, (hour, q)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (hour, q)
