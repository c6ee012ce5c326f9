"""Visits rebuilt from requests, near and over midnight. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from tallyworks.operators.customers import log_visits
from tallyworks.plans import over_tables as Q
from tallyworks.schemas import DATASETS


def plain_visits(rows):
    """Each client's requests in order, split at pauses of over 30 minutes."""
    visits = []
    for client, at, endpoint, status in sorted(((r[7], r[1], r[2], r[4]) for r in rows), key=lambda r: r[:2]):
        if not visits or visits[-1][0] != client or at - visits[-1][2] > timedelta(minutes=30):
            visits.append([client, at, at, 0, 0, set()])
        visit = visits[-1]
        visit[2] = at
        visit[3] += 1
        visit[4] += (status or 0) >= 400
        visit[5].add(endpoint)
    return {(c, first, last, int((last - first).total_seconds()), n, errors, len(seen)) for c, first, last, n, errors, seen in visits}


def test_visits_over_midnight(spark):
    midnight = datetime(2026, 3, 2)
    minutes = {
        "exactly": [-1460, -20, 10, 40, 600, 1420, 1450],  # 30 minutes go on
        "over": [-20, 10.02, 1425, 1456, 2000],
        "always": [25 * k for k in range(-80, 200)],
        "one a day": [-10, 15, 1430, 1455, 2890],
        "later day": [-5, 2880, 2885],
        "noon": [720, 720, 745],
        "-": [-15, 0, 1440, 1465, 1500, 2860, 2881],
    }
    rows = [
        (k, midnight + timedelta(minutes=m), f"/{k % 7}", "GET", (None, 200, 404, 500)[k % 4], None, None, client)
        for client, own in minutes.items() for k, m in enumerate(own)
    ]
    found = [tuple(r) for r in log_visits(spark.createDataFrame(rows + rows[:9], DATASETS["logs"])).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_visits(rows + rows[:9])
    assert log_visits(spark.createDataFrame([], DATASETS["logs"])).count() == 0


def test_requests_are_moved_once(spark, sf001):
    report = Q.log_visits(spark, sf001)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The second scan looks only at clients and times.
    assert plan.count("FileScan") == 2 and plan.count("endpoint:string") == 1
