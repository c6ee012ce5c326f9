"""Customer scores where many customers share a value. All purchases are made up."""

import math
from datetime import datetime, timedelta

from tallyworks.operators.segments import customer_segments


def test_against_counting_every_customer(spark):
    start = datetime(2026, 1, 1)
    rows = [(u, start + timedelta(hours=u % 700), float(u % 13) if u % 5 else None) for u in range(2000) for _ in range(1 + (u % 3 == 0) * (u % 40))]
    rows += [(None, start, 1.0), (1, start, float("nan"))]
    table = spark.createDataFrame(rows, "user_id long, timestamp timestamp_ntz, total_amount double")
    found = customer_segments(table).collect()
    assert len(found) == 2000 and customer_segments(table.where("user_id < 0")).count() == 0
    for value, score in (("last_purchase", "recency_score"), ("purchase_count", "frequency_score"), ("total_sales", "monetary_score")):
        values = sorted(r[value] for r in found)
        at_most = {v: k + 1 for k, v in enumerate(values)}
        assert all(r[score] == math.ceil(5 * at_most[r[value]] / len(values)) for r in found)
