"""Purchases over time against enumeration and exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows_of
from ordermart import jobs

DAY = dt.timedelta(days=1)
START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)


def test_sequences_of_the_tables_lose_support_when_longer(spark, small):
    found = {row[0]: row[1] for row in rows_of(jobs.category_purchase_sequences(spark, small).select(F.array_join("items", ">"), "buyers"))}
    assert found
    for items, buyers in found.items():
        parts = items.split(">")
        if len(parts) > 2:
            assert all(found[">".join(parts[:at] + parts[at + 1 :])] >= buyers for at in range(len(parts)))
