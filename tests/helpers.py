"""Building small message tables for tests."""

from __future__ import annotations

import datetime as dt

from tremor.sources.tables import MESSAGES_SCHEMA

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)


def messages(spark, rows):
    """rows of (key, value) or (key, value, offset[, seconds after T0])."""
    out = []
    for i, r in enumerate(rows):
        key, value = r[0], r[1]
        offset = r[2] if len(r) > 2 else i
        ts = T0 + dt.timedelta(seconds=r[3] if len(r) > 3 else i)
        out.append((key, value, "sensor-reading", 0, offset, ts))
    return spark.createDataFrame(out, MESSAGES_SCHEMA)
