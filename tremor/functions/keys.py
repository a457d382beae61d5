"""Message keys: validity and construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys the ingest jobs refuse, compared ignoring letter case and without trimming.
REJECTED_KEYS = ("(none)", "curl")

# Stand-in for an absent key when a message is published or archived.
ABSENT_KEY = "(none)"


def is_valid_key(key: Column) -> Column:
    """True unless the key is NULL, empty, or '(none)' / 'curl' in any case.

    Never NULL itself, so it can be negated safely.
    """
    return F.coalesce(
        (F.length(key) > 0) & ~F.lower(key).isin(*REJECTED_KEYS), F.lit(False))


def join_key_parts(*parts: Column) -> Column:
    """Join the non-empty parts with '_'; all empty gives ''. Nothing is trimmed."""
    return F.concat_ws("_", *[F.nullif(p, F.lit("")) for p in parts])


def key_or_absent(key: Column) -> Column:
    return F.coalesce(key, F.lit(ABSENT_KEY))
