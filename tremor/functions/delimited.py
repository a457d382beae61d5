"""Semicolon-delimited feed lines ('ms ; device ; v1 ; ...')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal digits with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal or exponent notation, NaN and Infinity, with an optional sign.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"


def split_fields(line: Column) -> Column:
    """Split at every ';', drop trailing empty fields, then trim each field.

    Trailing empty fields are those left by a run of ';' at the very end, as
    Java's String.split drops them; a trailing ' ' is a field and survives.
    """
    cut = F.regexp_replace(line, r";+\z", "")
    return F.transform(F.split(cut, ";", -1), lambda f: F.trim(f))


def parse_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_double_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DOUBLE_PATTERN), F.lit(False))


def parse_double(text: Column) -> Column:
    return F.when(is_double_text(text), text.try_cast("double"))


def join_fields(*cols: Column) -> Column:
    return F.concat_ws(" ; ", *cols)
