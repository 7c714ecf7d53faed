"""Column expressions for ids, days and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A usable commenter id: optional spaces/tabs, 1 to 18 ASCII digits, optional spaces/tabs.
USER_ID_PATTERN = r"^[ \t]*([0-9]{1,18})[ \t]*\z"
# The documented integer form, without a length limit (used to flag bad input).
DIGITS_PATTERN = r"^[ \t]*[0-9]+[ \t]*\z"


def parse_user_id(raw: Column | str) -> Column:
    """Integer user id of a raw commenter id string, or null when it is not 1-18 digits."""
    col = F.col(raw) if isinstance(raw, str) else raw
    digits = F.regexp_extract(col, USER_ID_PATTERN, 1)
    return F.when(col.isNotNull() & (digits != ""), digits.cast("bigint"))


def is_documented_user_id(raw: Column | str) -> Column:
    """True where the raw id is, after spaces and tabs, one or more ASCII digits."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return col.isNotNull() & col.rlike(DIGITS_PATTERN)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null (never an error or NaN)."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def rounded_ratio(num: Column, den: Column, places: int = 3) -> Column:
    """num / den rounded half away from zero to ``places``; null when den is 0."""
    return F.round(ratio(num, den), places)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as bigint (0 on no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))
