"""Scalar column expressions.

Every function returns a native ``Column`` so that it runs inside whole-stage
code generation; none of them is a Python UDF.  Bad input (a word among the
genre codes, an impossible date, a zero length) gives null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "strip_ws", "is_int_token", "int_token", "genre_token", "isrc_region",
    "log_positive", "year_of_int_date", "parse_int_date", "log_days_since", "valid_age",
    "age_state", "age_band", "threshold_flag", "delay_seconds",
    "blank_text", "null_sentinel", "rate",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_int_token(token: Column | str) -> Column:
    """True if the token, stripped, is a run of decimal digits that fits a 32-bit integer."""
    t = strip_ws(token)
    return t.rlike(r"^[0-9]+$") & t.try_cast("int").isNotNull()


def int_token(token: Column | str) -> Column:
    """The token as an integer, or null when it is not a well-formed integer."""
    t = strip_ws(token)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def genre_token(genre_ids: Column | str, k: int) -> Column:
    """The k-th (1-based) '|'-separated genre code as an integer; null if absent or malformed."""
    return int_token(F.try_element_at(F.split(col_of(genre_ids), r"\|"), F.lit(k)))


def isrc_region(isrc: Column | str, upper: bool = False) -> Column:
    """First two characters of a recording code: the region (no validation)."""
    region = F.substring(col_of(isrc), 1, 2)
    return F.upper(region) if upper else region


def log_positive(c: Column | str) -> Column:
    """Natural log, null unless the value is positive."""
    c = col_of(c)
    return F.when(c > 0, F.ln(c))


def year_of_int_date(c: Column | str) -> Column:
    """Year of a ``yyyymmdd`` integer by integer division, valid date or not."""
    return F.floor(col_of(c) / 10000).cast("int")


def parse_int_date(c: Column | str) -> Column:
    """A ``yyyymmdd`` integer as a date; null when it is not a real calendar date."""
    s = col_of(c).cast("string")
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def log_days_since(date_col: Column, as_of: str) -> Column:
    """Log of whole days from ``date_col`` to ``as_of``; null if the day count is not positive."""
    days = F.datediff(F.lit(as_of).cast("date"), date_col)
    return log_positive(days)


def valid_age(bd: Column | str, lo: int = 5, hi: int = 100) -> Column:
    """The age where ``lo < bd < hi`` (both bounds invalid), else null."""
    bd = col_of(bd)
    return F.when((bd > lo) & (bd < hi), bd)


def age_state(bd: Column | str) -> Column:
    """1 under 18, 3 from 60 on, else 2; a missing age also falls in 2."""
    bd = col_of(bd)
    return F.when(bd < 18, 1).when(bd >= 60, 3).otherwise(2)


def age_band(raw_bd: Column | str) -> Column:
    """Readable band of a raw age: 'unknown' outside (5, 100), else under_18 / 18_to_59 / 60_plus."""
    bd = col_of(raw_bd)
    return (F.when(bd.isNull() | (bd <= 5) | (bd >= 100), F.lit("unknown"))
            .when(bd < 18, F.lit("under_18"))
            .when(bd >= 60, F.lit("60_plus"))
            .otherwise(F.lit("18_to_59")))


def threshold_flag(c: Column | str, below: float | None = None, above: float | None = None) -> Column:
    """Strict threshold flag; a null value gives false."""
    c = col_of(c)
    cond = (c < below) if below is not None else (c > above)
    return F.coalesce(cond, F.lit(False))


def delay_seconds(logged_at: Column | str, played_at: Column | str) -> Column:
    """Arrival delay in seconds as a double; negative when the client clock runs ahead."""
    return (F.unix_micros(col_of(logged_at)) - F.unix_micros(col_of(played_at))) / F.lit(1e6)


def blank_text(c: Column | str) -> Column:
    """True for a non-null text that is empty or only white space."""
    c = col_of(c)
    return c.isNotNull() & ~c.rlike(r"\S")


def null_sentinel(c: Column | str, value) -> Column:
    """Null where the column holds a sentinel meaning 'unknown'."""
    return F.nullif(col_of(c), F.lit(value))


def rate(numerator: Column, denominator: Column) -> Column:
    """A ratio as double; null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
