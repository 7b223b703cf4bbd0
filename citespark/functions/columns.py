"""Column expressions: blank handling, guarded rounding, id and label helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``clean_text``: white space and the byte-order mark a
# spreadsheet export leaves on its first cell.
_EDGE_JUNK = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The string unchanged, or NULL when it is empty or only white space."""
    c = col_of(c)
    return F.when(F.regexp_like(c, F.lit(r"^\s*$")), F.lit(None).cast("string")).otherwise(c)


def trimmed(c: Column | str) -> Column:
    """White space trimmed from both ends (tabs and newlines too); blank becomes NULL."""
    c = col_of(c)
    return F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Trimmed of white space and byte-order marks, blank as NULL: for hand-edited lookups."""
    c = col_of(c)
    return F.nullif(F.regexp_replace(c, _EDGE_JUNK, ""), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when NULL, empty or only white space."""
    c = col_of(c)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


def half_up_ratio(num: Column | str, den: Column | str, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half-up to ``digits`` decimals, NULL when ``den`` is 0.

    Both arguments are non-negative whole counts, so the rounding is done in
    integer arithmetic and is exact: binary floating point would round some
    halves down (1/8 to two places gives 0.12 in floats, 0.13 here).
    """
    num, den = col_of(num).cast("long"), col_of(den).cast("long")
    p = 10**digits
    q = F.floor((num * (2 * scale * p) + den) / (den * 2))
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(q.cast("double") / p)


def last_path_segment(c: Column | str) -> Column:
    """The text after the last '/' of an id URL (the whole text when it has none)."""
    return F.substring_index(col_of(c), "/", -1)


def first_non_blank(*cols: Column | str) -> Column:
    """The first argument that is neither NULL nor blank, kept as given."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def unix_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / micros_per_day).cast("int"))


def timestamp_utc(year: int, month: int, day: int) -> Column:
    """A timestamp literal at midnight UTC, independent of the session time zone."""
    micros = int(datetime(year, month, day, tzinfo=timezone.utc).timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))
