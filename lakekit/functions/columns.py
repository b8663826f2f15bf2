"""Column builders shared by the operators.

Every helper returns a ``Column`` so it stays inside Catalyst and whole-stage
code generation; none of them runs Python per row.  Time handling never
depends on the session time zone: dates of instants are taken in UTC from the
epoch, and literal instants are built from epoch seconds.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# The open end of a versioned row: 9999-12-31 00:00:00 UTC.
OPEN_END = datetime(9999, 12, 31, tzinfo=timezone.utc)

# Email and phone shapes used by validation, profiling and classification.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
PHONE_PATTERN = r"^\+?[0-9]{10,15}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone.

    Strings are read as UTC wall-clock time (``YYYY-MM-DD HH:MM:SS``).
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: date | str) -> Column:
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def exact_minutes(start: str | Column, end: str | Column) -> Column:
    """Exact minutes between two instants as a decimal (NULL if either is NULL)."""
    micros = (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))).cast("decimal(20,0)")
    return micros / F.lit(MICROS_PER_MINUTE).cast("decimal(9,0)")


def exact_decimal(c: str | Column) -> Column:
    """A double as the shortest decimal that reads back as the same double.

    Spark converts a double to decimal through its shortest string form, so
    1.005 stays 1.005 instead of becoming 1.00499999...  Values outside the
    range become NULL rather than failing the query.
    """
    return col_of(c).try_cast("decimal(28,10)")


def round_half_up(c: str | Column, scale: int = 2, precision: int = 18) -> Column:
    """Round an exact (decimal) value half-up and fix its type."""
    return F.round(col_of(c), scale).cast(f"decimal({precision},{scale})")


def round_double(c: str | Column, scale: int = 2) -> Column:
    """Round a double half-up on its shortest decimal form; the result is a double."""
    return F.round(exact_decimal(c), scale).cast("double")


def percent(num: str | Column, den: str | Column, scale: int = 2, precision: int = 7) -> Column:
    """``num / den x 100`` computed exactly, rounded half-up; 0 when ``den`` is 0 or NULL."""
    n = col_of(num).cast("decimal(20,0)") * F.lit(100)
    d = col_of(den).cast("decimal(20,0)")
    return F.when(d.isNull() | (d == 0), F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(
        round_half_up(n / d, scale, precision)
    )


def exact_percent(num: str | Column, den: str | Column) -> Column:
    """Unrounded ``num / den x 100`` as a decimal, NULL when ``den`` is 0 or NULL."""
    n = col_of(num).cast("decimal(20,0)") * F.lit(100)
    d = col_of(den).cast("decimal(20,0)")
    return F.when(d.isNotNull() & (d != 0), n / d)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.btrim(col_of(c), F.lit(" "))


def std_upper(c: str | Column) -> Column:
    return F.upper(strip(c))


def title_case(c: str | Column) -> Column:
    """Each space-separated word: first character upper-cased, the rest lower-cased."""
    return F.initcap(col_of(c))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def record_hash(cols: list[str], sep: str = "||", null_marker: str | None = None) -> Column:
    """SHA-256 (lower-case hex) of the columns joined by ``sep``.

    By default NULLs are skipped, so ``(a, NULL)`` and ``(NULL, a)`` collide;
    a ``null_marker`` keeps every position and tells them apart.
    """
    parts = [F.col(c).cast("string") for c in cols]
    if null_marker is not None:
        parts = [F.coalesce(p, F.lit(null_marker)) for p in parts]
    return F.sha2(F.concat_ws(sep, *parts), 256)


def nulls_last_key(c: str | Column, descending: bool = False) -> list[Column]:
    """Sort-key parts that order ``c`` with NULLs last inside a struct minimum.

    Struct comparison puts NULL fields first, so a leading ``isnull`` flag
    pushes NULLs to the end.  Descending order negates numbers and instants.
    """
    c = col_of(c)
    if descending:
        return [c.isNull(), -c]
    return [c.isNull(), c]


def newest_first_key(ts: str | Column) -> list[Column]:
    """Sort-key parts for "latest instant first, NULL counts as oldest"."""
    c = col_of(ts)
    return [c.isNull(), -F.unix_micros(c)]
