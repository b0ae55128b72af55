"""Column helpers: rounding, calendar parts, labels, decades and eras.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scope value of the whole history; year scopes are the four-digit watch year.
ALL_TIME = "all-time"

# Era labels of release years relative to a reference year.
RECENT_ERA = "Last 5 years"
OLDER_ERA = "5+ years ago"

# Reference year of the era split and its span in years.
ERA_AS_OF_YEAR = 2026
ERA_SPAN = 5

# Rating classes of the half-star split.
HALF_STAR = "Half star"
FULL_STAR = "Full star"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round the computed double half to even: ``rint(x * 10^n) / 10^n``.

    ``F.round`` rounds half up and ``F.bround`` rounds the decimal value, so
    neither gives 0.2 for 3 / 12 the way the report does.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def percent(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half to even; null when ``whole`` is 0.

    Multiplying first keeps ties exact: 23 of 80 is 28.75 and becomes 28.8.
    """
    return round_half_even(F.try_divide(F.lit(100.0) * col(part), col(whole)), digits)


def watch_year(d: str | Column = "watched_date") -> Column:
    return F.year(col(d))


def year_scope(d: str | Column = "watched_date") -> Column:
    """The year scope of a date: its calendar year as four digits."""
    return F.year(col(d)).cast("string")


def weekday_index(d: str | Column) -> Column:
    """Day of the week with Monday 0 and Sunday 6."""
    return F.weekday(col(d))


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(col(d))


def week_sunday(d: str | Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ``d``."""
    return F.date_add(col(d), F.lit(6) - F.weekday(col(d)))


def calendar_week(d: str | Column) -> Column:
    """Ordinal of the Monday-to-Sunday week: consecutive weeks differ by 1."""
    return F.floor((F.unix_date(col(d)) + F.lit(3)) / F.lit(7)).cast("int")


def day_ordinal(d: str | Column) -> Column:
    """Days since 1970-01-01: consecutive dates differ by 1."""
    return F.unix_date(col(d))


def month_bucket(d: str | Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(col(d), "yyyy-MM")


def month_abbrev(m: str | Column) -> Column:
    """English three-letter month name of a month number 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), col(m), F.lit(1)), "MMM")


def weekday_name(dow: str | Column) -> Column:
    """Full English weekday name of a Monday-0 weekday index."""
    # 2024-01-01 was a Monday.
    return F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), col(dow)), "EEEE")


def short_date_label(d: str | Column) -> Column:
    """Label such as ``Mar 5``: month abbreviation and unpadded day."""
    return F.date_format(col(d), "MMM d")


def decade_label(year: str | Column) -> Column:
    """``1990s`` for 1990 to 1999; null for a null year."""
    y = col(year)
    return F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))


def era_label(year: str | Column, as_of_year: int = ERA_AS_OF_YEAR, span: int = ERA_SPAN) -> Column:
    """Recent when the release year is at least ``as_of_year - span``; a null year is older."""
    return F.when(col(year) >= F.lit(as_of_year - span), F.lit(RECENT_ERA)).otherwise(F.lit(OLDER_ERA))


def star_type(rating: str | Column) -> Column:
    """``Half star`` for a rating with a fraction, else ``Full star``."""
    return F.when(F.pmod(col(rating), F.lit(1.0)) != 0, F.lit(HALF_STAR)).otherwise(F.lit(FULL_STAR))


def film_label(name: str | Column, year: str | Column) -> Column:
    """``Name (Year)``."""
    return F.concat(col(name), F.lit(" ("), col(year).cast("string"), F.lit(")"))


def entry_order_key(name: str | Column = "name", year: str | Column = "year") -> Column:
    """Sort key of entries within a day: name, then year, nulls last in each.

    Struct comparison puts nulls first, so each field is preceded by its
    null flag; ``min``/``max`` of ``struct(date, entry_order_key)`` then give
    the first and the last entry of a date order.
    """
    return F.struct(col(name).isNull().alias("name_null"), col(name).alias("name"),
                    col(year).isNull().alias("year_null"), col(year).alias("year"))
