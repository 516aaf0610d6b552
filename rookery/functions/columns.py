"""Column-level rules of the federation data, as JVM-side expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three result tokens a finished game may carry, and the alternative draw
# spelling that some game reports use.
WHITE_WIN = "1-0"
BLACK_WIN = "0-1"
DRAW = "1/2-1/2"
DRAW_ALT = "0.5-0.5"
VALID_RESULTS = (WHITE_WIN, BLACK_WIN, DRAW)


def plain_number(text: Column) -> Column:
    """Text that is a decimal number and nothing else, as a double ('2600d' and 'NaN' are none)."""
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def parse_rating_text(col: Column | str) -> Column:
    """Rating printed as text ('2654.0', ' 2654 ', '') to an int.

    Surrounding blanks are removed, the rest is read as a number and truncated
    toward zero; empty, null or non-numeric text gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    number = plain_number(F.trim(c))
    finite = number.isNotNull() & (F.abs(number) < F.lit(2.0 ** 31))
    return F.when(finite, number.cast("int"))


def normalise_result(col: Column | str) -> Column:
    """Spell every draw '1/2-1/2'; every other value, null included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(DRAW_ALT), F.lit(DRAW)).otherwise(c)


def white_score(col: Column | str) -> Column:
    """White's score for a valid result token, null for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c == WHITE_WIN, F.lit(1.0))
            .when(c == BLACK_WIN, F.lit(0.0))
            .when(c == DRAW, F.lit(0.5)))


def period_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def timestamp_literal(value) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def age_in_year(birth_year: Column | str, as_of) -> Column:
    """Age as the calendar year of ``as_of`` minus the birth year."""
    b = F.col(birth_year) if isinstance(birth_year, str) else birth_year
    return (F.lit(as_date(as_of).year) - b).cast("int")
