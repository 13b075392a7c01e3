"""Reading the text cells of a review into typed values.

All parsing is strict and never throws, whatever the session's ANSI setting:
a cell that does not have the expected form becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional point, or a
# point followed by digits. No exponent, no thousands separator, no NaN/Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Month/day/four-digit year with one or two digits for month and day.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"

# Scores are summed as exact decimals so that means do not depend on the order
# in which partitions are combined. A sum has eight more digits to grow into.
DECIMAL_TYPE = "decimal(30,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal(c: Column | str) -> Column:
    """Text trimmed of spaces and read as a finite decimal, else NULL (exact type)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(DECIMAL_TYPE))


def number(c: Column | str) -> Column:
    """Text trimmed of spaces and read as a finite decimal, else NULL, as the nearest double."""
    t = F.trim(_col(c))
    x = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(x) < float("inf"), x)


def score(c: Column | str = "Reviewer_Score") -> Column:
    """The guest's score as an exact decimal; 'unrated', '7,5', empty and NULL give NULL."""
    return decimal(c)


def review_date(c: Column | str = "Review_Date") -> Column:
    """Review_Date read strictly as M/d/yyyy; other forms and impossible days give NULL."""
    x = _col(c)
    return F.when(x.rlike(DATE_PATTERN), F.try_to_date(x, DATE_FORMAT))


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def month_index(date: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def nationality(c: Column | str = "Reviewer_Nationality") -> Column:
    """Nationality with surrounding white space removed; empty becomes NULL; case kept."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t != "", t)


def clean_text(c: Column | str) -> Column:
    """Runs of white space become one space, ends trimmed; empty or NaN gives NULL."""
    t = F.trim(F.regexp_replace(_col(c), r"\s+", " "))
    return F.when((t != "") & ~t.isin("NaN", '"NaN"'), t)


def tags(c: Column | str = "Tags") -> Column:
    """The quoted pieces of a tag list such as "[' Couple ', ' Stayed 2 nights ']".

    Pieces are trimmed of spaces and empty ones dropped, in order; NULL stays NULL.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"'([^']*)'"), 1)
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")
