"""Small text helpers shared by the cleaning functions and reports.

All helpers map a ``Column`` to a ``Column`` and use only built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as regular expressions know it.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``str.strip``)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalise_key(c: Column) -> Column:
    """Lower-case, strip outer white space and collapse inner runs to one space.

    This is the grouping key for hand-typed names such as recruiters and
    students: case and spacing never split a group.
    """
    return F.regexp_replace(strip_ws(F.lower(c)), r"\s+", " ")


company_key = normalise_key
name_key = normalise_key


def trimmed_prn(c: Column) -> Column:
    """Registration number without leading and trailing spaces."""
    return F.trim(c)


def is_valid_prn(c: Column) -> Column:
    """True when the trimmed registration number is exactly 12 ASCII digits."""
    return F.coalesce(F.trim(c).rlike(r"^[0-9]{12}\z"), F.lit(False))


def batch_year(c: Column) -> Column:
    """First run of four ASCII digits of a hand-typed year, as an int."""
    return F.regexp_extract(c, r"([0-9]{4})", 1).try_cast("int")

