"""Lenient number parsing and score normalisation.

Hand-typed marks, ranks and percentages arrive as text with units, noise
and grade-point averages.  Every function here takes and returns a
``Column`` and never raises on bad input: unparseable text becomes NULL,
with the same result whether ANSI mode is on or off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare leading dot), optional exponent.  White space around it is allowed.
PLAIN_DOUBLE = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
# The integer part of a plain decimal number without exponent, and one that has none.
INTEGER_PART = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"
ONLY_FRACTION = r"^\s*[+-]?\.[0-9]+\s*\z"
# The first unsigned decimal inside free text (".95", "6.6 CGPA", "72%").
FIRST_NUMBER = r"(\d*\.?\d+)"

# Grade points are converted to percentages with this factor.
GPA_FACTOR = 9.5


def to_int_lenient(c: Column) -> Column:
    """Integer part of a plain decimal, truncated toward zero.

    ``33.7`` gives 33, ``-3.9`` gives -3, ``007`` gives 7 and ``.5`` gives 0;
    other text, NULL and values outside the int range give NULL.
    """
    whole = F.regexp_extract(c, INTEGER_PART, 1).try_cast("int")
    return F.coalesce(whole, F.when(c.rlike(ONLY_FRACTION), 0))


def to_double_plain(c: Column) -> Column:
    """A plain decimal number as a double; anything else (``72%``, ``NA``) is NULL."""
    return F.when(c.rlike(PLAIN_DOUBLE), c.try_cast("double"))


def extract_rank(c: Column) -> Column:
    """First run of ASCII digits as an int; NULL without digits or on overflow."""
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int")


def extract_number(c: Column) -> Column:
    """Leftmost unsigned decimal in the text, as a double.

    Doubles are read through their text, as Spark writes them
    (``1.0E7`` yields 1.0).
    """
    return F.regexp_extract(c.cast("string"), FIRST_NUMBER, 1).try_cast("double")


def _round2(x: Column) -> Column:
    # Spark rounds a double half-up on its shortest decimal text.
    return F.round(x, 2)


def percent_exclusive(c: Column) -> Column:
    """Normalise a score with open upper bounds (the ``dac`` rule).

    ``0 < x < 1`` is a fraction (times 100), ``1 <= x < 10`` a grade point
    average (times 9.5), anything else is kept; rounded to 2 places.
    """
    x = extract_number(c)
    return _round2(F.when((x > 0) & (x < 1), x * 100.0).when((x >= 1) & (x < 10), x * GPA_FACTOR).otherwise(x))


def percent_inclusive(c: Column) -> Column:
    """Normalise a score with closed upper bounds (the ``dbda`` rule).

    ``0 < x <= 1`` is a fraction (times 100), otherwise ``x <= 10`` is a
    grade point average (times 9.5), anything else is kept.
    """
    x = extract_number(c)
    return _round2(F.when((x > 0) & (x <= 1), x * 100.0).when(x <= 10, x * GPA_FACTOR).otherwise(x))


# Unit-aware patterns, tried in order on the raw text.
CGPA_IN_PARENS = r"\((\d+(\.\d+)?)\s*[cC][gG][pP][aA]\)"
CGPA_SUFFIX = r"(\d+(\.\d+)?)\s*[cC][gG][pP][aA]"
PERCENT_SUFFIX = r"(\d+(\.\d+)?)%"


def percent_by_unit(c: Column) -> Column:
    """Normalise a score by the unit written in its text.

    ``(7.40 CGPA)`` and ``6.6 CGPA`` are grade points (times 9.5), ``72%``
    is taken as is, anything else follows :func:`percent_inclusive`.
    """

    def grab(p: str) -> Column:
        return F.regexp_extract(c, p, 1).try_cast("double")

    return _round2(
        F.when(c.rlike(CGPA_IN_PARENS), grab(CGPA_IN_PARENS) * GPA_FACTOR)
        .when(c.rlike(CGPA_SUFFIX), grab(CGPA_SUFFIX) * GPA_FACTOR)
        .when(c.rlike(PERCENT_SUFFIX), grab(PERCENT_SUFFIX))
        .otherwise(percent_inclusive(c))
    )


def merge_pair(a: Column, b: Column) -> Column:
    """Mean of two scores when both exist, else the one that does."""
    return F.coalesce((a + b) / 2.0, a, b)


def merge_scores(a: Column, b: Column, rescale: Callable[[Column], Column]) -> Column:
    """Merge two raw scores and rescale the merged value a second time.

    Each input is rescaled, the pair is merged with :func:`merge_pair`, and
    the merged double is rescaled again through its text.
    """
    return rescale(merge_pair(rescale(a), rescale(b)))


def package_lakh(c: Column) -> Column:
    """Annual package in lakh from text such as ``6.5``, ``6.5 LPA`` or ``650000``.

    The first number is read; values of 1000 or more are rupees.
    """
    x = F.regexp_extract(c, r"([0-9]+(\.[0-9]+)?)", 1).try_cast("double")
    return F.when(x >= 1000, x / 100000.0).otherwise(x)
