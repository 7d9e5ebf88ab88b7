"""Rule-based categorisation of hand-typed flags, statuses, branches and grades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company or status texts (trimmed, lower-cased) that mean "not placed".
NOT_PLACED = ("fail", "failed", "30 calls done", "opted out for placement", "out of placements")

# Ordered branch rules: each regex is matched anywhere in the lower-cased
# text and the first match gives the label.  "it" and "i.t" deliberately
# match inside words, as the source rules do.
BRANCH_RULES: tuple[tuple[str, str], ...] = (
    ("computer|information technology|it|i.t", "Computer"),
    ("mechanical|mech", "Mechanical"),
    ("electronics|telecommunication|e&tc|extc|e and tc|entc", "Electronics and Telecommunication"),
    ("civil", "Civil"),
    ("math", "Mathematics"),
    ("phys", "Physics"),
    ("chem", "Chemical"),
    ("instru", "Instrumentation"),
    ("electrical", "Electrical"),
    ("bsc", "BSc"),
)
BRANCH_DEFAULT = "BE"


def yes_no_flag(c: Column) -> Column:
    """``yes`` when the space-trimmed, lower-cased value is ``yes``; else ``no``."""
    return F.when(F.lower(F.trim(c)) == "yes", F.lit("yes")).otherwise(F.lit("no"))


def placement_flag(c: Column, negatives: Sequence[str] = NOT_PLACED) -> Column:
    """``No`` for NULL or a not-placed status, ``Yes`` for anything else."""
    return (
        F.when(c.isNull(), F.lit("No"))
        .when(F.lower(F.trim(c)).isin(list(negatives)), F.lit("No"))
        .otherwise(F.lit("Yes"))
    )


def classify_text(
    c: Column,
    rules: Sequence[tuple[str, str]] = BRANCH_RULES,
    default: str = BRANCH_DEFAULT,
) -> Column:
    """Label text with the first rule whose regex occurs in its lower-cased form."""
    low = F.lower(c)
    expr = None
    for pattern, label in rules:
        cond = low.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def fallback_text(primary: Column, secondary: Column, placeholder: str = "other") -> Column:
    """``secondary`` when ``primary`` is NULL or lower-cases exactly to the placeholder."""
    return F.when(primary.isNull() | (F.lower(primary) == placeholder), secondary).otherwise(primary)


def classify_with_fallback(
    primary: Column,
    secondary: Column,
    rules: Sequence[tuple[str, str]] = BRANCH_RULES,
    default: str = BRANCH_DEFAULT,
) -> Column:
    """Classify ``primary``, or ``secondary`` when the primary is missing or ``other``.

    The input is chosen first, so the rule chain is evaluated once.
    """
    return classify_text(fallback_text(primary, secondary), rules, default)


def clean_grade(c: Column) -> Column:
    """Absences (text containing ``ab``) become NULL, failures become ``F``."""
    low = F.lower(c)
    return (
        F.when(low.contains("ab"), F.lit(None).cast("string"))
        .when(low.contains("fail"), F.lit("F"))
        .otherwise(c)
    )
