"""DataFrame-level projections: header naming, typed casts by name, drops.

Each operator is a single ``select``/``withColumns`` so that a chain of
them collapses into one projection; none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.categories import clean_grade
from scrubline.functions.numbers import to_double_plain, to_int_lenient


#: Other spellings of columns in CSV headers, as they begin.
SYNONYMS = {"10th": "tenth", "12th": "twelfth"}


def fold_name(name: str) -> str:
    """What all spellings of a column name have in common: no case, no underscores, no synonyms."""
    folded = name.replace("_", "").lower()
    for other, usual in SYNONYMS.items():
        if folded.startswith(other):
            return usual + folded[len(other):]
    return folded


def with_header_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns to the given spellings, matching case and underscores loosely.

    CSV headers and stored tables spell the same column differently
    (``CCATrank``, ``ccat_rank``; ``aptigrade``, ``apti_grade``;
    ``10th_percentage``, ``tenth_percentage``).  A column whose name equals
    one of ``names`` but for case, underscores and ``SYNONYMS`` takes that
    spelling; other columns keep theirs.  Order is unchanged.
    """
    wanted = {fold_name(n): n for n in names}
    cols = []
    for c in df.columns:
        target = wanted.get(fold_name(c), c)
        cols.append(F.col(f"`{c}`").alias(target) if target != c else F.col(f"`{c}`"))
    return df.select(*cols)


def matching_columns(df: DataFrame, contains: Iterable[str] = (), equals: Iterable[str] = ()) -> list[str]:
    """Columns whose name contains any of ``contains`` or equals any of ``equals`` (case-sensitive)."""
    contains, equals = tuple(contains), tuple(equals)
    return [c for c in df.columns if c in equals or any(p in c for p in contains)]


def cast_int_by_name(df: DataFrame, contains: Iterable[str], equals: Iterable[str] = ()) -> DataFrame:
    """Cast every column chosen by name pattern to int, leniently (see ``to_int_lenient``)."""
    names = matching_columns(df, contains, equals)
    return df.withColumns({n: to_int_lenient(F.col(f"`{n}`")) for n in names}) if names else df


def cast_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the named columns to double with no extraction of numbers from text."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: to_double_plain(F.col(f"`{c}`")) for c in present}) if present else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns (exact names); names the table lacks are ignored."""
    names = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])


def aptitude_grade(df: DataFrame, source: str, target: str = "apti_grade") -> DataFrame:
    """Set ``target`` to the cleaned grade of ``source``, in place or appended."""
    return df.withColumn(target, clean_grade(F.col(f"`{source}`")))


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise before any work when a required column is absent (case-insensitive)."""
    have = {c.lower() for c in df.columns}
    missing = sorted(r for r in required if r.lower() not in have)
    if missing:
        raise MissingColumnsError(missing)


class MissingColumnsError(ValueError):
    """A cleaning job's input lacks columns the job needs."""

    def __init__(self, missing: list[str]):
        super().__init__("missing required columns: " + ", ".join(missing))
        self.missing = missing
