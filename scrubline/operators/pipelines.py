"""The two preset cleaning pipelines, ``dac`` and ``dbda``.

What differs between the courses is data in a frozen :class:`Profile`:
name patterns for marks, the score rescaling rule, the birth-date rules,
the age rule, which inputs are dropped and the order of new columns.
A pipeline is one row in, one row out: it is a pair of projections over
the input, so Spark runs it as a single narrow stage with no shuffle,
whatever the size of the table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import categories as cat
from scrubline.functions import dates
from scrubline.functions import numbers as num
from scrubline.operators.columns import matching_columns, require_columns, with_header_names

# Column spellings of the dac course's CSV files, in their usual order.
DAC_HEADER = (
    "PRN", "Name", "Lab_Batch",
    "OOP_Theory", "OOP_Lab", "OOP_Total", "DBMS_Theory", "DBMS_Lab", "DBMS_Total",
    "WebTech_Theory", "WebTech_Lab", "WebTech_Total", "OS_Theory", "OS_Total",
    "DSA_Theory", "DSA_Lab", "DSA_Total", "Total",
    "Percentage", "pg_percentage", "CCATrank", "dob",
    "tenth_percentage", "twelfth_percentage", "diploma_percentage", "grad_percentage",
    "grad_degree", "branch", "pre_ccat", "Company_Name", "year", "Project_Grade", "apti_grade",
)
# Column spellings of the dbda course's CSV files, in their usual order.
DBDA_HEADER = (
    "PRN", "Name", "Lab_Batch",
    "Stats_Theory", "StatsLab", "Stats_Total", "Python_Theory", "PythonLab", "Python_Total",
    "BigData_Theory", "BigDataLab", "BigData_Total", "ML_Theory", "ML_Total", "Total",
    "Percentage", "pg_percentage", "CCATrank", "dob",
    "tenth_percentage", "twelfth_percentage", "diploma_percentage", "grad_percentage",
    "grad_degree", "branch", "pre_ccat", "Company_Name", "year", "project_grade", "apti_grade",
)

_REQUIRED_COMMON = (
    "Percentage", "pg_percentage", "CCATrank", "dob", "tenth_percentage", "twelfth_percentage",
    "diploma_percentage", "grad_percentage", "pre_ccat", "Company_Name", "year", "branch", "grad_degree",
)


@dataclass(frozen=True)
class Profile:
    """Everything that distinguishes one course's cleaning rules from another's."""

    name: str
    header: tuple[str, ...]
    grade_column: str
    file_grade_column: str
    int_contains: tuple[str, ...]
    int_equals: tuple[str, ...]
    rescale: Callable[[Column], Column]
    rescale_pg: bool
    drop_branch_inputs: bool
    new_columns: tuple[str, ...]
    age_type: str
    aptitude_source: str = ""
    not_placed: tuple[str, ...] = cat.NOT_PLACED
    branch_rules: tuple[tuple[str, str], ...] = cat.BRANCH_RULES
    extra_required: tuple[str, ...] = field(default=())

    @property
    def required(self) -> tuple[str, ...]:
        return _REQUIRED_COMMON + (self.grade_column,) + self.extra_required

    @property
    def file_required(self) -> tuple[str, ...]:
        """The required columns as the course's CSV files spell them."""
        return _REQUIRED_COMMON + (self.file_grade_column,) + self.extra_required


DAC = Profile(
    name="dac",
    header=DAC_HEADER,
    grade_column="Project_Grade",
    file_grade_column="Project_Grade",
    int_contains=("_Theory", "_Lab", "_Total"),
    int_equals=("Total",),
    rescale=num.percent_exclusive,
    rescale_pg=True,
    drop_branch_inputs=True,
    new_columns=("Higher_Edu_Percent", "Is_Placed", "Age", "branch_cleaned"),
    age_type="double",
)

DBDA = Profile(
    name="dbda",
    header=DBDA_HEADER,
    grade_column="project_grade",
    file_grade_column="projectgrade",
    int_contains=("Theory", "Lab", "Total"),
    int_equals=(),
    rescale=num.percent_inclusive,
    rescale_pg=False,
    drop_branch_inputs=False,
    new_columns=("Higher_Edu_Percent", "Is_Placed", "branch_cleaned", "Age"),
    age_type="int",
)

PROFILES = {"dac": DAC, "dbda": DBDA}

_TMP_A, _TMP_B, _TMP_DOB = "__scrub_a", "__scrub_b", "__scrub_dob"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def with_dob(
    df: DataFrame,
    course: str,
    source: str,
    target: str,
    as_of: _dt.date | str | None = None,
    free_text: bool = True,
) -> DataFrame:
    """``df`` with ``target`` holding the course's birth date parsed from ``source``.

    The text is normalised in one projection and parsed in the next: Spark
    keeps a staged value that later steps use many times in its own
    projection (computed once) instead of copying its expression tree into
    every use, which would grow the plan past what code generation compiles.
    """
    if course == "dac":
        text = dates.patch_values(_c(source))
        steps = dates.free_text_steps(as_of) if free_text else dates.flexible_steps(as_of)
    else:
        text = dates.normalise_dob_text(_c(source))
        steps = [dates.parse_date_formats, dates.fix_century]
    out = df.withColumn(target, text)
    for step in steps:
        out = out.withColumn(target, step(_c(target)))
    return out


def clean(
    df: DataFrame,
    profile: Profile,
    as_of: _dt.date | str | None = None,
    free_text: bool = True,
) -> DataFrame:
    """Clean a table of raw student records with the given course profile.

    Columns keep their order and replaced columns keep their place; the
    merged and classified inputs are dropped; new columns are appended in
    the profile's order, and ``apti_grade`` is appended last if the input
    lacked it.  Columns no rule names pass through unchanged.
    """
    df = with_header_names(df, profile.header)
    require_columns(df, profile.required)
    grade = next(c for c in df.columns if c.lower() == profile.grade_column.lower())

    # Stage the values used more than once, so each is computed once.
    staged = df.withColumns({
        _TMP_A: profile.rescale(_c("twelfth_percentage")),
        _TMP_B: profile.rescale(_c("diploma_percentage")),
    })
    staged = with_dob(staged, profile.name, "dob", _TMP_DOB, as_of, free_text)

    ints = set(matching_columns(df, profile.int_contains, profile.int_equals))
    pg = num.to_double_plain(_c("pg_percentage"))
    replaced: dict[str, Column] = {
        "Percentage": num.to_double_plain(_c("Percentage")),
        "pg_percentage": profile.rescale(pg) if profile.rescale_pg else pg,
        "CCATrank": num.extract_rank(_c("CCATrank")),
        "dob": _c(_TMP_DOB),
        "tenth_percentage": profile.rescale(_c("tenth_percentage")),
        "grad_percentage": profile.rescale(_c("grad_percentage")),
        "pre_ccat": cat.yes_no_flag(_c("pre_ccat")),
        grade: cat.clean_grade(_c(grade)),
    }
    # Bound by a function, the many marks add little to the method that is generated for a row.  The JVM leaves very
    # long methods interpreted.
    for n in ints:
        replaced.setdefault(n, F.transform(F.array(_c(n)), num.to_int_lenient)[0])
    aptitude_source = profile.aptitude_source or grade
    replaced["apti_grade"] = cat.clean_grade(_c(aptitude_source))

    if profile.age_type == "double":
        age = dates.age_from_number(_c("year"), _c(_TMP_DOB))
    else:
        age = dates.age_from_date(_c("year"), _c(_TMP_DOB))
    new: dict[str, Column] = {
        "Higher_Edu_Percent": profile.rescale(num.merge_pair(_c(_TMP_A), _c(_TMP_B))),
        "Is_Placed": cat.placement_flag(_c("Company_Name"), profile.not_placed),
        "Age": age,
        "branch_cleaned": cat.classify_with_fallback(_c("branch"), _c("grad_degree"), profile.branch_rules),
    }

    dropped = {"twelfth_percentage", "diploma_percentage"}
    if profile.drop_branch_inputs:
        dropped |= {"branch", "grad_degree"}
    out: list[Column] = []
    for c in df.columns:
        if c in dropped:
            continue
        out.append(replaced[c].alias(c) if c in replaced else _c(c))
    out += [new[n].alias(n) for n in profile.new_columns]
    if "apti_grade" not in df.columns:
        out.append(replaced["apti_grade"].alias("apti_grade"))
    return staged.select(*out)


def clean_dac(df: DataFrame, as_of: _dt.date | str | None = None, free_text: bool = True) -> DataFrame:
    """Clean a dac table: typed marks, repaired rank, dates and scores, derived fields."""
    return clean(df, DAC, as_of, free_text)


def clean_dbda(df: DataFrame) -> DataFrame:
    """Clean a dbda table with its own mark pattern, date rules, scores and age."""
    return clean(df, DBDA)
