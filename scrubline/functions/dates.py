"""Birth-date repair for hand-typed text, as native Spark expressions.

Two rule sets exist.  The ``dac`` rules read many shapes and put the
month first when the order is ambiguous (:func:`parse_date_flexible`,
then :func:`parse_date_free_text` for the shapes it leaves).  The
``dbda`` rules normalise the text step by step and then try an ordered
list of day-first formats (:func:`clean_date`).

Nothing here calls Python per row: every step is a regex, a lookup map or
a guarded cast, so the whole repair runs inside the JVM and any bad
input gives NULL instead of an error.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.numbers import to_double_plain
from scrubline.functions.text import strip_ws

# English month names, in calendar order.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
# Three-letter abbreviations, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# English weekday names: full and three-letter forms.
WEEKDAY_NAMES = (
    "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
    "mon", "tue", "wed", "thu", "fri", "sat", "sun",
)

# Whole-value fixes applied to dac birth dates before parsing.
DOB_PATCHES: Mapping[str, str] = {
    "14 januray 1997": "14 January 1997",
    "6 jully 1997": "6 July 1997",
}

# Whole-word month misspellings corrected by the dbda rules.
MONTH_TYPOS: Mapping[str, tuple[str, ...]] = {
    "january": ("januray", "janauary", "janury", "janurary"),
    "february": ("febraury", "febuary"),
    "march": ("marhc", "marchh"),
    "april": ("aprill", "aprilr", "arp"),
    "june": ("junne",),
    "july": ("jully", "juley"),
    "august": ("agust", "augest"),
    "september": ("setember", "sepember", "sepetember"),
    "october": ("octuber", "octobr"),
    "november": ("novembar", "novemebr"),
    "december": ("decmber", "decembar"),
}

DEFAULT_AS_OF = _dt.date(2025, 1, 15)


def _month_lookup() -> Column:
    """Map from lower-case month words (full, three letters, ``sept``) to 1-12."""
    pairs: list[Column] = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(i)]
        if name[:3] != name:
            pairs += [F.lit(name[:3]), F.lit(i)]
    pairs += [F.lit("sept"), F.lit(9)]
    return F.create_map(*pairs)


def _month_number(word: Column) -> Column:
    return F.try_element_at(_month_lookup(), F.lower(word))


def make_date_or_null(y: Column, m: Column, d: Column) -> Column:
    """Date from integer parts, NULL when the parts do not form a real date (year 1 to 9999).

    Each part is referenced once, so nesting this in other rules does not
    multiply expression trees.
    """
    ts = F.try_make_timestamp_ntz(F.nullif(y, F.lit(0)), m, d, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def _as_of_date(as_of: _dt.date | str | None) -> _dt.date:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


# --------------------------------------------------------------------------
# dac rules
# --------------------------------------------------------------------------

def patch_values(c: Column, mapping: Mapping[str, str] = DOB_PATCHES) -> Column:
    """Replace whole values exactly (case-sensitive); other values pass through."""
    expr = None
    for bad, good in mapping.items():
        expr = F.when(c == bad, F.lit(good)) if expr is None else expr.when(c == bad, F.lit(good))
    return c if expr is None else expr.otherwise(c)


# Each field is a number or a word.
_FIELD = r"(?:([0-9]{1,4})(?:st|nd|rd|th)?|([a-z]+))"
_SEP = r"[\s,./-]+"
_TIME = r"(?:(?:\s+|t)[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
FLEXIBLE_SHAPE = "^" + _FIELD + _SEP + _FIELD + _SEP + _FIELD + _TIME + "$"


def _two_digit_year(value: Column, digits: Column, as_of: _dt.date) -> Column:
    """Full year: one- or two-digit years land within 50 years before and 49 after ``as_of``."""
    base = as_of.year - 50
    return F.when(digits <= 2, F.lit(base) + F.pmod(value - F.lit(base), F.lit(100))).otherwise(value)


def _date_fields(t: Column, text: Column) -> Column:
    """Number and word of the three fields of lower-cased, trimmed text, none if it has another shape, and ``text`` itself."""
    # One match finds them all.  Lower-cased text has no "A", so nothing else is split.
    marked = F.regexp_replace(t, FLEXIBLE_SHAPE, "".join(f"A${i}" for i in range(1, 7)))
    return F.struct(text.alias("text"), F.split(marked, "A").alias("parts"))


def _date_numbers(fields: Column) -> Column:
    """What each field says: its leading number, that number's digits, and its month if it is a word."""
    found = [fields["text"].alias("text")]
    for i in (1, 2, 3):
        digits = F.get(fields["parts"], F.lit(2 * i - 1))
        found += [digits.try_cast("int").alias(f"n{i}"), F.length(digits).alias(f"digits{i}")]
    return F.struct(*found, *[_month_number(F.get(fields["parts"], F.lit(2 * i))).alias(f"m{i}") for i in (1, 2)])


def _flexible_date(numbers: Column, as_of: _dt.date) -> Column:
    """Month-first reading of three fields."""
    n1, n2, n3 = nums = [numbers[f"n{i}"] for i in (1, 2, 3)]
    m1, m2 = numbers["m1"], numbers["m2"]

    def year(i: int) -> Column:
        return _two_digit_year(nums[i - 1], numbers[f"digits{i}"], as_of)

    all_num = n1.isNotNull() & n2.isNotNull() & n3.isNotNull()
    name_mid = n1.isNotNull() & m2.isNotNull() & n3.isNotNull()
    name_first = m1.isNotNull() & n2.isNotNull() & n3.isNotNull()
    # Which field holds the year: 1 (year first), 2 (month, year, day) or 3.
    year_at = (
        F.when((all_num | name_mid) & (n1 > 31), 1)
        .when(name_first & (n2 > 31), 2)
        .when(all_num | name_mid | name_first, 3)
    )
    y = F.when(year_at == 1, year(1)).when(year_at == 2, year(2)).when(year_at == 3, year(3))
    m = (
        F.when(all_num & (n1 > 12), n2)
        .when(all_num, n1)
        .when(name_mid, m2)
        .when(name_first, m1)
    )
    d = (
        F.when(year_at == 3, F.when(all_num & (n1 > 12), n1).when(all_num, n2).when(name_mid, n1).otherwise(n2))
        .when(year_at.isNotNull(), n3)
    )
    return make_date_or_null(y, m, d)


def parse_date_flexible(c: Column, as_of: _dt.date | str | None = None) -> Column:
    """Parse three-field dates, month first when ambiguous.

    Fields are separated by spaces, ``-``, ``/``, ``.`` or commas and may be
    followed by a time of day; a day may carry ``st``, ``nd``, ``rd`` or
    ``th``; month names are English (full, three letters or ``Sept``).
    All numeric: year-month-day if the first field exceeds 31, else
    day-month-year if it exceeds 12, else month-day-year.  Month name
    second: year-month-day if the first field exceeds 31, else
    day-month-year.  Month name first: month-year-day if the second field
    exceeds 31, else month-day-year.  Impossible dates give NULL.
    """
    return _in_steps(c, flexible_steps(as_of))


def _in_steps(c: Column, steps: list[Callable[[Column], Column]]) -> Column:
    """All steps as one expression.  Each value is bound by a function, or its tree would be copied into every use."""
    for step in steps:
        c = F.transform(F.array(c), step)[0]
    return c


def flexible_steps(as_of: _dt.date | str | None = None) -> list[Callable[[Column], Column]]:
    """:func:`parse_date_flexible` in steps, each of which uses what the one before it gives many times."""
    return [
        lambda c: F.lower(strip_ws(c)), lambda t: _date_fields(t, t), _date_numbers,
        lambda numbers: _flexible_date(numbers, _as_of_date(as_of)),
    ]


_WEEKDAY_PREFIX = r"^(" + "|".join(WEEKDAY_NAMES) + r")(?:\s*,\s*|\s+)"
# A weekday name followed by a day and "of": the three are replaced by the day.
_WEEKDAY_DAY_OF = _WEEKDAY_PREFIX + r"([0-9]{1,2}(?:st|nd|rd|th)?)\s+of\s+"
_MONTH_WORD = r"[a-z]+"


def parse_date_free_text(c: Column, as_of: _dt.date | str | None = None) -> Column:
    """:func:`parse_date_flexible`, extended with free-text shapes.

    Where the flexible parse fails: eight digits read as ``yyyymmdd``; a
    weekday name and optional comma before a flexible date, where ``of``
    may stand between day and month; a month name with a four-digit year
    (day from ``as_of``); a four-digit year alone (month and day from
    ``as_of``).
    """
    return _in_steps(c, free_text_steps(as_of))


def free_text_steps(as_of: _dt.date | str | None = None) -> list[Callable[[Column], Column]]:
    """:func:`parse_date_free_text` in steps, each of which uses what the one before it gives many times."""
    def fields(t: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(t, _WEEKDAY_DAY_OF, "$2 "), _WEEKDAY_PREFIX, "")
        # Only words can name a weekday.
        return _date_fields(F.when(F.substring(t, 1, 1).between("a", "z"), plain).otherwise(t), t)

    def date(numbers: Column) -> Column:
        day0 = _as_of_date(as_of)
        return F.coalesce(_flexible_date(numbers, day0), _other_date(numbers["text"], day0))

    return [lambda c: F.lower(strip_ws(c)), fields, _date_numbers, date]


def _other_date(t: Column, day0: _dt.date) -> Column:
    """Dates of eight digits, and those that lack a day or a month."""
    month_year = r"^(" + _MONTH_WORD + r")[\s,./-]+([0-9]{4})$"
    year_month = r"^([0-9]{4})[\s,./-]+(" + _MONTH_WORD + r")$"
    compact = make_date_or_null(
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 5, 2).try_cast("int"),
        F.substring(t, 7, 2).try_cast("int"),
    )
    by_month_year = make_date_or_null(
        F.regexp_extract(t, month_year, 2).try_cast("int"),
        _month_number(F.regexp_extract(t, month_year, 1)),
        F.lit(day0.day),
    )
    by_year_month = make_date_or_null(
        F.regexp_extract(t, year_month, 1).try_cast("int"),
        _month_number(F.regexp_extract(t, year_month, 2)),
        F.lit(day0.day),
    )
    year_only = make_date_or_null(t.try_cast("int"), F.lit(day0.month), F.lit(day0.day))
    return (
        F.when(t.rlike(r"^[0-9]{8}$"), compact)
        .when(t.rlike(month_year), by_month_year)
        .when(t.rlike(year_month), by_year_month)
        .when(t.rlike(r"^[0-9]{4}$"), year_only)
    )


def parse_dac_dob(c: Column, as_of: _dt.date | str | None = None, free_text: bool = True) -> Column:
    """The full dac birth-date repair: whole-value patches, then parsing."""
    return _in_steps(patch_values(c), free_text_steps(as_of) if free_text else flexible_steps(as_of))


# --------------------------------------------------------------------------
# dbda rules
# --------------------------------------------------------------------------

def fix_month_typos(c: Column, typos: Mapping[str, tuple[str, ...]] = MONTH_TYPOS) -> Column:
    """Strip and lower-case, then correct misspelt month names as whole words."""
    t = F.lower(strip_ws(c))
    mended = t
    for month, wrong in typos.items():
        mended = F.regexp_replace(mended, r"\b(" + "|".join(wrong) + r")\b", month)
    return F.when(t.rlike("[a-z]{3}"), mended).otherwise(t)


def strip_ordinals(c: Column) -> Column:
    """Remove ``st``, ``nd``, ``rd`` or ``th`` directly after a digit."""
    return F.regexp_replace(c, r"([0-9])(st|nd|rd|th)", "$1")


def unify_delimiters(c: Column) -> Column:
    """Turn every ``/`` and ``.`` into ``-``."""
    return F.translate(c, "/.", "--")


def abbreviate_months(c: Column) -> Column:
    """Replace lower-case full month names, also inside words, by ``Jan`` ... ``Dec``."""
    t = c
    for name, short in zip(MONTH_NAMES, MONTH_ABBREVIATIONS):
        t = F.replace(t, F.lit(name), F.lit(short))
    return t


_D = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_M = r"(1[0-2]|0[1-9]|[1-9])"
_Y4 = r"([0-9]{4})"
_Y2 = r"([0-9]{2})"
_B = r"(" + "|".join(n[:3] for n in MONTH_NAMES) + r")"
_BF = r"(" + "|".join(MONTH_NAMES) + r")"
_S = r"\s+"

# Day-first formats, in the order they are tried: an anchored regex, whatever
# the case, and what its parts are.
DAY_FIRST_FORMATS: tuple[tuple[str, str], ...] = (
    ("^" + _D + "-" + _M + "-" + _Y4 + "$", "dmY"),
    ("^" + _D + "/" + _M + "/" + _Y4 + "$", "dmY"),
    ("^" + _D + _S + _M + _S + _Y4 + "$", "dmY"),
    ("^" + _D + "-" + _B + "-" + _Y2 + "$", "dby"),
    ("^" + _D + "-" + _B + "-" + _Y4 + "$", "dbY"),
    ("^" + _Y4 + "-" + _M + "-" + _D + "$", "Ymd"),
    ("^" + _D + _S + _B + _S + _Y4 + "$", "dbY"),
    ("^" + _D + _S + _BF + _S + _Y4 + "$", "dbY"),
    ("^" + _D + "-" + _M + "-" + _Y2 + "$", "dmy"),
    ("^" + _D + "/" + _M + "/" + _Y2 + "$", "dmy"),
)


def _format_date(t: Column, regex: str, order: str) -> Column:
    rx = "(?i)" + regex
    parts = {key: F.regexp_extract(t, rx, i) for i, key in enumerate(order, start=1)}
    day = parts["d"].try_cast("int")
    month = _month_number(parts["b"]) if "b" in parts else parts["m"].try_cast("int")
    if "Y" in parts:
        year = parts["Y"].try_cast("int")
    else:
        yy = parts["y"].try_cast("int")
        year = yy + F.when(yy >= 69, 1900).otherwise(2000)
    # Most formats don't fit a text, and one test is cheaper than looking for each part.
    return F.when(t.rlike(rx), make_date_or_null(year, month, day))


def parse_date_formats(c: Column, formats: tuple[tuple[str, str], ...] = DAY_FIRST_FORMATS) -> Column:
    """First format that matches the whole text and gives a real date."""
    return F.coalesce(*[_format_date(c, rx, order) for rx, order in formats])


def fix_century(d: Column, min_year: int = 1930) -> Column:
    """Add 100 years, once, to dates before ``min_year``; NULL if the day does not exist then."""
    shifted = F.try_make_timestamp_ntz(F.year(d) + 100, F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))
    return F.when(F.year(d) < min_year, shifted.cast("date")).otherwise(d)


def normalise_dob_text(c: Column) -> Column:
    """dbda text steps: typos, ordinals, delimiters, month abbreviations."""
    return abbreviate_months(unify_delimiters(strip_ordinals(fix_month_typos(c))))


def clean_date(c: Column) -> Column:
    """The whole dbda birth-date repair, from raw text to a date."""
    return fix_century(parse_date_formats(normalise_dob_text(c)))


# --------------------------------------------------------------------------
# typing and age
# --------------------------------------------------------------------------

def iso_to_date(c: Column) -> Column:
    """Text of exactly ``yyyy-MM-dd`` forming a real date; anything else NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def age_from_number(year_text: Column, dob: Column) -> Column:
    """The year field read as a plain number, minus the birth year (a double)."""
    return to_double_plain(year_text) - F.year(dob)


_YEAR_AS_DATE = r"^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[ T].*)?$"


def year_as_date(year_text: Column) -> Column:
    """The year field read as a date: ``2021``, ``2021-09`` and ``2021-09-05`` work."""
    t = strip_ws(year_text)

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(t, _YEAR_AS_DATE, i), F.lit("")).try_cast("int"), F.lit(1))

    return F.when(t.rlike(_YEAR_AS_DATE), make_date_or_null(part(1), part(2), part(3)))


def age_from_date(year_text: Column, dob: Column) -> Column:
    """Year of the year field read as a date, minus the birth year (an int)."""
    return F.year(year_as_date(year_text)) - F.year(dob)
