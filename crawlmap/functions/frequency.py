"""Change-frequency arithmetic shared by every entry generator.

A listing or item's change cadence is "days per change": its age in days
divided by the number of changes seen.  The quotient is an exact decimal
rounded half up to four places, so 70004 / 20001 is 3.5000 and labelled
``daily`` (a binary double would make it 3.50002 and ``weekly``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVAL_TYPE = "decimal(20,4)"
PRIORITY_TYPE = "decimal(2,1)"

# Upper bounds (inclusive, in days per change) of each frequency label.
FREQUENCY_BOUNDS = (("daily", "3.5"), ("weekly", "14"), ("monthly", "91"))

# Document order of sitemap sections.
SECTION_RANK = {
    "home": 1, "blog": 2, "pages": 3, "posts": 4, "custom_types": 5, "categories": 6,
    "tags": 7, "authors": 8, "years": 9, "months": 10, "days": 11, "extras": 12,
}


def days_per_change(age_days: Column, changes: Column) -> Column:
    """``age_days / changes`` as an exact decimal rounded half up to 4 places.

    Null when there are no changes or the age is unknown.  The operands are
    widened so the intermediate quotient keeps 21 decimals, which rules out
    double rounding for any realistic count.
    """
    quotient = age_days.cast("decimal(10,0)") / changes.cast("decimal(20,0)")
    return (F.when(changes.isNull() | (changes <= 0) | age_days.isNull(), F.lit(None))
            .otherwise(F.round(quotient, 4)).cast(INTERVAL_TYPE))


def frequency_label(interval: Column) -> Column:
    """Label a days-per-change decimal; no signal (null) means ``yearly``."""
    expr = F.when(interval.isNull(), F.lit("yearly"))
    for label, bound in FREQUENCY_BOUNDS:
        expr = expr.when(interval <= F.lit(bound).cast(INTERVAL_TYPE), F.lit(label))
    return expr.otherwise(F.lit("yearly"))


NUMERIC_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def label_raw_frequency(raw: Column) -> Column:
    """Label a caller-supplied frequency: numbers by the thresholds, labels unchanged.

    Null, empty or exactly '0' means no signal (``yearly``).  Any other text
    that is not a plain decimal number passes through untouched.  A number of any length has a
    label: beyond the range of the interval type it is far above or below all thresholds.
    """
    numeric = raw.rlike(NUMERIC_TEXT)
    # Fifteen digits before the point and six behind it decide every threshold after rounding to four places.
    whole = F.regexp_extract(raw, r"\A[+-]?0*([0-9]*)", 1)
    value = F.round(F.regexp_extract(raw, r"\A([+-]?[0-9]+(\.[0-9]{1,6})?)", 1).try_cast("decimal(38,6)"), 4).try_cast(INTERVAL_TYPE)
    value = F.when(F.length(whole) <= 15, value).otherwise(
        F.when(raw.startswith("-"), F.lit("-1")).otherwise(F.lit("1000")).cast(INTERVAL_TYPE))
    return (F.when(raw.isNull() | (raw == "") | (raw == "0"), F.lit("yearly"))
            .when(numeric, frequency_label(value))
            .otherwise(raw))


def priority(value: float | str) -> Column:
    return F.lit(str(value)).cast(PRIORITY_TYPE)


def section_rank(section: Column) -> Column:
    expr = None
    for name, rank in SECTION_RANK.items():
        expr = (F.when(section == name, F.lit(rank)) if expr is None
                else expr.when(section == name, F.lit(rank)))
    return expr.otherwise(F.lit(99))
