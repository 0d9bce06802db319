"""Reading numbers held as text: API counters, legacy fields and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewpulse.functions.text import WS

# A signed run of ASCII digits: the only form an API counter may take.
COUNTER_TEXT = r"^[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional whitespace (what Python's float() accepts, minus nan, inf and '_').
NUMBER_TEXT = rf"^[{WS}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{WS}]*$"

# Duration parts of an ISO-8601 text: digits followed by a unit letter.
DURATION_PART = r"([0-9]+)([HMS])"

LONG_MAX = 9_223_372_036_854_775_807
LONG_MIN = -9_223_372_036_854_775_808


def is_counter_text(c: Column) -> Column:
    """True when the text is a signed digit run that fits 64 bits."""
    return c.rlike(COUNTER_TEXT) & c.try_cast("long").isNotNull()


def counter_or_zero(c: Column) -> Column:
    """An API counter text as a long, 0 when absent."""
    return F.coalesce(c, F.lit("0")).try_cast("long")


def number_to_long(c: Column) -> Column:
    """A numeric text truncated toward zero; null when empty, null or not a number."""
    trimmed = F.regexp_replace(c, f"^[{WS}]+|[{WS}]+$", "")
    value = F.when(c.rlike(NUMBER_TEXT), trimmed.try_cast("double"))
    return F.when(
        (value >= F.lit(float(LONG_MIN))) & (value < F.lit(float(LONG_MAX))), value.cast("long")
    )


def duration_seconds(c: Column) -> Column:
    """Seconds of a mixed-format duration text.

    An upper-case 'PT' text sums every digits-and-unit part (H 3600, M 60, S 1),
    so 'PT1.5S' is 5 and 'P1DT2H' is 0; anything else is read as a number and
    truncated toward zero. A failure or a result beyond 64 bits gives 0.
    """
    nums = F.regexp_extract_all(c, F.lit(DURATION_PART), 1)
    units = F.regexp_extract_all(c, F.lit(DURATION_PART), 2)
    parts = F.arrays_zip(nums.alias("n"), units.alias("u"))
    weight = {"H": 3600, "M": 60, "S": 1}

    def add(acc: Column, p: Column) -> Column:
        mult = (
            F.when(p["u"] == "H", F.lit(weight["H"]))
            .when(p["u"] == "M", F.lit(weight["M"]))
            .otherwise(F.lit(weight["S"]))
        )
        return F.try_add(acc, F.try_multiply(p["n"].try_cast("long"), mult.cast("long")))

    iso = F.aggregate(parts, F.lit(0).cast("long"), add)
    # A digit run too long for a long turns the sum null, which reads as 0.
    iso = F.when(F.forall(nums, lambda n: n.try_cast("long").isNotNull()), iso)
    seconds = F.when(c.startswith("PT"), iso).otherwise(number_to_long(c))
    return F.coalesce(seconds, F.lit(0).cast("long"))
