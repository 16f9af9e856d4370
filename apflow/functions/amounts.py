"""The amount rule: invoice amount text to a double, bad text to NULL.

After trimming spaces and control characters (up to U+0020) at both ends, a decimal number with optional sign,
fraction and exponent and an optional trailing ``d``/``D``/``f``/``F`` gives
its value; ``NaN`` gives NaN; ``inf`` or ``Infinity`` with an optional sign
gives an infinity.  Anything else (thousands commas, currency signs,
accounting brackets, hexadecimal, non-breaking spaces, blank text) gives NULL
and the row stays.

Spark's own cast is not used alone because it also accepts hexadecimal
floats; the pattern decides what is a number, and the cast only converts text
already known to be decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?$"
NAN_PATTERN = r"(?i)^nan$"
POSITIVE_INFINITY_PATTERN = r"(?i)^\+?(inf|infinity)$"
NEGATIVE_INFINITY_PATTERN = r"(?i)^-(inf|infinity)$"


def parse_amount(text: Column) -> Column:
    """Parse amount text by the amount rule; NULL where it is not a number."""
    t = F.regexp_replace(text, OUTER_SPACE, "")
    return (
        F.when(t.rlike(DECIMAL_PATTERN), F.regexp_replace(t, "[dDfF]$", "").try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(POSITIVE_INFINITY_PATTERN), F.lit(float("inf")))
        .when(t.rlike(NEGATIVE_INFINITY_PATTERN), F.lit(float("-inf")))
    )


def is_bad_amount(text: Column) -> Column:
    """True where the text is present but the amount rule gives NULL."""
    return text.isNotNull() & parse_amount(text).isNull()
