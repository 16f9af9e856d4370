"""White-space handling shared by the text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII tab to carriage return, the file/group/record/unit
# separators, NEL, and every space or line/paragraph separator (Z categories,
# which include the non-breaking spaces).
UNICODE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\p{Z}]"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normal_form(c: Column) -> Column:
    """Text with surrounding white space removed, in lower case."""
    return F.lower(strip_space(c))
