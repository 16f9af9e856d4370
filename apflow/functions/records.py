"""Record text and message keys for published invoices.

The record text is ``Invoice(`` followed by ``name=value`` for the 17 fields
in declaration order, joined by ``, ``, then ``)``.  Text goes in as it is,
NULL prints as ``null``, and doubles print in Java's shortest round-trip
form (``100.0``, ``1.0E7``, ``NaN``), which is also how Spark casts a double
to a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from apflow.schema import INVOICE_FIELDS, quoted

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def value_text(c: Column) -> Column:
    """A field value as record text; NULL as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def record_text(fields: Sequence[str] = INVOICE_FIELDS, name: str = "Invoice") -> Column:
    """The record text of an invoice row."""
    parts: list[Column] = [F.lit(name + "(")]
    for i, f in enumerate(fields):
        parts.append(F.lit(("" if i == 0 else ", ") + f + "="))
        parts.append(value_text(quoted(f)))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def message_key() -> Column:
    """A fresh random UUID per message."""
    return F.expr("uuid()")


def is_random_uuid(c: Column) -> Column:
    """True where the text is a version-4 random UUID in canonical form."""
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))
