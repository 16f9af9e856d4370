"""Registered vendors whose names are nearly those of invoiced vendors that the register lacks.

Comparing every name with every other is out of the question, so pairs meet on
pieces of their keys.  A registered key is cut into two pieces more than edits are
possible, so a near name holds at least two of them.  Names meet only where both
agree: one piece alone, such as a legal form or the end of a trade, is shared by too many.

The two can be chosen so that the edits before, between and after them are at most
as many as the pieces there.  This bounds how far each lies from its place.
Pairs that meet are then measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apflow.operators.names import cluster_key
from apflow.session import stored

#: One edit is allowed for so many characters of the longer key.
CHARS_PER_EDIT = 5
#: What two keys must agree in to meet: the registered key's length, the edits allowed, and which two pieces hold what.
MEET = ["length", "edits", "i", "j", "one", "other"]


def _cut(text: str, i: str, shift: Column | int = 0) -> Column:
    """The characters of ``text`` where piece ``i`` of a registered key lies, moved by ``shift``."""
    start, end = (F.floor((F.col(i) + n) * F.col("length") / (F.col("edits") + 2)) for n in (0, 1))
    return F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))


def _each(name: str, first: Column | int, last: Column | int) -> Column:
    """One row for every whole number from ``first`` to ``last``."""
    first, last = (F.lit(x).cast("int") for x in (first, last))
    return F.explode(F.when(first <= last, F.sequence(first, last))).alias(name)


def _with_two_pieces(keys: DataFrame) -> DataFrame:
    """Every choice ``i`` < ``j`` of two among the pieces of a key, which are two more than its ``edits``."""
    return keys.select("*", _each("i", 0, F.col("edits"))).select("*", _each("j", F.col("i") + 1, F.col("edits") + 1))


def _pieces(keys: DataFrame) -> DataFrame:
    """Two pieces of every registered key: ``length``, ``edits``, ``i``, ``j``, ``one``, ``other``, ``registered``."""
    length = F.length("registered")
    most = F.floor(length / (CHARS_PER_EDIT - 1))  # with a partner that is longer by all the edits
    each = keys.where(length >= CHARS_PER_EDIT - 1).select(
        "registered", length.alias("length"), _each("edits", F.floor(length / CHARS_PER_EDIT), most)
    )
    return _with_two_pieces(each).select(*MEET[:4], _cut("registered", "i").alias("one"), _cut("registered", "j").alias("other"), "registered")


def _probes(names: DataFrame) -> DataFrame:
    """What a near registered key could hold of each name: ``length``, ``edits``, ``i``, ``j``, ``one``, ``other``, ``invoiced``."""
    own, length, edits, i, j = F.length("invoiced"), *map(F.col, MEET[:4])
    least = own - F.floor(own / CHARS_PER_EDIT)
    most = F.floor(own * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1))
    by_length = names.where(own >= CHARS_PER_EDIT - 1).select("invoiced", _each("length", least, most))
    by_edits = by_length.withColumn("edits", F.floor(F.greatest(length, own) / CHARS_PER_EDIT))
    moved = _with_two_pieces(by_edits).select("*", _each("moved", -i, i))
    both = moved.select("*", _each("further", i + 1 - j, j - i - 1))
    both = both.where(F.abs(own - length - F.col("moved") - F.col("further")) <= edits + 1 - j)
    one, other = _cut("invoiced", "i", F.col("moved")), _cut("invoiced", "j", F.col("moved") + F.col("further"))
    return both.select(*MEET[:4], one.alias("one"), other.alias("other"), "invoiced")


def near_keys(names: DataFrame, register: DataFrame) -> DataFrame:
    """Each pair of ``invoiced`` and ``registered`` keys with few enough edits between them, and their ``distance``.

    Both tables hold distinct keys; equal keys count as a pair with distance 0 from 4 characters on.
    The pieces take little space but meet many times, so they are dealt into a fixed number of
    partitions, which Spark does not merge by their size.
    """
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = _probes(names).repartition(parts, *MEET).join(_pieces(register).repartition(parts, *MEET), MEET)
    distance = F.call_function("levenshtein", F.col("invoiced"), F.col("registered"), F.col("edits").cast("int"))
    return met.select("invoiced", "registered", distance.alias("distance")).where("distance >= 0").distinct()


def vendor_register_lookalikes(raw: DataFrame, register: DataFrame, column: str = "InvoiceVendorName") -> DataFrame:
    """Per invoiced name whose key the register lacks: every register row within a fifth of the longer key's length.

    ``distance`` counts characters inserted, deleted or replaced between the keys.
    """
    names = raw.select(F.col(column).alias("invoicevendorname")).distinct()
    names = names.withColumn("invoiced", cluster_key(F.col("invoicevendorname"))).where("invoiced is not null")
    rows = register.select("vendor_code", "vendor_name", cluster_key(F.col("vendor_name")).alias("registered"))
    rows = stored(rows.where("registered is not null"), "register-keys")
    known = rows.select("registered").distinct()
    missing = stored(names.join(known, names["invoiced"] == known["registered"], "left_anti"), "unregistered-vendors")
    near = near_keys(missing.select("invoiced").distinct(), known)
    return missing.join(near, "invoiced").join(rows, "registered").select("invoicevendorname", "vendor_code", "vendor_name", "distance")
