"""Vendor name spellings that denote the same vendor.

Two spellings fall in one cluster when they share a cluster key: the name
in lower case with accents folded, ``&`` read as ``and``, punctuation and white
space as single spaces, and a legal form at the end in its short spelling
(``Limited`` as ``ltd``, ``L.L.C.`` as ``llc``).  Different legal forms are
different companies and stay apart.  The key is a column expression, so
clustering is one grouped aggregation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Long spellings of legal forms and the short ones they equal.
LEGAL_FORMS: dict[str, str] = {
    "limited": "ltd", "incorporated": "inc", "corporation": "corp", "company": "co",
}

# Marks that stand on their own after the letter that they belong to.
COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def _plain_letters() -> dict[str, str]:
    """Small letters that Unicode takes apart into a letter and marks, or names a Latin letter with a stroke."""
    plain = {}
    for letter in map(chr, range(0xC0, 0x2000)):
        base, *marks = unicodedata.normalize("NFD", letter)
        stroke = re.fullmatch(r"LATIN SMALL LETTER ([A-Z]) WITH STROKE", unicodedata.name(letter, ""))
        if letter.islower() and marks and all("\u0300" <= m <= "\u036f" for m in marks):
            plain[letter] = base
        elif stroke:
            plain[letter] = stroke[1].lower()
    return plain


PLAIN_LETTERS = _plain_letters()


def cluster_key(name: Column) -> Column:
    """The cluster key of a vendor name; NULL for NULL names and names without letters or digits."""
    k = F.translate(F.lower(name), "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))
    k = F.regexp_replace(k, COMBINING_MARKS, "")
    k = F.regexp_replace(k, "&", " and ")
    k = F.regexp_replace(k, r"(?<=(^|[^\p{L}\p{N}])\p{L})\.(?=\p{L}(\.|[^\p{L}\p{N}]|$))", "")
    k = F.trim(F.regexp_replace(k, r"[^\p{L}\p{N}]+", " "))
    for long, short in LEGAL_FORMS.items():
        k = F.regexp_replace(k, f" {long}$", f" {short}")
    return F.when(k != "", k)


def vendor_name_clusters(raw: DataFrame, column: str = "InvoiceVendorName") -> DataFrame:
    """Per exact spelling: its cluster key, the cluster's most used spelling, sizes and row count.

    Only clusters with more than one spelling are listed.
    """
    spellings = (
        raw.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("cluster_key", cluster_key(F.col("spelling")))
        .where(F.col("cluster_key").isNotNull())
    )
    clusters = spellings.groupBy("cluster_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("cluster_rows"),
        F.max(F.struct(F.col("rows"), F.col("spelling"))).getField("spelling").alias("canonical"),
    )
    return (
        spellings.join(clusters.where(F.col("spellings") > 1), "cluster_key")
        .select("cluster_key", "canonical", "spelling", "rows", "spellings", "cluster_rows")
    )
