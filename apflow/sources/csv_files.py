"""Invoice CSV files that round-trip every text value.

The writer quotes every field, escapes quotes by doubling them and keeps
leading and trailing spaces; the reader takes the header for names, reads
every column as text and allows quoted line breaks.  A value written and read
back is unchanged, except that empty text reads back as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apflow.sources.extracts import typed_invoices

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_invoice_csv(df: DataFrame, path: str) -> None:
    """Write text columns as CSV files with a header, replacing ``path``.

    One file per partition; every file carries the header, so any subset of
    the files reads back on its own.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_round_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files written by ``write_invoice_csv``; every column is text."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_invoice_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load every CSV file below ``folder`` as typed invoices, each bound by its own header.

    Headers may differ in case, order and extra columns.  ``source`` names the
    subfolder that holds the file.  One distributed pass finds the files' header
    lines; files with one header are then read together.  A file that lacks a
    field raises ``SchemaBindingError`` before any row is read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    headers = (
        lines.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), "value")
        .groupBy("file")
        .agg(F.min_by("value", "place").alias("header"))
    )
    # File addresses come percent-encoded; a plus sign stands for itself.
    file = F.url_decode(F.regexp_replace("file", r"\+", "%2B"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list(file)).alias("files")).orderBy("header").collect()
    if not groups:
        raise ValueError(f"no CSV file with a header in {folder}")
    parts = []
    for group in groups:
        rows = spark.read.options(**READ_OPTIONS).csv(group.files)
        named = rows.withColumn("source", F.element_at(F.split("_metadata.file_path", "/"), -2))
        parts.append(typed_invoices(named, keep=["source"]))
    return reduce(DataFrame.unionByName, parts)
