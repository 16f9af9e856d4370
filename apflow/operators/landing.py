"""Landed invoice files: which arrived after the day in their name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_DAY_PATTERN = r"^ap_drop_([0-9]{8})_"


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_landed_files(deliveries: DataFrame) -> DataFrame:
    """Files whose first delivery (UTC day) is after the valid yyyymmdd day in their name.

    Per file: the name day, the first delivery, whole days late and the
    number of distinct lines.  Lines are counted by first reducing to distinct
    (file, line) pairs, which is combined map-side.
    """
    day_text = F.regexp_extract(F.col("file_name"), NAME_DAY_PATTERN, 1)
    per_line = deliveries.groupBy("file_name", "line_no").agg(F.min("delivered_at").alias("first_at"))
    per_file = per_line.groupBy("file_name").agg(
        F.min("first_at").alias("first_delivered_at"), F.count(F.lit(1)).alias("lines")
    )
    named = per_file.withColumn("name_day", F.try_to_date(day_text, "yyyyMMdd"))
    landed = named.withColumn("_day", utc_day(F.col("first_delivered_at")))
    return landed.where(F.col("name_day").isNotNull() & (F.col("_day") > F.col("name_day"))).select(
        "file_name",
        "name_day",
        "first_delivered_at",
        F.datediff(F.col("_day"), F.col("name_day")).alias("days_late"),
        "lines",
    )


LATE_LANDED_FILES_SQL = (
    "WITH f AS (SELECT file_name, min(delivered_at) AS first_delivered_at, count(DISTINCT line_no) AS lines, "
    "TRY(strptime(regexp_extract(file_name, '^ap_drop_([0-9]{8})_', 1), '%Y%m%d'))::DATE AS name_day "
    "FROM invoice_deliveries GROUP BY 1) "
    "SELECT file_name, name_day, first_delivered_at, "
    "CAST(CAST(timezone('UTC', first_delivered_at) AS DATE) - name_day AS INTEGER) AS days_late, lines FROM f "
    "WHERE name_day IS NOT NULL AND CAST(timezone('UTC', first_delivered_at) AS DATE) > name_day"
)
