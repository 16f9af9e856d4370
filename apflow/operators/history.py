"""Every version of each invoice, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apflow.schema import INVOICE_FIELDS, KEY_FIELD


def invoice_history(store: DataFrame, taken: DataFrame) -> DataFrame:
    """Versions of each non-NULL invoice number with ``valid_from`` and ``valid_to``.

    ``store`` holds the first versions (one row per key, in force from the
    start), ``taken`` the delivered lines.  Of several lines of one invoice in
    one delivery time, the larger file name and then line number counts.  A
    version equal to the one before it is dropped; a return to older content
    is a new version.
    """
    row = F.struct(*INVOICE_FIELDS).alias("row")
    delivered = (
        taken.where(F.col(KEY_FIELD).isNotNull())
        .groupBy(KEY_FIELD, F.col("delivered_at").alias("valid_from"))
        .agg(F.max(F.struct("file_name", "line_no", row)).alias("_last"))
        .select(KEY_FIELD, "valid_from", F.col("_last.row").alias("row"))
    )
    first = store.where(F.col(KEY_FIELD).isNotNull()).select(KEY_FIELD, F.lit(None).cast("timestamp").alias("valid_from"), row)
    in_order = Window.partitionBy(KEY_FIELD).orderBy(F.col("valid_from").asc_nulls_first())
    changed = (
        first.unionByName(delivered)
        .withColumn("_same", F.col("row").eqNullSafe(F.lag("row").over(in_order)))
        .where(~F.col("_same"))
    )
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_order)).select("row.*", "valid_from", "valid_to")


def invoices_as_held(billed: DataFrame, versions: DataFrame, carry: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Each billed row beside the version of its invoice that was in force when it was delivered.

    ``versions`` is what ``invoice_history`` gives.  Versions and rows of one
    invoice number are put in order of time, and each row takes the last version before it
    (one from the same moment included).  So the work grows with the rows, not with pairs of rows
    and versions.  Rows without a number go round the shuffle, since they have no version.

    ``finding`` is ``unknown`` without a version, ``same`` if status and total equal its own, or ``differs``.
    """
    status, total, at = "invoicestatusdesc", "invoicetotal", "delivered_at"
    row = billed.select(*carry, at, KEY_FIELD, status, total)
    held = F.struct("valid_from", status, total)
    none = F.lit(None).cast(versions.select(held.alias("h")).schema["h"].dataType)
    known = versions.select(
        *[F.lit(None).cast(billed.schema[c].dataType).alias(c) for c in carry],
        F.col("valid_from").alias(at), KEY_FIELD, status, total, held.alias("held"), F.lit(False).alias("is_row"),
    )
    asked = row.where(F.col(KEY_FIELD).isNotNull()).withColumns({"held": none, "is_row": F.lit(True)})
    before = Window.partitionBy(KEY_FIELD).orderBy(F.col(at).asc_nulls_first(), "is_row").rowsBetween(Window.unboundedPreceding, 0)
    found = known.unionByName(asked).withColumn("held", F.last("held", ignorenulls=True).over(before)).where("is_row")
    found = found.drop("is_row").unionByName(row.where(F.col(KEY_FIELD).isNull()).withColumn("held", none))
    same = F.col(status).eqNullSafe(F.col(f"held.{status}")) & F.col(total).eqNullSafe(F.col(f"held.{total}"))
    return found.select(
        *carry, at, KEY_FIELD, status, total,
        F.col("held.valid_from").alias("held_from"),
        F.col(f"held.{status}").alias("held_status"),
        F.col(f"held.{total}").alias("held_total"),
        F.when(F.col("held").isNull(), "unknown").when(same, "same").otherwise("differs").alias("finding"),
    )
