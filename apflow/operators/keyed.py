"""One row per invoice number: deduplication, the keyed table and its merge.

Choosing a row per key is an aggregation: the minimum of a struct whose
leading fields encode the order.  Spark combines it map-side, so even a key
holding a third of all rows shrinks to one candidate per task before the
shuffle, and no task ever holds a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apflow.operators.averages import above_vendor_average
from apflow.operators.lateness import late_invoices
from apflow.schema import INVOICE_FIELDS, KEY_FIELD
from apflow.sql_reference import TYPED_CTE, date_sql

NON_KEY_FIELDS: tuple[str, ...] = tuple(f for f in INVOICE_FIELDS if f != KEY_FIELD)
BATCH = "batch"
TARGET = "target"


def first_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    descending: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep, per non-NULL ``key``, the first row in the given order.

    ``order`` columns sort ascending with NULL last (NaN above every number);
    ``descending`` columns, which must be numeric and non-NULL, come first
    and sort descending.  Output: ``key``, the ``order`` columns and ``carry``
    columns of the winning row.
    """
    parts: list[Column] = [(-F.col(c)).alias(f"d{i}") for i, c in enumerate(descending)]
    for i, c in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    if carry:
        parts.append(F.struct(*[F.col(c) for c in carry]).alias("carry"))
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*parts)).alias("_best"))
    )
    return best.select(
        key,
        *[F.col(f"_best.v{i}").alias(c) for i, c in enumerate(order)],
        *[F.col(f"_best.carry.{c}").alias(c) for c in carry],
    )


def dedup_invoices_by_key(typed: DataFrame) -> DataFrame:
    """One typed row per invoice number: the first by the other 16 fields."""
    return first_per_key(typed, KEY_FIELD, NON_KEY_FIELDS).select(*INVOICE_FIELDS)


def published_rows(typed: DataFrame) -> DataFrame:
    """Rows sent by the two publishing jobs: above-average (batch 1), then late (batch 2)."""
    return above_vendor_average(typed).withColumn(BATCH, F.lit(1)).unionByName(
        late_invoices(typed).withColumn(BATCH, F.lit(2))
    )


def upsert_winners(published: DataFrame) -> DataFrame:
    """Per invoice number the row a keyed upsert keeps: later batch, then field order."""
    return first_per_key(published, KEY_FIELD, NON_KEY_FIELDS, descending=[BATCH]).select(*INVOICE_FIELDS)


def keyed_invoices(typed: DataFrame) -> DataFrame:
    """The keyed table after upserting above-average then late rows into an empty table."""
    return upsert_winners(published_rows(typed))


def merge_keyed(store: DataFrame, updates: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Replace stored rows by key with ``updates`` (one row per key), adding new keys.

    Stored rows whose key is not updated stay unchanged.  Both sides are
    unique on the key, so the anti-join shuffles without skew.
    """
    kept = store.join(updates.select(key), key, "left_anti")
    return updates.select(*store.columns).unionByName(kept)


def stale_keys(store: DataFrame, *extracts: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """Stored rows whose key no extract carries; keys are reduced to distinct values first."""
    current = None
    for e in extracts:
        k = e.select(key).where(F.col(key).isNotNull())
        current = k if current is None else current.unionByName(k)
    current = current.distinct()
    return store.join(current, key, "left_anti")


def table_corrections(store: DataFrame, target: DataFrame, key: str = KEY_FIELD) -> DataFrame:
    """What must change in ``store`` for it to equal ``target``; both hold one row per non-NULL key.

    One row per key on which they differ: ``action`` is ``add``, ``replace`` or
    ``delete``, ``changed_fields`` names the differing fields of a replacement,
    and ``target`` holds the row to write (NULL for a deletion).  NULL equals
    NULL and NaN equals NaN.
    """
    fields = [c for c in target.columns if c != key]
    sides = [
        df.where(F.col(key).isNotNull()).select(key, F.struct(*(fields if name == "held" else target.columns)).alias(name))
        for df, name in ((store, "held"), (target, TARGET))
    ]
    differing = [F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"{TARGET}.{c}")), c) for c in fields]
    both = F.col("held").isNotNull() & F.col(TARGET).isNotNull()
    action = F.when(F.col("held").isNull(), "add").when(F.col(TARGET).isNull(), "delete").otherwise("replace")
    compared = sides[0].join(sides[1], key, "full").select(
        key, action.alias("action"), F.when(both, F.concat_ws(",", *differing)).alias("changed_fields"), TARGET
    )
    return compared.where("changed_fields is null or changed_fields != ''")


_ORDER = ", ".join(f"{f} ASC NULLS LAST" for f in NON_KEY_FIELDS)

DEDUP_INVOICES_BY_KEY_SQL = TYPED_CTE + (
    f"SELECT * FROM typed WHERE invoiceno IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY invoiceno ORDER BY {_ORDER}) = 1"
)

_PUBLISHED_CTE = TYPED_CTE.rstrip("\n") + (
    ", v AS (SELECT invoicevendorname, avg(invoicetotal) AS a FROM typed WHERE invoicevendorname IS NOT NULL "
    "GROUP BY 1)"
    f", d AS (SELECT *, {date_sql('invoicedate')} AS i, {date_sql('invoicerecvddate')} AS r FROM typed)"
    ", published AS (SELECT t.*, 1 AS batch FROM typed t JOIN v USING (invoicevendorname) WHERE t.invoicetotal > v.a "
    "UNION ALL SELECT * EXCLUDE (i, r), 2 AS batch FROM d WHERE 12 * (year(r) - year(i)) + month(r) - month(i) > 12 "
    "OR (12 * (year(r) - year(i)) + month(r) - month(i) = 12 AND day(r) > day(i) "
    "AND NOT (r = last_day(r) AND i = last_day(i))))\n"
)

KEYED_INVOICES_SQL = _PUBLISHED_CTE + (
    f"SELECT * EXCLUDE (batch) FROM published WHERE invoiceno IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY invoiceno ORDER BY batch DESC, {_ORDER}) = 1"
)

KEYED_STORE_MERGE_SQL = (
    f"WITH k AS ({KEYED_INVOICES_SQL}) SELECT * FROM k UNION ALL "
    "SELECT * FROM invoice_store WHERE invoiceno NOT IN (SELECT invoiceno FROM k)"
)

STALE_STORE_KEYS_SQL = (
    "SELECT * FROM invoice_store s WHERE NOT EXISTS (SELECT 1 FROM ap_invoices a WHERE a.InvoiceNo = s.invoiceno) "
    "AND NOT EXISTS (SELECT 1 FROM legacy_invoice_extract l WHERE l.INVOICENO = s.invoiceno)"
)

_CHANGED = ", ".join(f"CASE WHEN s.{f} IS DISTINCT FROM k.{f} THEN '{f}' END" for f in NON_KEY_FIELDS)

KEYED_STORE_REPAIR_SQL = (
    f"WITH k AS ({KEYED_INVOICES_SQL}), c AS (SELECT coalesce(k.invoiceno, s.invoiceno) AS invoiceno, "
    "CASE WHEN s.invoiceno IS NULL THEN 'add' WHEN k.invoiceno IS NULL THEN 'delete' ELSE 'replace' END AS action, "
    f"concat_ws(',', {_CHANGED}) AS changed FROM k FULL JOIN invoice_store s ON k.invoiceno = s.invoiceno) "
    "SELECT invoiceno, action, CASE WHEN action = 'replace' THEN changed END AS changed_fields FROM c "
    "WHERE action != 'replace' OR changed != ''"
)
