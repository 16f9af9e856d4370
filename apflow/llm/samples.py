"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo the number of folds; 0 for a null id."""
    return F.coalesce(F.crc32(id_.cast("string")) % folds, F.lit(0))


def labelled_sample(
    rows: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", seed: int = 11
) -> DataFrame:
    """``rows`` that have a label, with the label as ``label``, for at most ``most`` labels drawn by hash.

    The drawn labels are the small side of the join, and ``most`` bounds their number.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    drawn = (
        known.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "_id"), "_id", "label")
        .limit(most)
    )
    return rows.drop("label").join(F.broadcast(drawn), F.col(id_col).cast("long") == F.col("_id")).drop("_id")
