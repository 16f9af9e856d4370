"""Mix sources to target weights by Poisson replication.

Each source has a target repetition rate: its target share of the mix divided
by the share it has.  How often a document occurs is drawn from the Poisson
distribution with that mean, by inverting the distribution at a number between
0 and 1 that a hash of the document and a seed gives.  The draw needs no state,
repeats exactly when a lost task is run again, and treats every row alone, so a
source that holds a third of all rows is no bottleneck.  A high rate is split into
equal parts, whose draws are added, because a distribution's table grows with its mean.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apflow.llm.blocks import block_count
from apflow.session import new_run_dir


#: Highest mean of one draw.
MOST_MEAN = 500


def hash_uniform(seed: int, *cols: Column) -> Column:
    """A number above 0 and below 1 that follows from the columns' values and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12).cast("double") + 0.5) / F.lit(float(1 << 52))


def poisson_table(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... up to where they reach 1 in double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = F.element_at(state["sums"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["sums"], F.array(total)).alias("sums"))

    table = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])
    return F.when(mean > 0, table).otherwise(F.array(F.lit(1.0)))


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, source_col: str = "source"
) -> DataFrame:
    """``source``, ``rows`` and ``rate`` of every source, null included.

    Targets are ``weights`` (any positive scale; sources not named get 0) or,
    without weights, each source's row count to the power ``exponent``, which
    evens out sources without making them equal.  Rates keep the expected
    number of rows.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("rows").cast("double"), F.lit(exponent)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        found = F.lit(0.0) if named is None else F.coalesce(named[F.col("source")].cast("double"), F.lit(0.0))
        weighted = sizes.withColumn("weight", found)
    totals = weighted.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    if not totals.weight:
        return weighted.select("source", "rows", F.lit(0.0).alias("rate"))
    scale = totals.rows / totals.weight
    return weighted.select("source", "rows", (F.col("weight") * scale / F.col("rows")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.7,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    copy_col: str | None = None,
) -> DataFrame:
    """``docs`` with each row repeated as its source's rate asks, in random order.

    Rows keep their columns; ``copy_col``, if named, numbers the copies of a row
    from 0 and replaces a column of that name.  Rows with a null source form a
    source of their own.  Rows equal in id and text draw the same count.  The table of
    sources is stored before the join, so that Spark knows its size and only
    broadcasts it when it is small.
    """
    spark = docs.sparkSession
    if copy_col:
        docs = docs.drop(copy_col)
    path = new_run_dir(spark, "source-rates")
    rates = repetition_rates(docs, weights, exponent, source_col)
    draws = F.greatest(F.ceil(F.col("rate") / MOST_MEAN), F.lit(1))
    rates.select("source", draws.alias("draws"), poisson_table(F.col("rate") / draws).alias("sums")).write.parquet(path)
    rates = spark.read.parquet(path).select(F.col("source").alias("_source"), F.col("draws").alias("_draws"), F.col("sums").alias("_sums"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    drawn = docs.select(
        row.alias("_row"),
        F.col(source_col).cast("string").alias("_key"),
        hash_uniform(seed, F.col(id_col), F.col(text_col)).alias("_at"),
    ).join(rates, F.col("_key").eqNullSafe(F.col("_source")))

    def add_draw(times: Column, i: Column) -> Column:
        at = F.when(i == 0, F.col("_at")).otherwise(hash_uniform(seed, F.col("_at"), i))
        return times + F.size(F.filter("_sums", lambda total: total < at))

    times = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("_draws") - 1), F.lit(0), add_draw)
    copies = drawn.select("_row", "_at", F.explode(F.sequence(F.lit(0), times)).alias("_copy")).where("_copy > 0")
    order = F.xxhash64(F.lit(seed + 1), F.col("_at"), F.col("_copy"))
    shuffled = copies.withColumn("_order", order).repartition(block_count(spark), "_order").sortWithinPartitions("_order")
    numbered = [(F.col("_copy") - 1).alias(copy_col)] if copy_col else []
    return shuffled.select(*[F.col(f"_row.`{c}`") for c in docs.columns], *numbered)
