"""Split a table into blocks that one task can hold, by hash or by ranges of an id.

Some operators look at every distinct item (word, window) of the whole corpus.
They group documents into blocks, reduce each block to its distinct items, let
one task per share of the items answer for all blocks, and bring the answers
back to the blocks.  An item that occurs in a third of all documents then
travels once per block, not once per occurrence.

``exchange`` does the asking and answering.  A block deals its items into
``FAN`` shares.  Where there are more blocks than that, the same share of ``FAN``
neighbouring blocks is merged and dealt again, so the number of messages grows with
the number of blocks, not with its square, and all groups stay about as large as a block.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Blocks whose items are merged at once, and shares that they are dealt into.
FAN = 128
#: Bytes of text in a block, about.
BLOCK_BYTES = 6 << 20
#: Ranges of ids that are told apart by quantiles; blocks inside a range split it evenly.
MOST_RANGES = 1_000

ASK, ANSWER = "asker long, share long, items binary", "asker long, share long, answer binary"


def block_count(spark: SparkSession) -> int:
    """Blocks to use: the session's number of shuffle partitions, which users size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_block(blocks: int, *cols: Column) -> Column:
    """A block number from 0 to ``blocks - 1`` by hash."""
    return F.pmod(F.xxhash64(*cols), F.lit(blocks)).cast("int")


def range_starts(df: DataFrame, col: str, blocks: int) -> list[int]:
    """Where ranges of an integer column begin that hold similar numbers of rows, at most ``blocks`` of them.

    Every start occurs in the column; the first is its smallest value.
    """
    shares = [i / blocks for i in range(1, blocks)] or [0.0]
    found = df.agg(F.percentile_approx(F.col(col), shares, 100 * blocks).alias("inner"), F.min(col).alias("least")).first()
    return [] if found.least is None else sorted({found.least, *found.inner})


def range_block(value: Column, starts: list[int]) -> Column:
    """The number of starts at or below a value, found by binary search: 1 for the first range, 0 for null."""
    if not starts:
        return F.lit(0)
    table = F.array(*[F.lit(s).cast("long") for s in starts])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step).otherwise(at)
    )


def text_bytes(text: Column) -> Column:
    """Total length of a text column, as an aggregate."""
    return F.coalesce(F.sum(F.octet_length(text)), F.lit(0))


def blocks_for(total_bytes: int, block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks hold that much text."""
    return -(-total_bytes // block_bytes) or 1


def even_range_block(value: Column, quantiles: list[int], last: int, blocks: int) -> Column:
    """A number from 0 that grows with an integer column and takes about ``blocks`` values, null coming first.

    ``quantiles`` (ascending, at most ``MOST_RANGES``) begin ranges with similar
    numbers of rows, ``last`` is the largest value.  Where more blocks are
    needed, each range is split into equal spans of the value.
    """
    if not quantiles:
        return F.lit(0).cast("long")
    spans = -(-blocks // len(quantiles))
    ends = [*quantiles[1:], last + 1]
    at = range_block(value, quantiles) - 1
    begin, end = (F.get(F.array(*[F.lit(float(x)) for x in xs]), at) for xs in (quantiles, ends))
    span = F.least(F.floor((value.cast("double") - begin) / (end - begin) * spans), F.lit(spans - 1))
    return F.coalesce(at * spans + F.greatest(span, F.lit(0)), F.lit(0)).cast("long")


def _rows(schema: list[tuple[str, pa.DataType]], rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(schema, columns, strict=True)})


def exchange(
    asks: DataFrame,
    askers: int,
    merge: Callable[[list[bytes], int], list[tuple[int, bytes]]],
    answer: Callable[[list[bytes], dict[int, bytes] | None, int], list[bytes]],
    level: int = 0,
) -> DataFrame:
    """Answer each asker's items, looking at each distinct item of all askers once.

    ``asks`` has ``asker`` (from 0 to below ``askers``), ``share`` (below ``FAN``)
    and ``items``, packed by the operator; the result has the ``answer`` to each.
    ``merge(items, level)`` takes the distinct items of several askers and deals
    them by the digit of their hash that follows ``level``.  ``answer(items,
    above, level)`` gives each asker's answer, in order of the askers; ``above``
    holds the answers to what ``merge`` dealt, or is None where these askers are all there are.
    """
    kinds = [("asker", pa.int64()), ("share", pa.int64())]

    def answered(asked: pa.Table, above: dict[int, bytes] | None) -> pa.Table:
        asked = asked.sort_by("asker")
        found = answer(asked["items"].to_pylist(), above, level)
        return pa.table({"asker": asked["asker"], "share": asked["share"], "answer": pa.array(found, pa.binary())})

    if askers <= FAN:
        return asks.groupBy("share").applyInArrow(lambda asked: answered(asked, None), ANSWER)

    def merged(asked: pa.Table) -> pa.Table:
        region, share = asked["region"][0].as_py(), asked["share"][0].as_py()
        dealt = merge(asked.sort_by("asker")["items"].to_pylist(), level)
        return _rows([*kinds, ("items", pa.binary())], [(region, share * FAN + digit, items) for digit, items in dealt])

    def replied(asked: pa.Table, above: pa.Table) -> pa.Table:
        return answered(asked, dict(zip(above["digit"].to_pylist(), above["answer"].to_pylist(), strict=True)))

    near = asks.withColumn("region", F.floor(F.col("asker") / FAN))
    above = exchange(near.groupBy("region", "share").applyInArrow(merged, ASK), -(-askers // FAN), merge, answer, level + 1)
    above = above.select(
        F.col("asker").alias("region"), F.floor(F.col("share") / FAN).alias("share"), (F.col("share") % FAN).alias("digit"), "answer"
    )
    return near.groupBy("region", "share").cogroup(above.groupBy("region", "share")).applyInArrow(replied, ANSWER)
