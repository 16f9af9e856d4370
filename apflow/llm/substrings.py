"""Removal of word passages that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  A word is
removed when a window that covers it also starts in a document with a smaller
id; overlapping windows merge into maximal intervals.

Documents are cut into blocks by ranges of their id, so a window's first owner
lies in the lowest block that holds it.  Each block sends distinct hashes
once and learns, with one bit for each, which ones a lower block holds too (see ``exchange``).

Most windows occur in one block only and need not be sent.  To find the others, blocks first
compare marks.  A window's mark is the least hash among the runs of half its length inside it,
so equal windows have equal marks, and about thirteen neighbours share one.  Only windows whose
mark another block holds too are then sent.

A window is told by two independent hashes of together 96 bits.  One of 64 bits
alone would take some different windows for equal in a corpus of many terabytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from apflow.llm.blocks import ASK, BLOCK_BYTES, FAN, MOST_RANGES, blocks_for, even_range_block, exchange, text_bytes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: The odd bases of the two polynomial hashes, taken modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: Bits of a hash that one dealing looks at.
DIGIT = FAN.bit_length() - 1
ASK_NONE = pa.table({"asker": pa.array([], pa.int64()), "share": pa.array([], pa.int64()), "items": pa.array([], pa.binary())})


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def window_hashes(words: np.ndarray, window: int, base: int = BASES[0]) -> np.ndarray:
    """Rabin-Karp hash of every window over an array of word hashes.

    A window's hash is the difference of two prefix sums, shifted back to the
    power at which the window starts.
    """
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words)), dtype=np.uint64)])
    hashes = (sums[window:] - sums[:-window]) * _powers(pow(base, -1, 1 << 64), n)
    return hashes ^ (hashes >> np.uint64(29))


def _second(words: np.ndarray, window: int) -> np.ndarray:
    """The other hash of every window: the upper half of one over differently mixed words."""
    mixed = (words ^ (words >> np.uint64(31))) * np.uint64(BASES[1])
    return (window_hashes(mixed, window, BASES[1]) >> np.uint64(32)).astype(np.uint32)


def _marks(words: np.ndarray, window: int) -> np.ndarray:
    """The mark of every window, mixed so that marks are spread evenly."""
    part = max(1, window // 2)
    least, wide = window_hashes(words, part), 1
    while wide < window - part + 1:
        step = min(wide, window - part + 1 - wide)
        least, wide = np.minimum(least[:-step], least[step:]), wide + step
    mixed = least * np.uint64(BASES[1])
    return mixed ^ (mixed >> np.uint64(32))


def in_order(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of pairs of hashes, and which pairs in that order differ from the one before."""
    order = np.lexsort((second, first)).astype(np.int32)
    a, b = first[order], second[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order, new


def _packed(first: np.ndarray, second: np.ndarray) -> bytes:
    """Sorted pairs of hashes; steps between first hashes have few digits, and their bytes are put together by place."""
    steps = np.diff(first, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(steps.tobytes() + second.astype("<u4").tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n = len(found) // 12
    steps = np.ascontiguousarray(found[: 8 * n].reshape(8, n).T).view("<u8").reshape(-1)
    return np.cumsum(steps, dtype=np.uint64), found[8 * n :].view("<u4")


def _dealt(first: np.ndarray, level: int) -> list[tuple[int, slice]]:
    """Where each share of sorted hashes lies, by the digit that follows ``level`` others."""
    digits = first >> np.uint64(64 - DIGIT * (level + 1)) & np.uint64(FAN - 1)
    cuts = np.searchsorted(digits, np.arange(FAN + 1, dtype=np.uint64)).tolist()
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]


def _joined(asked: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
    lists = [_unpacked(x) for x in asked]
    return [len(a) for a, _ in lists], np.concatenate([a for a, _ in lists]), np.concatenate([b for _, b in lists])


def _merge(asked: list[bytes], level: int) -> list[tuple[int, bytes]]:
    """The distinct windows of several blocks, dealt anew."""
    _, first, second = _joined(asked)
    order, new = in_order(first, second)
    first, second = first[order[new]], second[order[new]]
    return [(digit, _packed(first[at], second[at])) for digit, at in _dealt(first, level + 1)]


def _answer(asked: list[bytes], above: dict[int, bytes] | None, level: int, anywhere: bool = False) -> list[bytes]:
    """For each block, which of its windows a lower block holds too, or any other block (``anywhere``)."""
    sizes, first, second = _joined(asked)
    order, new = in_order(first, second)
    held = np.zeros(len(order), bool)
    held[order] = ~new | ~np.append(new[1:], True) if anywhere else ~new
    if above is not None:
        shares = _dealt(first[order[new]], level + 1)
        lower = np.concatenate([np.unpackbits(np.frombuffer(above[i], np.uint8), count=at.stop - at.start) for i, at in shares])
        held[order] |= lower.astype(bool)[np.cumsum(new) - 1]
    return [np.packbits(x).tobytes() for x in np.split(held, np.cumsum(sizes)[:-1])]


def _shared(asked: list[bytes], above: dict[int, bytes] | None, level: int) -> list[bytes]:
    """For each block, which of its marks another block holds too."""
    return _answer(asked, above, level, anywhere=True)


def _told(items: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The bits that answer a block's sorted items."""
    shares, told = dict(_dealt(items, 0)), np.zeros(len(items), bool)
    for share, bits in zip(answers["share"].to_pylist(), answers["answer"].to_pylist(), strict=True):
        at = shares[share]
        told[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=at.stop - at.start).astype(bool)
    return told


def _asks(block: int, first: np.ndarray, second: np.ndarray) -> pa.Table:
    dealt = _dealt(first, 0)
    return pa.table(
        {
            "asker": pa.array([block] * len(dealt), pa.int64()),
            "share": pa.array([i for i, _ in dealt], pa.int64()),
            "items": pa.array([_packed(first[at], second[at]) for _, at in dealt], pa.binary()),
        }
    )


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class _Block:
    """The windows of a block of documents, in the order of its rows."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.texts = [x or b"" for x in rows["text"].cast(pa.binary()).to_pylist()]
        first, second, marks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)]
        self.n_words, self.rows = [], []
        for row, text in enumerate(self.texts):
            found = _word_hashes(text)
            self.n_words.append(len(found))
            if len(found) >= window:
                first.append(window_hashes(found, window))
                second.append(_second(found, window))
                marks.append(_marks(found, window))
                self.rows.append(row)
        self.starts = np.cumsum([len(x) for x in first])
        self.first, self.second, self.marks = np.concatenate(first), np.concatenate(second), np.concatenate(marks)
        self.order, self.new = in_order(self.first, self.second)

    def sent(self, answers: pa.Table) -> np.ndarray:
        """Which of the distinct windows, in order, have a mark that another block holds too."""
        marks, which = np.unique(self.marks, return_inverse=True)
        return _told(marks, answers)[which][self.order[self.new]]

    def distinct(self, sent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct windows that are sent, sorted."""
        at = self.order[self.new][sent]
        return self.first[at], self.second[at]

    def repeated(self, held: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which windows a lower block or a document with a smaller id holds; ``held`` tells the former by distinct window."""
        own = np.repeat(ids[self.rows], np.diff(self.starts))[self.order]
        starts = np.flatnonzero(self.new)
        least = np.minimum.reduceat(own, starts) if len(starts) else own
        which = np.cumsum(self.new) - 1
        found = np.zeros(len(own), bool)
        found[self.order] = held[which] | (own > least[which])
        return found


def _ask_marks(window: int) -> Callable[[pa.Table], pa.Table]:
    def ask(rows: pa.Table) -> pa.Table:
        found = [_word_hashes(x or b"") for x in rows["text"].cast(pa.binary()).to_pylist()]
        marks = np.unique(np.concatenate([np.zeros(0, np.uint64), *[_marks(x, window) for x in found if len(x) >= window]]))
        return _asks(rows["block"][0].as_py(), marks, np.zeros(len(marks), np.uint32))

    return ask


def _ask(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def ask(rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(shared):
            return ASK_NONE
        block = _Block(rows, window)
        return _asks(rows["block"][0].as_py(), *block.distinct(block.sent(shared)))

    return ask


def _intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal word intervals covered by windows at sorted starts."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > window)
    firsts = starts[np.concatenate([[0], breaks + 1])]
    lasts = starts[np.concatenate([breaks, [len(starts) - 1]])] + window
    return list(zip(firsts.tolist(), lasts.tolist(), strict=True))


def _without(text: bytes, intervals: list[tuple[int, int]]) -> bytes:
    """The text without the words of the intervals and the white space after them."""
    at = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, done = [], 0
    for first, last in intervals:
        kept.append(text[done : at[first]])
        done = at[last]
    return b"".join([*kept, text[done:]])


def _remove(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, window)
        of_marks = answers["of_marks"]
        sent = block.sent(answers.filter(of_marks))
        held = np.zeros(len(sent), bool)
        held[sent] = _told(block.distinct(sent)[0], answers.filter(pc.invert(of_marks)))
        repeated = block.repeated(held, rows["doc_id"].to_numpy())
        removed: list[list[tuple[int, int]]] = [[] for _ in block.texts]
        for i, row in enumerate(block.rows):
            removed[row] = _intervals(np.flatnonzero(repeated[block.starts[i] : block.starts[i + 1]]), window)
        texts = [_without(t, r) if r else t for t, r in zip(block.texts, removed, strict=True)]
        return pa.table(
            {
                "row": rows["row"],
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(block.n_words, pa.int64()),
                "removed": pa.array(
                    [[{"start": a, "end": b} for a, b in r] for r in removed],
                    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
                ),
            }
        )

    return remove


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with repeated passages cut from its text, and what was cut.

    Words are runs without ASCII white space.  Every row and column stays; the
    text column holds what is left, and columns ``n_words`` (long, before) and
    ``removed`` (array of word intervals ``start`` to before ``end``) are
    added, replacing columns of these names.  A null text counts as empty and
    stays null.  Rows that share an id count as one document; null ids count as one
    document before all others, and all rows of one id are held in one block.
    ``block_bytes`` is about how much text a Python worker holds at once.
    """
    docs = docs.drop("n_words", "removed")
    key, text = F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")
    shares = [i / MOST_RANGES for i in range(MOST_RANGES)]
    found = docs.agg(
        F.percentile_approx(key, shares, 10 * MOST_RANGES).alias("ids"), F.max(key).alias("last"), text_bytes(text).alias("bytes")
    ).first()
    n = blocks_for(found.bytes, block_bytes)
    ids = found.ids or []
    quantiles = sorted(set(ids[:: max(1, len(ids) // n)]))
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    blocked = docs.select(
        even_range_block(key, quantiles, found.last, n).alias("block"),
        F.coalesce(key, F.lit(-(1 << 63))).alias("doc_id"),
        text.alias("text"),
        F.struct(*others).alias("row"),
    )
    askers = (-(-n // len(quantiles)) if quantiles else 1) * max(1, len(quantiles))
    shared = exchange(blocked.groupBy("block").applyInArrow(_ask_marks(window), ASK), askers, _merge, _shared)
    asked = blocked.groupBy("block").cogroup(shared.groupBy("asker")).applyInArrow(_ask(window), ASK)
    held = exchange(asked, askers, _merge, _answer)
    answers = shared.withColumn("of_marks", F.lit(True)).unionByName(held.withColumn("of_marks", F.lit(False)))
    interval = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    schema = StructType(
        [
            StructField("row", blocked.schema["row"].dataType),
            StructField("text", StringType()),
            StructField("n_words", LongType()),
            StructField("removed", ArrayType(interval)),
        ]
    )
    left = (
        blocked.groupBy("block")
        .cogroup(answers.groupBy("asker"))
        .applyInArrow(_remove(window), schema)
    )
    columns = [F.col("text" if c == text_col else f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)]
    return left.select(*columns, "n_words", "removed")
