"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has one bit for each bit of its shingles' hashes: the value that
most shingles have.  Two fingerprints that differ in at most ``max_bits`` bits
agree in at least ``8 - max_bits`` of their eight byte positions.  The inverted
index therefore lists each distinct fingerprint under every combination of that
many positions with their bytes.  A pair that meets in a list has reached the
guaranteed number of matches; its differing bits are then counted exactly.

All fingerprints of one list agree in ``8 - max_bits`` bytes, so with three
bits a list holds at most 2**24 different fingerprints, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from apflow.llm.blocks import block_count
from apflow.operators.components import connected_components

#: Lists up to this length are compared pair by pair; in longer ones each fingerprint looks up those within the distance.
PAIRWISE = 2_000
#: Shingles whose bits are counted at once.
PART = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text over shingles of lower-cased words (A-Z only); 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(r), 42) for r in rows], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), PART):
        part = hashes[at : at + PART].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits as they are) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _combinations(max_bits: int) -> list[tuple[int, ...]]:
    """The combinations of byte positions that fingerprints are listed under."""
    return list(combinations(range(8), 8 - max_bits))


def _mask(positions: tuple[int, ...]) -> int:
    return sum(0xFF << 8 * p for p in positions)


def _within_distance(found: np.ndarray, mask: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs of a long sorted list, by looking up each difference that is possible outside the mask."""
    free = [1 << b for b in range(64) if not mask >> b & 1]
    for n in range(1, max_bits + 1):
        for bits in combinations(free, n):
            other = found ^ np.uint64(sum(bits))
            hit = (found[np.minimum(np.searchsorted(found, other), len(found) - 1)] == other) & (found < other)
            yield found[hit], other[hit]


def _pairs(combo: np.ndarray, found: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs that meet in a list, with the list's combination."""
    kept = np.array([_mask(p) for p in _combinations(max_bits)], np.uint64)[combo]
    order = np.lexsort((found, found & kept, combo))
    combo, found, key = combo[order], found[order], (found & kept)[order]
    starts = np.flatnonzero(np.concatenate([[True], (combo[1:] != combo[:-1]) | (key[1:] != key[:-1])]))
    sizes = np.diff(np.append(starts, len(found)))
    for start, size in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE], strict=True):
        mask = _mask(_combinations(max_bits)[combo[start]])
        for a, b in _within_distance(found[start : start + size], mask, max_bits):
            yield a, b, np.full(len(a), combo[start])
    after = np.repeat(np.where(sizes > PAIRWISE, 0, starts + sizes), sizes) - np.arange(len(found)) - 1
    step, at = 1, np.flatnonzero(after >= 1)
    while len(at):
        yield found[at], found[at + step], combo[at]
        step += 1
        at = at[after[at] >= step]


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Each pair ``a``, ``b`` of different fingerprints at most ``max_bits`` bits apart, once.

    ``prints`` has a column ``fingerprint`` without repeats or nulls.
    """
    lists = _combinations(max_bits)
    # For each set of equal byte positions, the first combination inside it: a pair is taken from that list only.
    first = np.array(
        [next((i for i, p in enumerate(lists) if all(equal >> k & 1 for k in p)), -1) for equal in range(256)]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        for a, b, combo in _pairs(rows["combo"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits):
            apart = a ^ b
            equal = np.packbits(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1, bitorder="little").reshape(-1)
            close = (np.bitwise_count(apart) <= max_bits) & (first[equal] == combo)
            if close.any():
                ends = [pa.array(x[close].view(np.int64)) for x in (a, b)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    signed = [m - (1 << 64) if m >> 63 else m for m in map(_mask, lists)]
    listed = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("combo", "mask"))
    dealt = listed.repartition(
        block_count(prints.sparkSession), F.col("combo"), F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return dealt.select("combo", "fingerprint").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    The component is the smallest id that can be reached over fingerprints at
    most ``max_bits`` bits apart.  Texts without words share fingerprint 0 and
    are linked like any other; null ids are kept and never name a component
    unless it has no other.  Equal fingerprints are compared as one.
    """
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(links(distinct.select("fingerprint"), max_bits), "a", "b")
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the rows with its smallest id stay.

    Rows without an id can't be told apart and stay.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, docs[f"`{id_col}`"].cast("long") == copies["doc_id"], "left_anti")
