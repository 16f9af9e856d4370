"""Locality-sensitive document fingerprints: a quartile digest of hashed byte triplets.

Every byte triplet of a text (neighbours, and triplets that skip a byte) is
hashed into one of 256 buckets.  The digest holds, for each bucket, the quartile
its count falls in, and the text's length on a logarithmic scale.  Two digests
differ by the distance between quartiles summed over the buckets, plus a bounded
share for the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
#: Distances of a triplet's second and third byte from its first.
SHAPES = ((1, 2), (1, 3), (2, 3))
#: Weight of the length in the difference score, in bucket steps, and the length steps at which it is reached.
LENGTH_WEIGHT, LENGTH_STEPS = 24, 24
#: Bytes hashed at once.
PART = 1 << 20


def digest(text: bytes) -> str:
    """The fingerprint of a text in UTF-8: two hex digits for the length, then 128 for the bucket quartiles."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), PART):
        data = np.frombuffer(text[at : at + PART + 3], np.uint8).astype(np.uint32)
        for number, (second, third) in enumerate(SHAPES):
            n = min(PART, len(data) - third)
            if n > 0:
                mixed = data[:n] | data[second : second + n] << 8 | data[third : third + n] << 16 | number << 24
                counts += np.bincount((mixed * np.uint32(2654435761)) >> 24, minlength=BUCKETS)
    low, middle, high = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = ((counts > low).astype(np.uint8) + (counts > middle) + (counts > high)).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], np.uint8)
    length = min(255, round(8 * np.log2(1 + len(text))))
    return f"{length:02x}" + packed.astype(np.uint8).tobytes().hex()


def _unpack(print_: str) -> tuple[int, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex(print_), np.uint8)
    return int(raw[0]), (raw[1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0 for the largest difference score."""
    (length_a, quartiles_a), (length_b, quartiles_b) = _unpack(a), _unpack(b)
    apart = int(np.abs(quartiles_a.astype(np.int16) - quartiles_b).sum())
    by_length = LENGTH_WEIGHT * min(LENGTH_STEPS, abs(length_a - length_b)) / LENGTH_STEPS
    return 1.0 - (apart + by_length) / (3 * BUCKETS + LENGTH_WEIGHT)


def fingerprint_texts(
    docs: DataFrame, text_col: str = "text", fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """``docs`` with the fingerprint of each text, in place of any column of that name.

    Null counts as an empty text.  Equal texts have equal fingerprints.
    """
    docs = docs.drop(fingerprint_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary()).to_pylist()
            found = pa.array([digest(t or b"") for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, fingerprint_col])

    return docs.mapInArrow(scan, docs.withColumn(fingerprint_col, F.lit("")).schema)
