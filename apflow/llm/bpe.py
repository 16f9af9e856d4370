"""Byte-pair encoding through a table of distinct words, and decoding through an id-to-piece lookup.

Encoding a word is expensive and words repeat, so each distinct word is encoded
once for the whole corpus:

1. documents are packed and dealt into blocks, and each block lists its distinct words;
2. words are dealt by hash, and one task encodes each distinct word of its
   share once and answers every block that asked for it (see ``exchange``);
3. each block puts the words' ids back in the order of its texts.

The tokenizer must not look across white space, which holds for tokenizers
that drop white space before they merge.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.llm.blocks import ASK, BLOCK_BYTES, FAN, blocks_for, exchange, text_bytes

#: Words given to the tokenizer at once, which bounds the memory of its results.
ENCODE_BATCH = 5_000
#: How hard shuffled words and ids are compressed.
LEVEL = 9
#: Rows decoded at once.
DECODE_BATCH = 500
#: Parts that a block is made of, on average.
PARTS = 16


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer of a file, loaded once per Python worker; it uses the one core its task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _id_type(path: str) -> np.dtype:
    return np.dtype(np.uint16 if _tokenizer(path).get_vocab_size() <= 1 << 16 else np.uint32)


def _pack(block_bytes: int, blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put neighbouring rows into compressed parts, each with the block that its content names."""
    most = max(1, block_bytes // PARTS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // most
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch.slice(start, end - start))
                packed = zstandard.compress(sink.getvalue(), 3)
                yield pa.RecordBatch.from_arrays([pa.array([crc32(packed) % blocks]), pa.array([packed], pa.binary())], ["block", "part"])

    return pack


def _rows(block: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """Ids and texts of a block, in the order of its parts."""
    ids, texts = [], []
    for part in sorted(block["part"].to_pylist()):
        rows = pa.ipc.open_stream(zstandard.decompress(part)).read_all()
        ids += rows["doc_id"].to_pylist()
        texts += [x or b"" for x in rows["text"].cast(pa.binary()).to_pylist()]
    return ids, texts


def _dealt(words: Iterable[bytes], level: int) -> dict[int, list[bytes]]:
    """Distinct words by the digit of their hash at a level; each list is sorted, so that a second call gives the same order."""
    dealt: dict[int, list[bytes]] = {}
    for word in sorted(words):
        dealt.setdefault(crc32(word) // FAN**level % FAN, []).append(word)
    return dealt


def _distinct(texts: list[bytes]) -> set[bytes]:
    words: set[bytes] = set()
    for text in texts:
        words.update(text.split())
    return words


def _listed(words: list[bytes]) -> bytes:
    """A list of words, compressed, which keeps the shuffle small."""
    return zstandard.compress(b" ".join(words), LEVEL)


def _unlisted(items: bytes) -> list[bytes]:
    return zstandard.decompress(items).split(b" ")


def _answered(ids: list[bytes], width: int) -> bytes:
    """The ids of a list of words: bytes of an id, then how many bytes each word has, then all ids."""
    sizes = zstandard.compress(np.fromiter(map(len, ids), np.uint32, len(ids)).tobytes(), LEVEL)
    return bytes([width]) + len(sizes).to_bytes(4, "little") + sizes + zstandard.compress(b"".join(ids), LEVEL)


def _unanswered(answer: bytes) -> list[bytes]:
    at = 5 + int.from_bytes(answer[1:5], "little")
    ends = np.cumsum(np.frombuffer(zstandard.decompress(answer[5:at]), np.uint32), dtype=np.int64).tolist()
    ids = zstandard.decompress(answer[at:])
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _ask(block: pa.Table) -> pa.Table:
    dealt = _dealt(_distinct(_rows(block)[1]), 0)
    return pa.table(
        {
            "asker": pa.array([block["block"][0].as_py()] * len(dealt), pa.int64()),
            "share": pa.array(dealt, pa.int64()),
            "items": pa.array(map(_listed, dealt.values()), pa.binary()),
        }
    )


def _merge(asked: list[bytes], level: int) -> list[tuple[int, bytes]]:
    """The distinct words of several blocks, dealt anew."""
    dealt = _dealt(set().union(*map(_unlisted, asked)), level + 1)
    return [(digit, _listed(words)) for digit, words in dealt.items()]


def _encode_words(words: list[bytes], path: str) -> dict[bytes, bytes]:
    kind = _id_type(path)
    ids: dict[bytes, bytes] = {}
    for at in range(0, len(words), ENCODE_BATCH):
        part = words[at : at + ENCODE_BATCH]
        encoded = _tokenizer(path).encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
        ids.update((w, np.array(e.ids, kind).tobytes()) for w, e in zip(part, encoded, strict=True))
    return ids


def _answer(path: str) -> Callable[[list[bytes], dict[int, bytes] | None, int], list[bytes]]:
    def answer(asked: list[bytes], above: dict[int, bytes] | None, level: int) -> list[bytes]:
        lists = [_unlisted(x) for x in asked]
        distinct = set().union(*lists)
        if above is None:
            ids, width = _encode_words(list(distinct), path), _id_type(path).itemsize
        else:
            ids, width = {}, max(x[0] for x in above.values())
            for digit, words in _dealt(distinct, level + 1).items():
                ids.update(zip(words, _unanswered(above[digit]), strict=True))
        return [_answered([ids[w] for w in words], width) for words in lists]

    return answer


@lru_cache(maxsize=1)
def _pieces(path: str) -> pa.Array:
    """The id-to-piece table: the piece of id *i* at position *i*, null where there is none."""
    vocab = _tokenizer(path).get_vocab(with_added_tokens=True)
    table: list[str | None] = [None] * (max(vocab.values(), default=-1) + 1)
    for piece, i in vocab.items():
        table[i] = piece
    return pa.array(table, pa.string())


def _decoded(lists: pa.ListArray, path: str) -> pa.Array:
    """The texts of lists of ids; ids without a piece are left out."""
    pieces, decoder = _pieces(path), _tokenizer(path).decoder
    ids, rows = lists.flatten(), pc.list_parent_indices(lists)
    known = pc.fill_null(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces))), False)
    found = pieces.take(ids.filter(known))
    rows = rows.filter(known).filter(found.is_valid())
    ends = np.searchsorted(rows.to_numpy(zero_copy_only=False), np.arange(len(lists) + 1))
    joined = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), found.drop_null().cast(pa.large_string()))
    if decoder is None:
        return pc.binary_join(joined, pa.scalar(" ", pa.large_string())).cast(pa.string())
    return pa.array([decoder.decode(x.as_py()) for x in joined], pa.string())


def _put_back(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Every row's ids, in the order of its words."""
    doc_ids, texts = _rows(block)
    dealt, ids, width = _dealt(_distinct(texts), 0), {}, 4
    for share, answer in zip(answers["share"].to_pylist(), answers["answer"].to_pylist(), strict=True):
        width = answer[0]
        ids.update(zip(dealt[share], _unanswered(answer), strict=True))
    rows = [b"".join(map(ids.__getitem__, text.split())) for text in texts]
    ends = np.cumsum([0, *(len(r) // width for r in rows)])
    values = np.frombuffer(b"".join(rows), f"u{width}").astype(np.int32)
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))})


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded_col: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids`` (array of int), one row for each row of ``docs``.

    A null or blank text gives an empty array.  Repeated rows and null ids are
    kept as they are; other columns of ``docs`` are not looked at.
    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can
    open.  No special tokens are added.  ``decoded_col`` names a column for the text
    that the ids decode to, as ``decode`` gives it; the same worker then does both.
    ``block_bytes`` is about how much text a worker holds at once.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    n = blocks_for(rows.agg(text_bytes(F.col("text"))).first()[0], block_bytes)
    blocked = rows.mapInArrow(_pack(block_bytes, n), "block long, part binary").repartition("block")
    answers = exchange(blocked.groupBy("block").applyInArrow(_ask, ASK), n, _merge, _answer(tokenizer_file))

    def put_back(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = _put_back(block, answers)
        if decoded_col is None:
            return found
        lists = found["ids"].combine_chunks()
        texts = [_decoded(lists.slice(at, DECODE_BATCH), tokenizer_file) for at in range(0, len(lists), DECODE_BATCH)]
        return found.append_column(decoded_col, pa.chunked_array(texts, pa.string()))

    schema = "doc_id long, ids array<int>" + (f", `{decoded_col}` string" if decoded_col else "")
    return blocked.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(put_back, schema)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the decoded text of each row's ids, special tokens included.

    The vocabulary is the small side of the join: each worker holds it and
    looks up all ids of a batch at once.  Ids without a piece and null ids are
    left out; null arrays give an empty text.  A column named ``text_col`` is
    replaced.
    """
    schema = encoded.drop(text_col).withColumn(text_col, F.lit("")).schema

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DECODE_BATCH) for b in batches for at in range(0, b.num_rows, DECODE_BATCH)):
            kept = [n for n in batch.schema.names if n != text_col]
            texts = _decoded(batch.column(ids_col), tokenizer_file)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), texts], names=[*kept, text_col])

    return encoded.mapInArrow(look_up, schema)
