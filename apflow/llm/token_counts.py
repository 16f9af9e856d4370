"""Token counts of byte-level BPE by finite-state transducers.

Two machines replace the tokenizer:

* ``SplitMachine`` cuts a text into the pieces that merges never cross (words
  with their leading space, numbers, punctuation, white space).  It reads
  character classes.  Texts are cut into chunks of equal length, and all chunks
  are read side by side, each from every state it might begin in.  That gives one
  map from states to states per chunk; a parallel prefix scan composes the maps,
  after which each chunk's true first state, and so every cut, is known.
* ``MergeMachine`` reads the bytes of a piece.  Each transition carries the
  change in the number of tokens emitted for the bytes read so far.  Its states
  are compiled from the tokenizer's merges as texts need them.

The counts equal those of the tokenizer, with no tokens added around a text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters per chunk that the split machine reads side by side, and characters given to it at once.
CHUNK, AT_ONCE = 256, 1 << 21
#: Pieces whose counts a worker remembers, and transitions it keeps, before it starts afresh.
REMEMBERED, TRANSITIONS = 700_000, 1_500_000

# Character classes.  The letters that contractions are made of have their own.
SPACE, BLANK, LETTER, STMD, R, V, L, E, NUMBER, OTHER, QUOTE, END = range(12)
# States: what came before the next character.
FRESH, WORD, DIGITS, MARKS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L, AFTER_SPACE, AFTER_BLANK = range(10)
#: A piece starts at this character, or at the one before it.
HERE, BEFORE = 1, 2


def _enter(kind: int) -> int:
    """The state after a character that starts a piece."""
    if kind in (SPACE, BLANK):
        return AFTER_SPACE if kind == SPACE else AFTER_BLANK
    return {NUMBER: DIGITS, OTHER: MARKS, QUOTE: QUOTED}.get(kind, WORD)


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where pieces start."""
    blank, letter = kind in (SPACE, BLANK), LETTER <= kind <= E
    if state in (QUOTED_R, QUOTED_V, QUOTED_L):
        if kind == {QUOTED_R: E, QUOTED_V: E, QUOTED_L: L}[state]:
            return FRESH, 0
        after, cuts = _split_step(WORD, kind)
        return after, cuts | BEFORE
    if kind == END:
        return FRESH, 0
    if state in (AFTER_SPACE, AFTER_BLANK):
        if blank:
            return _enter(kind), 0
        if state == AFTER_BLANK:
            return _enter(kind), BEFORE | HERE
        return (MARKS if kind == QUOTE else _enter(kind)), BEFORE
    if state == QUOTED:
        if kind == STMD:
            return FRESH, 0
        if kind in (R, V, L):
            return {R: QUOTED_R, V: QUOTED_V, L: QUOTED_L}[kind], 0
    stays = {WORD: letter, DIGITS: kind == NUMBER, MARKS: kind in (OTHER, QUOTE), QUOTED: kind in (OTHER, QUOTE)}
    if stays.get(state, False):
        return (MARKS if state == QUOTED else state), 0
    return _enter(kind), HERE


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = BLANK
    named = {" ": SPACE, "'": QUOTE, "s": STMD, "t": STMD, "m": STMD, "d": STMD, "r": R, "v": V, "l": L, "e": E}
    table[[ord(c) for c in named]] = list(named.values())
    return table


class SplitMachine:
    """Finds where pieces start in a stream of character classes."""

    def __init__(self) -> None:
        steps = [[_split_step(s, k) for k in range(12)] for s in range(10)]
        self.after = np.array(steps, np.uint8)[..., 0].ravel()
        self.cuts = np.array(steps, np.uint8)[..., 1].ravel()

    def starts(self, kinds: np.ndarray) -> np.ndarray:
        """For each character, whether a piece starts there.  The stream begins in state ``FRESH`` and closes with ``END``."""
        width = -(-len(kinds) // CHUNK)
        steps = np.full(width * CHUNK, END, np.uint8)
        steps[: len(kinds)] = kinds
        steps = np.ascontiguousarray(steps.reshape(width, CHUNK).T)
        maps = np.repeat(np.arange(10, dtype=np.uint8)[:, None], width, axis=1)
        for kind in steps:
            maps = self.after[maps * np.uint8(12) + kind]
        state = np.concatenate([[FRESH], self.scan(maps)[FRESH, :-1]]).astype(np.uint8)
        cuts = np.empty_like(steps)
        for i, kind in enumerate(steps):
            at = state * np.uint8(12) + kind
            state = self.after[at]
            cuts[i] = self.cuts[at]
        cuts = cuts.T.reshape(-1)
        found = (cuts & HERE).astype(bool)
        found[:-1] |= (cuts[1:] & BEFORE).astype(bool)
        return found[: len(kinds)]

    @staticmethod
    def scan(maps: np.ndarray) -> np.ndarray:
        """Inclusive prefix scan: each column's map composed with all before it, in a logarithmic number of steps."""
        step = 1
        while step < maps.shape[1]:
            composed = np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), axis=0)
            maps = np.concatenate([maps[:, :step], composed], axis=1)
            step *= 2
        return maps


def _byte_symbols() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand for themselves, others follow from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeMachine:
    """Counts the tokens of a piece while reading its bytes.

    The last token of every prefix is the one token that ends there and may
    follow the last token of what precedes it.  A state therefore holds, for
    each place at which a longer token may still begin, the token before that
    place and the tokens up to it, counted from the present number.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], tokens: set[bytes]) -> None:
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.tokens = tokens
        self.prefixes = {t[:i] for t in tokens for i in range(len(t))}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states."""
        start = (b"", ((0, None, 0),))
        self.numbers, self.states = {start: 0}, [start]
        self.steps: dict[int, int] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether merging the bytes of both gives just these two tokens."""
        pair = (before, token)
        if pair not in self.pairs:
            parts = [bytes([b]) for b in before + token]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == len(self.ranks):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.pairs[pair] = parts == [before, token]
        return self.pairs[pair]

    def _compile(self, state: int, byte: int) -> int:
        """The transition for a byte: the next state, and the change of the count plus 128 in the low 8 bits."""
        text, places = self.states[state]
        text += bytes([byte])
        now, token = next(
            (count + 1, text[at:])
            for at, before, count in places
            if text[at:] in self.tokens and (before is None or self._follows(before, text[at:]))
        )
        open_ = [p for p in places if text[p[0] :] in self.prefixes] + [(len(text), token, now)]
        first = open_[0][0]
        new = (text[first:], tuple((at - first, before, count - now) for at, before, count in open_))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.steps[state << 8 | byte] = found = number << 8 | now + 128
        return found

    def count(self, piece: bytes) -> int:
        """Number of tokens of a piece."""
        if len(self.steps) > TRANSITIONS:
            self.forget()
        steps, state, total = self.steps, 0, 0
        for byte in piece:
            step = steps.get(state << 8 | byte) or self._compile(state, byte)
            state = step >> 8
            total += (step & 255) - 128
        return total


class TokenCounter:
    """Both machines for a ``tokenizers`` file with byte-level BPE."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
            or spec["normalizer"]
        ):
            raise ValueError("only byte-level BPE with the default split and no normalizer is supported")
        symbols = _byte_symbols()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        merges = [tuple(map(to_bytes, m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        self.merge = MergeMachine(merges, {to_bytes(t) for t in model["vocab"] if all(c in symbols for c in t)})
        self.split = SplitMachine()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[str, int] = {}

    def _parts(self, text: str) -> list[str]:
        """The text between special tokens."""
        parts = [text]
        for token in self.special:
            parts = [x for part in parts for x in part.split(token)] if token in text else parts
        return parts

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text; a special token inside a text is one token."""
        parts = [self._parts(t) for t in texts]
        found = np.zeros(len(texts), np.int64)
        found += [len(p) - 1 for p in parts]
        stream = "\0".join([x for p in parts for x in p] + [""])
        if not stream:
            return found.tolist()
        kinds = _classes()[np.frombuffer(stream.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(x) + 1 for p in parts for x in p]) - 1
        kinds[ends] = END
        cuts = self.split.starts(kinds)
        owners = np.repeat(np.arange(len(texts)), [sum(len(x) + 1 for x in p) for p in parts])[cuts]
        starts = np.flatnonzero(cuts)
        cuts[ends] = True
        stops = np.flatnonzero(cuts)
        stops = stops[np.searchsorted(stops, starts) + 1].tolist()
        pieces = [stream[a:b] for a, b in zip(starts.tolist(), stops, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, count = self.known, self.merge.count
        for piece in set(pieces).difference(known):
            known[piece] = count(piece.encode())
        tokens = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        return (found + np.bincount(owners, tokens, len(texts)).astype(np.int64)).tolist()


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """The machines of a file, kept by a Python worker from task to task."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text, in place of a column of that name.

    A null text counts as empty.  ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can open.
    """
    docs = docs.drop(count_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            found: list[int] = []
            while len(found) < len(texts):
                held, end = 0, len(found)
                while end < len(texts) and held < AT_ONCE:
                    held, end = held + len(texts[end]), end + 1
                found += counter.counts(texts[len(found) : end])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, count_col])

    return docs.mapInArrow(scan, docs.withColumn(count_col, F.lit(0).cast("long")).schema)
