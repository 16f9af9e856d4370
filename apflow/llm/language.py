"""Language identification with a recurrent network that labels every byte.

The network reads one word at a time (long words in pieces) and gives each of
its bytes a probability for every language; a document's probabilities are the
mean over all its bytes.  Since no state crosses white space, a word's result
holds wherever it occurs, and each Python worker computes it once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apflow.llm.gru import ByteGru, to_matrix
from apflow.session import stored

#: The prediction for a text without letters.
UNKNOWN = "und"
#: Bytes read at once; longer words are read in pieces.
WIDTH = 16
#: Words whose results a worker remembers before it starts afresh, and words given to the network at once.
REMEMBERED, AT_ONCE = 100_000, 2_048
#: Parts in which the texts of a language are drawn first.
PARTS = 64
#: Texts taken apart at once.
TEXTS_AT_ONCE = 256


@dataclass
class LanguageModel:
    """The languages learned, in the order of the network's labels."""

    languages: list[str]
    network: ByteGru


def _pieces(word: bytes) -> list[bytes]:
    """Pieces of a word that fit the network, without zero bytes, which stand for no byte."""
    word = word.replace(b"\0", b"\x01")
    return [word[i : i + WIDTH] for i in range(0, len(word), WIDTH)]


def training_words(
    docs: DataFrame, documents: int = 200, words: int = 30, text_col: str = "text", lang_col: str = "lang", seed: int = 5
) -> tuple[list[str], list[bytes], np.ndarray]:
    """Languages, words and label numbers from a bounded sample.

    Of each language, ``documents`` different texts are drawn by hash (all, where
    there are fewer), and up to ``words`` different words of each.  Copies of a
    text count once, so a language made of copies is still learned.  These two bounds
    and the number of languages set what the driver receives.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    labelled = labelled.withColumn("at", F.xxhash64(F.lit(seed), "text"))
    chosen = labelled.select("lang", "at", F.pmod("at", F.lit(PARTS)).alias("part")).distinct()
    for group in (("lang", "part"), ("lang",)):  # first in parts, so that no task gets all texts of a language
        place = F.row_number().over(Window.partitionBy(*group).orderBy("at"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= documents)
    drawn = labelled.join(stored(chosen.select("lang", "at"), "language-sample"), ["lang", "at"]).dropDuplicates(["lang", "at"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set((t or "").encode().split())) for t in batch.column(0).to_pylist()]
            rng = np.random.default_rng(seed)
            found = [[w[i] for i in rng.permutation(len(w))[:words]] for w in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary())), batch.column(1)], ["words", "lang"])

    rows = sorted((r.lang, sorted(map(bytes, r.words))) for r in drawn.select("text", "lang").mapInArrow(pick, "words array<binary>, lang string").collect())
    languages = sorted({lang for lang, _ in rows})
    pairs = [(piece, languages.index(lang)) for lang, found in rows for w in found for piece in _pieces(w)]
    return languages, [p for p, _ in pairs], np.array([i for _, i in pairs], np.int64)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", **sample: int) -> LanguageModel:
    """Train on the texts whose language is known, drawn as in ``training_words``."""
    languages, words, labels = training_words(docs, text_col=text_col, lang_col=lang_col, **sample)
    network = ByteGru(max(1, len(languages)))
    if len(languages) > 1:
        network.fit(to_matrix(words, WIDTH), labels)
    return LanguageModel(languages, network)


class _Reader:
    """Sums of label probabilities by word, remembered from task to task."""

    def __init__(self, model: LanguageModel) -> None:
        self.network = model.network
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(model.languages)), np.float32)

    def learn(self, words: set[bytes]) -> None:
        """Compute the words not met before."""
        if len(self.known) > REMEMBERED:
            self.known, self.sums = {}, self.sums[:0]
        new = sorted(words.difference(self.known), key=len)
        pieces = [(i, p) for i, w in enumerate(new) for p in _pieces(w)]
        pieces.sort(key=lambda x: len(x[1]))
        sums = np.zeros((len(new), self.sums.shape[1]), np.float32)
        for at in range(0, len(pieces), AT_ONCE):
            part = pieces[at : at + AT_ONCE]
            x = to_matrix([p for _, p in part], len(part[-1][1]))
            found = (self.network.probabilities(x) * (x != 0)[..., None]).sum(0)
            np.add.at(sums, [i for i, _ in part], found)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.sums = np.concatenate([self.sums, sums])

    def shares(self, words: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all bytes of the words."""
        total = self.sums[[self.known[w] for w in words]].sum(0, dtype=np.float64)
        return total / total.sum()


_readers: dict[int, _Reader] = {}


def _reader(model: LanguageModel) -> _Reader:
    """This worker's reader for a model; one for another model makes room."""
    key = crc32(b"".join(w.tobytes() for w in model.network.w.values()))
    if key not in _readers:
        _readers.clear()
        _readers[key] = _Reader(model)
    return _readers[key]


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, in place of columns of these names.

    A null text, one without letters, and any text if no language was learned
    give ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(model)
        for batch in batches:
            found: list[tuple[str, float]] = []
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(text_col).slice(at, TEXTS_AT_ONCE).to_pylist()
                part = [t if t and model.languages and any(map(str.isalpha, t)) else "" for t in texts]
                split = [t.encode().split() for t in part]
                reader.learn(set().union(*split))
                for words in split:
                    if words:
                        shares = reader.shares(words)
                        best = int(shares.argmax())
                        found.append((model.languages[best], float(shares[best])))
                    else:
                        found.append((UNKNOWN, 0.0))
            new = [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(scan, schema)

