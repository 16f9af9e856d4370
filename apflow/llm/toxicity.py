"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Both begin a window of text with the phrases that are common everywhere; each
adds the phrases typical of its own class.  A window that the toxic dictionary
compresses better than the ordinary one holds toxic phrases.  The savings of a
text's windows become a probability through a logistic curve fitted on labelled
texts that the dictionaries have not seen.

Spark counts the phrases and measures the savings; its driver gets the phrases
that fit into a dictionary and a few numbers for each text, but no text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apflow.llm.samples import labelled_sample
from apflow.session import stored

#: Bytes in a window, at most; windows end between words.
WINDOW = 80
#: Bytes of common and of typical phrases in a dictionary, at most.
COMMON, TYPICAL = 3_000, 3_000
#: A typical phrase is this many times as frequent in its class (natural logarithm), and stands out by one of
#: these numbers of standard errors; the number that separates held-back labels best is taken.
RATIO, DEVIATIONS = 2.0, (2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
#: How many numbers describe the savings of a text.
NUMBERS = 7


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def phrase_counts(rows: DataFrame) -> DataFrame:
    """In how many contexts each ``phrase`` occurs in toxic texts (``n1``) and in ordinary ones (``n0``).

    A phrase is a word, or a beginning that it may share with its other forms.
    A context is a word with the word before it, counted once for each label
    however often it occurs, so that many copies of a text weigh no more than one.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.struct(F.xxhash64(a, b).alias("context"), b.alias("word")))
    contexts = rows.where("text is not null").select("label", F.inline(pairs)).where("word is not null").distinct()
    ones = [F.count_if(F.col("label") == y).alias(f"n{y}") for y in (1, 0)]
    spaced = F.encode(F.concat(F.lit(" "), "word"), "UTF-8")
    beginnings = [F.substring(spaced, 1, n) for n in (6, 7, 8)]
    phrases = F.array_distinct(F.array(*beginnings, F.encode(F.concat(F.lit(" "), "word", F.lit(" ")), "UTF-8")))
    found = contexts.groupBy("word").agg(*ones).select(F.explode(phrases).alias("phrase"), "n1", "n0")
    return found.groupBy("phrase").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))


def _first(counts: DataFrame, rank: Column, most: int) -> list[tuple[float, bytes]]:
    """The phrases of highest rank (null: none), several times as many as fit into ``most`` bytes.

    Of equal ones the longest beginning of a word comes first, as it holds the others.
    """
    ranked = counts.select(rank.alias("rank"), "phrase").where("rank is not null")
    return [(r.rank, bytes(r.phrase)) for r in ranked.orderBy(F.desc("rank"), F.desc("phrase")).limit(4 * most).collect()]


def _standing_out(own: str, other: str, n_own: int, n_other: int) -> Column:
    """By how many standard errors a phrase is more frequent in its own class; null if it is not typical of it."""
    n, m = F.col(own) + 0.5, F.col(other) + 0.5
    ratio = F.log(n / (n_own + 1)) - F.log(m / (n_other + 1))
    return F.when((F.col(own) >= 4) & (ratio > RATIO), ratio / F.sqrt(1 / n + 1 / m))


def _joined(phrases: Iterable[bytes], most: int) -> bytes:
    """Phrases in one string, the first ones last, where references to them are shortest."""
    out = b""
    for phrase in phrases:
        if len(out) + len(phrase) > most:
            break
        if phrase not in out:
            out = phrase + out
    return out


@lru_cache(maxsize=32)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    setting = zstandard.ZstdCompressionParameters(
        compression_level=3, strategy=zstandard.STRATEGY_GREEDY, min_match=3,
        window_log=13, hash_log=12, chain_log=12, search_log=3,
        write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=setting)


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the logistic curve over the savings: mean, scale and weights of each number."""

    toxic: bytes
    ordinary: bytes
    center: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()

    def savings(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, by window."""
        whole = b" " + b" ".join(_words(text)) + b" "
        toxic, ordinary = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
        found, at = [], 0
        while at < len(whole) - 1:
            end = whole.rfind(b" ", at + 1, at + WINDOW)
            end = end if end > at else min(at + WINDOW, len(whole) - 1)
            window = whole[at : end + 1]
            found.append(len(ordinary(window)) - len(toxic(window)))
            at = end
        return np.array(found or [0])

    def numbers(self, text: str | None) -> list[float]:
        """What the curve looks at: the largest savings, their mean and sum, and how many windows save much."""
        s = self.savings(text)
        return [
            s.max(), np.sort(s)[-3:].mean(), s.mean(), np.log1p(np.maximum(s - 1, 0).sum()),
            len(s) ** 0.5, np.log1p((s >= 4).sum()), (s >= 7).mean(),
        ]

    def probability(self, numbers: np.ndarray) -> np.ndarray:
        """Probability of being toxic for rows of numbers."""
        x = (numbers - np.array(self.center)) / np.array(self.scale)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ np.array(self.weights[1:]), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Center, scale and weights of a logistic regression with a slight pull to zero, by Newton's method."""
    center, scale = x.mean(0), x.std(0) + 1e-6
    z = np.c_[np.ones(len(x)), (x - center) / scale]
    w, pull = np.zeros(z.shape[1]), np.eye(z.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + pull, z.T @ (p - y) + pull @ w)
    return center, scale, w


def _dictionaries(rows: DataFrame) -> list[ToxicityModel]:
    """A pair of dictionaries for each of ``DEVIATIONS``, trained on all of ``rows`` (``text``, ``label``)."""
    counts = stored(phrase_counts(rows), "toxicity-phrases")
    whole_words = F.col("phrase").endswith(F.lit(b" "))
    n1, n0 = (n or 0 for n in counts.where(whole_words).agg(F.sum("n1"), F.sum("n0")).first())
    shared = F.least(F.col("n1") / max(n1, 1), F.col("n0") / max(n0, 1))
    common = _joined((p for _, p in _first(counts, F.when(shared > 0, shared), COMMON)), COMMON)
    typical = [_first(counts, _standing_out(*sides), TYPICAL) for sides in (("n1", "n0", n1, n0), ("n0", "n1", n0, n1))]
    return [
        ToxicityModel(*(_joined((p for z, p in found if z >= least), TYPICAL) + common + b" " for found in typical))
        for least in DEVIATIONS
    ]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = 9_000, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Train on the texts of at most ``most`` labels (1 toxic, 0 ordinary; null is no label).

    Two thirds of them train the dictionaries; the curve is fitted on the rest.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    drawn = labelled_sample(texts, labels.select(F.col(id_col).alias("doc_id"), label_col), label_col, most)
    held = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(3)) == 2
    rows = stored(drawn.select("text", "label", held.alias("held")), "toxicity-sample")
    models = _dictionaries(rows.where("not held"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [[n for model in models for n in model.numbers(t)] for t in batch.column("text").to_pylist()]
            found = pa.array(numbers, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), found], ["label", "numbers"])

    rest = sorted(rows.where("held").select("text", "label").mapInArrow(measure, "label int, numbers array<double>").collect())
    rest = rest or [(y, [float(y)] * NUMBERS * len(models)) for y in (0, 1)]
    y = np.array([label for label, _ in rest], float)
    numbers = np.array([found for _, found in rest]).reshape(len(rest), len(models), NUMBERS)
    fitted = []
    for i, model in enumerate(models):
        curve = _logistic(numbers[:, i], y)
        model = ToxicityModel(model.toxic, model.ordinary, *(tuple(v.tolist()) for v in curve))
        p = np.clip(model.probability(numbers[:, i]), 1e-6, 1 - 1e-6)
        fitted.append((float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()), i, model))
    return min(fitted)[2]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each text is toxic, in place of a column of that name.

    A null text counts as empty.
    """
    docs = docs.drop(score_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.array([model.numbers(t) for t in batch.column(text_col).to_pylist()]).reshape(-1, NUMBERS)
            found = pa.array(model.probability(numbers), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, score_col])

    return docs.mapInArrow(scan, docs.withColumn(score_col, F.lit(0.0)).schema)
