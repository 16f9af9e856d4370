"""A quality classifier learned from trusted good texts and unlabelled ones.

Bad texts are never labelled.  The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning: the unlabelled texts count as
bad, the share of good ones among them is taken off again, and what is left may
not fall below zero, which keeps a flexible model from overfitting.  That share,
the class prior, is estimated first: where only good texts score, unlabelled
texts are rarer than trusted ones by just this factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.llm.samples import labelled_sample

#: Byte classes whose shares describe a text.
MARKS, DIGITS, CAPITALS, STOPS = b"#*$%&|<>{}[]\\^~_=+@/", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?'\"()-"
CLASSES = np.zeros((256, 5), np.float64)
for _at, _class in enumerate((MARKS, DIGITS, CAPITALS, STOPS, b"\n")):
    CLASSES[list(_class), _at] = 1


def describe(text: str | None) -> list[float]:
    """Numbers between about 0 and 3 that describe the form of a text, not its subject."""
    data = (text or "").encode()
    words = data.split()
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES / max(1, len(data))
    lines = [x for x in data.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *np.sqrt(shares).tolist(),
        np.log1p(len(words)) / 4,
        sum(map(len, words)) / n / 5,
        1 - len(set(words)) / n,
        1 - pairs / max(1, len(words) - 1) if len(words) > 1 else 0.0,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        min(3.0, max(map(len, words), default=0) / 40),
    ]


def describe_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``form`` (array of double) of every row; null counts as an empty text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([describe(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "form"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, form array<double>")


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer; plain lists, so that Spark can evaluate it."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def score(self, forms: np.ndarray) -> np.ndarray:
        """Probability of being good for rows of descriptions."""
        return _forward((self.hidden, self.out), self.standard(forms))[1]

    def standard(self, forms: np.ndarray) -> np.ndarray:
        """Descriptions on a common scale, within bounds, with a constant."""
        return np.c_[np.clip((forms - self.center) / self.scale, -8, 8), np.ones(len(forms))]


def _forward(w: tuple[np.ndarray, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.c_[np.tanh(x @ w[0]), np.ones(len(x))]
    return inner, 1 / (1 + np.exp(-np.clip(inner @ w[1], -30, 30)))


def _train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 12, rounds: int = 1500, seed: int = 3):
    """Minimise the risk by Adam; without a prior, tell trusted from unlabelled rows.

    With sigmoid loss, calling a row good costs its probability of being bad and
    the reverse.  If the part of the risk that stands for bad texts falls below
    zero, the step goes back up that part instead.
    """
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, 0.3, (good.shape[1], hidden)), rng.normal(0, 0.3, hidden + 1)]
    mean, square = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    x = np.concatenate([good, unlabelled])
    trusted = np.arange(len(x)) < len(good)
    pull = 0.1 / len(x)
    for step in range(1, rounds + 1):
        inner, p = _forward(tuple(w), x)
        log_loss = prior is None
        by_good = np.where(trusted, (p - 1 if log_loss else -p * (1 - p)) / len(good), 0)
        by_bad = np.where(trusted, 0, (p if log_loss else p * (1 - p)) / len(unlabelled))
        if prior is None:
            error = by_good + by_bad
        else:
            taken_off = np.where(trusted, prior * p * (1 - p) / len(good), 0)
            left = p[~trusted].mean() - prior * p[trusted].mean()
            error = prior * by_good + by_bad - taken_off if left >= 0 else taken_off - by_bad
        back = np.outer(error, w[1][:-1]) * (1 - inner[:, :-1] ** 2)
        for i, g in enumerate((x.T @ back + pull * w[0], inner.T @ error + pull * w[1])):
            mean[i] += 0.1 * (g - mean[i])
            square[i] += 0.001 * (g * g - square[i])
            w[i] -= 0.02 * (1 - step / (rounds + 1)) * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-9)
    return tuple(w)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores that tell trusted from unlabelled texts.

    Above any score the unlabelled share is at least the prior times the trusted
    share.  The smallest ratio is taken among scores that half of the trusted texts
    reach, with its standard error added, since few texts make small ratios by chance.
    The texts must not be those that the scores were learned from.
    """
    if not len(good) or not len(unlabelled):
        return 0.5
    ratios = []
    for mark in np.quantile(good, np.linspace(0.0, 0.5, 26)):
        u, g = (unlabelled >= mark).mean(), (good >= mark).mean()
        error = np.sqrt(u * (1 - u) / len(unlabelled) + g * (1 - g) / len(good)) / g
        ratios.append(u / g + error)
    return float(np.clip(min(ratios), 0.05, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Train on descriptions of trusted good texts and of unlabelled ones."""
    both = np.concatenate([good, unlabelled])
    center, scale = both.mean(0), both.std(0) + 1e-3
    blank = QualityModel(center, scale, np.zeros(0), np.zeros(0))
    x, u = blank.standard(good), blank.standard(unlabelled)
    telling = _train(x[::2], u[::2], None, rounds=400)
    prior = class_prior(_forward(telling, x[1::2])[1], _forward(telling, u[1::2])[1])
    return QualityModel(center, scale, *_train(x, u, prior))


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for good texts) of every row.

    Rows of ``labels`` with label 1 are trusted as good; other labels are not
    looked at.  At most ``most`` trusted and ``most`` other texts, drawn by hash,
    train the model.  Without trusted or other texts every score is 0.5.
    Descriptions are checkpointed, so that texts are read once.
    """
    forms = describe_texts(docs, id_col, text_col).checkpoint()
    trusted = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("doc_id"), label_col)
    good = labelled_sample(forms, trusted, label_col, most).select("form")
    others = forms.join(trusted.select("doc_id"), "doc_id", "left_anti")
    drawn = others.orderBy(F.xxhash64(F.lit(29), "doc_id"), "doc_id").limit(most).select("form")
    rows = [np.array([r.form for r in part.collect()]) for part in (good, drawn)]
    if not all(map(len, rows)):
        return forms.select("doc_id", F.lit(0.5).alias("score"))
    model = fit(*rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, len(model.center))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(found))], ["doc_id", "score"])

    return forms.mapInArrow(scan, "doc_id long, score double")
