"""Text quality from n-gram indicators, with Naive Bayes weights in a linear SVM.

A text is the set of its hashed n-grams: byte 4-grams, with case, and the share of words
that repeat the word before them, in steps. Each indicator is scaled by the log ratio of
its frequency in good and in bad texts, and a linear model with hinge loss is fitted to
the scaled indicators by dual coordinate descent. Texts held back from the fit turn its
margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwise.llm.common import id_remainder, sample_per_label

BUCKETS = 1 << 16
#: Texts score as good from here on.
GOOD_FROM = 0.3
#: Shares of repeated words at which another indicator is set.
REPEATS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.8)


def indicators(text: str) -> np.ndarray:
    """The sorted, distinct features of a text. The last ones tell how much words repeat."""
    b = np.frombuffer(f"  {text}  ".encode(), np.uint8).astype(np.uint32)
    mixed = (b[:-3] * np.uint32(0x9E3779B1) + b[1:-2] * np.uint32(0x85EBCA77)
             + b[2:-1] * np.uint32(0xC2B2AE3D) + b[3:] * np.uint32(0x27D4EB2F))
    present = np.zeros(BUCKETS + len(REPEATS), bool)
    present[((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)] = True
    words = text.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    for i, step in enumerate(REPEATS):
        present[BUCKETS + i] = repeated >= step
    return np.flatnonzero(present)


@dataclass(frozen=True)
class QualityModel:
    #: Weight of each indicator: its log-count ratio times the weight the SVM gave it.
    weights: np.ndarray
    #: Log-count ratios; their length over a text's indicators normalises the text.
    ratios: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / (np.linalg.norm(self.ratios[found]) + 1e-9))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, size: int,
                            cost: np.ndarray, rounds: int = 15, seed: int = 7) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 plus ``cost`` times the hinge loss of each row, a row
    being the positions and values of its non-zero features."""
    w, alpha, rng = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(seed)
    norms = np.array([max(values @ values, 1e-12) for _, values in rows])
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            new = min(max(alpha[i] - (y[i] * (w[at] @ values) - 1) / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                w[at] += (new - alpha[i]) * y[i] * values
                alpha[i] = new
    return w


def fit(texts: list[str], good: list[int], good_share: float) -> QualityModel:
    """Fit on four fifths of the texts and calibrate on the rest, both classes weighted as
    ``good_share`` says they occur. With one class only, every text scores that class."""
    size = BUCKETS + len(REPEATS)
    y = np.where(np.array(good, int) == 1, 1, -1)
    if len(set(y.tolist())) < 2:
        only = 0.0 if not len(y) else 10.0 * y[0]
        return QualityModel(np.zeros(size), np.zeros(size), 1.0, only)
    found = [indicators(t) for t in texts]
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[~held].tolist())) < 2 or len(set(y[held].tolist())) < 2:
        held[:] = False
    counts = {c: np.bincount(np.concatenate([f for f, k, h in zip(found, y, held) if k == c and not h]),
                             minlength=size) + 1.0 for c in (1, -1)}
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[-1] / counts[-1].sum())
    unit = lambda f: ratios[f] / (np.linalg.norm(ratios[f]) + 1e-9)
    trained = np.flatnonzero(~held)
    balance = {c: 0.5 * len(trained) / (y[trained] == c).sum() for c in (1, -1)}
    w = dual_coordinate_descent([(found[i], unit(found[i])) for i in trained], y[trained], size,
                                np.array([balance[c] for c in y[trained]]))
    model = QualityModel(w * ratios, ratios)
    checked = np.flatnonzero(held) if held.any() else trained
    margins, truth = np.array([model.margin(found[i]) for i in checked]), (y[checked] + 1) / 2
    weight = np.where(truth == 1, good_share / truth.mean(), (1 - good_share) / (1 - truth.mean()))
    slope, offset = logistic(margins, truth, weight)
    return QualityModel(model.weights, ratios, slope, offset)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton's method."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slopes = features.T @ (weight * (p - y)) + 1e-2 * beta * [1, 0]
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + np.diag([1e-2, 1e-6])
        step = np.linalg.solve(curve, slopes)
        beta = beta - np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """A model from about ``per_class`` labelled documents of either class, the only rows
    read to the driver. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null
    texts count as empty, null labels teach nothing."""
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    counts = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    chosen = sample_per_label(known, "quality", "doc_id", per_class)
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "quality").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit([r["text"] for r in rows], [r["quality"] for r in rows], share)


def scores(text: Column, model: QualityModel) -> Column:
    """The score, 0 to 1 and higher for better text, of each whole text; null counts as empty."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype=float)

    return scored(F.coalesce(text, F.lit("")))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = GOOD_FROM) -> DataFrame:
    """Learn quality from four fifths of the labelled documents and score all documents.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on,
    else 0). ``held_out`` marks the fifth whose labels were not used: ids whose crc32 is
    divisible by 5. Repeated rows give repeated results; other columns play no part.
    """
    held_out = id_remainder("doc_id", 5) == 0
    model = train(documents, labels.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), scores(F.col("text"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
