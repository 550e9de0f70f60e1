"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its subwords (byte n-grams, hashed into a
fixed number of buckets), and a linear softmax over that average gives the language.
Both are trained together by stochastic gradient descent. Texts held back from training
set the temperature that makes scores calibrated probabilities, so that a text can be
rejected when it is likelier to be in another language than in the predicted one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwise.llm.common import id_remainder, sample_per_label

BUCKETS = 1 << 14
DIMENSIONS = 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def subwords(text: str) -> np.ndarray:
    """Buckets of the byte 3-grams and 4-grams of the lower-cased text."""
    b = np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    three = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] + b[3:] * np.uint32(0x27D4EB2F)
    mixed = np.concatenate([three, four])
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Score of each language for each bucket: the embeddings times the softmax weights.
    table: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        found = subwords(text)
        return np.bincount(found, minlength=BUCKETS).astype(np.float32) @ self.table / len(found)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 2, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest.

    Each text is used as a whole and line by line, so that short texts are as familiar as
    long ones.
    """
    languages = sorted(set(labels))
    rows = [(t, languages.index(y)) for t, y in zip(texts, labels) if LETTER.search(t)]
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rng = np.random.default_rng(seed)
    held, trained = [rows[i] for i in range(0, len(rows), 5)], [r for i, r in enumerate(rows) if i % 5 or len(rows) < 5]
    parts = lambda some: [(part, y) for text, y in some for part in sorted({text, *text.split("\n")}) if LETTER.search(part)]
    examples = []
    for part, y in parts(trained):
        found, times = np.unique(subwords(part), return_counts=True)
        examples.append((found, (times / times.sum()).astype(np.float32), y))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    weights += rng.normal(0, 0.1, weights.shape)
    steps, total = 0, epochs * len(examples)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            found, share, y = examples[i]
            step = rate * (1 - steps / total)
            hidden = share @ embeddings[found]
            error = softmax(hidden @ weights)
            error[y] -= 1
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            # The average spreads a step thinly over its subwords; scaling by their number undoes that.
            embeddings[found] -= (step * len(found) * share)[:, None] * back
            steps += 1
    model = LanguageModel(languages, embeddings @ weights)
    checked = parts(held)
    logits, truth = np.stack([model.logits(part) for part, _ in checked]), np.array([y for _, y in checked])
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return LanguageModel(languages, model.table, float(min(np.geomspace(0.25, 16, 25), key=loss)))


def train(documents: DataFrame, per_language: int = 300) -> LanguageModel:
    """A model from about ``per_language`` documents of each language, the only rows read
    to the driver. Rows without text or ``lang`` teach nothing."""
    labelled = documents.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = sample_per_label(labelled, "lang", "doc_id", per_language).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def languages(text: Column, model: LanguageModel, least_score: float = 0.5) -> Column:
    """``lang_pred``, ``score`` (0 to 1) and ``accepted`` of each whole text, as a struct.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for null texts and those
    without a letter. ``accepted`` is false for these and for scores below ``least_score``.
    """
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "score"])
        return out.assign(accepted=(out["lang_pred"] != UNKNOWN) & (out["score"] >= least_score))

    return predicted(F.coalesce(text, F.lit("")))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn the languages of two thirds of ``documents`` and predict them for all.

    ``held_out`` marks the third that was not learned from: ids whose crc32 leaves 1
    when divided by 3. Repeated rows give repeated results; other columns play no part.
    See :func:`languages` for the result.
    """
    held_out = id_remainder("doc_id", 3) == 1
    model = train(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), languages(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")
