"""Predicts categories of toxicity with a chain of linear classifiers.

The categories are predicted in order; each model sees which known words a text
holds and the probabilities of the categories before it.  For training, those
probabilities come from models that did not see the text (out of fold), so later
models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from sensorium.llm.scan import WORD_BYTES, cut_lineage, scan_texts


@dataclass
class ToxicityChain:
    """Words with their positions, and for each category its weights: words, earlier categories, constant."""

    categories: list[str]
    words: dict[bytes, int]
    weights: list[np.ndarray]

    def probabilities(self, words: set[bytes]) -> list[float]:
        at = [self.words[w] for w in self.words.keys() & words]
        known, out = len(self.words), []
        for weight in self.weights:
            score = weight[at].sum() + weight[known:-1] @ np.array(out) + weight[-1]
            out.append(float(_sigmoid(score)))
        return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_words(text: bytes, stem: int = 6) -> set[bytes]:
    """Different words of a text, with A-Z in lower case, and the stems of longer words.

    A stem is the first ``stem`` bytes and a star, or two stars if two or more
    different words share it; so inflected and compound words count together.
    """
    words = set(text.translate(WORD_BYTES).split())
    stems = Counter([word[:stem] for word in words if len(word) > stem])
    return words.union([s + b"*" for s in stems], [s + b"**" for s, n in stems.items() if n > 1])


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic regression with a constant last, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    step = 1 / (0.25 * np.linalg.norm(x, 2) ** 2 + penalty)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 0
    weights = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        gradient = x.T @ (_sigmoid(x @ ahead.astype(x.dtype)) - y) + ridge * ahead
        previous, weights = weights, ahead - step * gradient
        ahead = weights + i / (i + 3) * (weights - previous)
    return weights


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 3) -> list[np.ndarray]:
    """One model for each column of ``labels``, fed with out-of-fold probabilities of the columns before it."""
    fold, models = np.arange(len(x)) % folds, []
    for y in labels.T:
        models.append(fit_linear(x, y))
        beyond = np.zeros((len(x), 1), x.dtype)
        for k in range(folds):
            weights = fit_linear(x[fold != k], y[fold != k])
            beyond[fold == k, 0] = _sigmoid(x[fold == k] @ weights[:-1] + weights[-1])
        x = np.hstack([x, beyond])
    return models


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str] | None = None,
                   max_labelled: int = 10_000, max_words: int = 500) -> ToxicityChain:
    """Fits a chain on labelled documents: ``labels`` has ``doc_id`` and a column of 0 or 1 for each category.

    The ``categories`` are predicted in the order given, by default that of the
    columns, so the one that matters most comes last.  At most ``max_labelled``
    labelled ids are used, those with the lowest hashes, and at most ``max_words``
    words, those that tell most about any category.  Rows without an id or with a
    missing label are left out; of several labels of an id, the greatest counts.
    Without labels no text is in any category.
    """
    categories = categories or [c for c in labels.columns if c != "doc_id"]
    names = [f"label_{i}" for i in range(len(categories))]
    chosen = (labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id")
              .agg(*[F.max(F.col(c).cast("int")).alias(n) for c, n in zip(categories, names)])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")  # at most max_labelled ids
    words = scan_texts(texts, lambda: lambda text: (sorted(text_words(text)),), "words ARRAY<BINARY>")
    known = cut_lineage(words.join(F.broadcast(chosen), "doc_id").select("doc_id", "words", *names))
    n = known.agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in names]).first()
    if not n["n"]:
        return ToxicityChain(categories, {}, [np.array([0.0] * i + [-30.0]) for i in range(len(categories))])
    # how far the word's share of the category lies from that of all texts, in standard deviations
    surprise = lambda name: F.abs(F.sum(name) - F.count("*") * (n[name] / n["n"])) / F.sqrt(F.count("*") + 5)
    telling = (known.select(F.explode("words").alias("word"), *names)
               .groupBy("word").agg(F.greatest(F.lit(0.0), *map(surprise, names)).alias("surprise"))
               .orderBy(F.desc("surprise"), "word").limit(max_words))
    index = {bytes(r["word"]): i for i, r in enumerate(telling.collect())}
    rows = known.select(F.array_intersect("words", F.array(*[F.lit(word) for word in index])).alias("words"),
                        F.array(*names).alias("labels")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()  # the sample
    x = np.zeros((len(rows), len(index)), np.float32)
    for i, row in enumerate(rows):
        x[i, [index[bytes(word)] for word in row["words"]]] = 1
    return ToxicityChain(categories, index, fit_chain(x, np.array([r["labels"] for r in rows], np.float32)))


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``doc_id`` and a probability for each category, ``p_`` and its name.

    One row per input row; null and empty texts hold no words; other columns are
    ignored.
    """
    return scan_texts(docs, lambda: lambda text: tuple(chain.probabilities(text_words(text))),
                      ", ".join(f"`p_{c}` DOUBLE" for c in chain.categories))
