"""Text quality classifier: logistic regression over hashed word n-grams.

Each word and each pair of neighbouring words is hashed into one of ``2**BITS``
weights. A text's features are the shares of its n-grams that fall into each
bucket, and its score is the logistic of their dot product with the weights.
Training follows the regularised leader (FTRL-proximal): one pass touches only
the weights of the text at hand, and weights without steady evidence stay zero.

A pair of two equal words counts as one common feature, "repeated word",
because such pairs are too rare one by one to learn from.

Defined results: a NULL text counts as empty; an empty text's score follows from
the bias alone. Repeated rows have equal scores, and an empty table gives an empty
result. Texts are scored whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickerlake.llm.labelled import collect_sample
from tickerlake.llm.scoring import add_score
from tickerlake.llm.word_hashes import SPREAD, buckets, word_hashes

BITS = 20
REPEATED_WORD = np.uint64(1)


def ngram_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and word pairs, one for each occurrence."""
    pairs = (words[:-1] ^ SPREAD) * np.uint64(3) + words[1:]
    pairs[words[:-1] == words[1:]] = REPEATED_WORD
    return buckets(np.concatenate([words, pairs]), BITS)


@dataclass
class FtrlRegression:
    """Logistic regression trained by follow-the-regularised-leader updates."""

    rate: float = 10.0
    smoothing: float = 0.02
    l1: float = 0.002
    l2: float = 0.001
    passes: int = 4

    def fit(self, texts: Iterable[np.ndarray], labels: Sequence[int]) -> tuple[np.ndarray, float]:
        """Weights and bias. ``texts`` holds each text's n-gram buckets."""
        pull, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        examples = []
        for found in texts:
            at, count = np.unique(found, return_counts=True)
            share = np.append(count / max(1, len(found)), 1.0)
            examples.append((np.append(at, 1 << BITS).astype(np.int32), share.astype(np.float32)))
        for _ in range(self.passes):
            for (at, value), label in zip(examples, labels):
                weight = self._weights(pull[at], squares[at])
                slope = (_logistic(weight @ value) - label) * value
                more = squares[at] + slope**2
                pull[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / self.rate * weight
                squares[at] = more
        weights = self._weights(pull, squares)
        return weights[:-1].astype(np.float32), float(weights[-1])

    def _weights(self, pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        beyond = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -beyond / ((self.smoothing + np.sqrt(squares)) / self.rate + self.l2)


def _logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


class QualityModel:
    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, words: np.ndarray) -> float:
        found = ngram_buckets(words)
        return _logistic(self.bias + (float(self.weights[found].mean(dtype=np.float64)) if len(found) else 0.0))


def train_quality(documents: DataFrame, labels: DataFrame, max_texts: int = 12_000) -> QualityModel:
    """Fits the classifier on at most about ``max_texts`` labelled texts.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    """
    texts, marks = collect_sample(documents, labels, "quality", max_texts)
    return QualityModel(*FtrlRegression().fit(map(ngram_buckets, texts), marks))


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score", keep_text: bool = False
) -> DataFrame:
    """Every row with ``name``, its quality (0 to 1, higher: better); the text goes unless ``keep_text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_score(documents, lambda text: shared.value.score(word_hashes(text)), text_column, name, keep_text)
