"""Toxic text classifier: a convolutional network over hashed word embeddings.

Lower-cased words are hashed into ``2**BITS`` embeddings. Filters one, two and
three words wide slide over the text, each filter keeps its strongest response
(max pooling), and a logistic layer weighs these maxima. One insult in a long
text therefore counts as much as in a short one. The network is trained in
numpy on a bounded sample of labelled texts. Embeddings that training never
picked as a maximum are stored as zero, so unseen words are neutral.

The first coordinate of each embedding starts from how much more often the word
occurs in toxic than in other texts; the rest start at random.

The score never sees the language. ``calibrate_thresholds`` then finds, for each
language, the score from which a text is flagged.

Defined results: a NULL text counts as empty and scores like a text without any
known word. Repeated rows have equal scores, and an empty table gives an empty result.
Texts are scored whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.labelled import collect_sample
from tickerlake.llm.scoring import add_score
from tickerlake.llm.word_hashes import buckets, word_hashes

BITS = 20
WIDTHS = (1, 2, 3)
# Words scored at once; longer texts are taken in overlapping pieces.
PIECE = 8192


@dataclass
class ToxicityModel:
    """``slots[bucket]`` is a row of ``responses``: each filter's product with the embedding, by word offset."""

    slots: np.ndarray
    responses: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    output_bias: float

    def score(self, words: np.ndarray) -> float:
        """Probability that the text with these word hashes is toxic."""
        at = _padded(self.slots[buckets(words, BITS)])
        pooled = np.zeros_like(self.biases)
        overlap = max(WIDTHS) - 1
        for start in range(0, len(at) - overlap, PIECE):
            pooled = np.maximum(pooled, self._strongest(at[start : start + PIECE + overlap]))
        return float(_logistic(pooled.ravel() @ self.output + self.output_bias))

    def _strongest(self, at: np.ndarray) -> np.ndarray:
        at = at[_near_known(at)]
        best, column = [], 0
        for k, width in enumerate(WIDTHS):
            total = self.responses[column][at[: len(at) - width + 1]]
            for offset in range(1, width):
                total = total + self.responses[column + offset][at[offset : len(at) - width + 1 + offset]]
            best.append(total.max(axis=0) + self.biases[k])
            column += width
        return np.array(best)


def _near_known(at: np.ndarray) -> np.ndarray:
    """Keeps known words and enough unknown ones around each that no window changes its response."""
    known = at > 0
    near = known.copy()
    for step in range(1, max(WIDTHS)):
        near[step:] |= known[:-step]
        near[:-step] |= known[step:]
    near[: max(WIDTHS)] = True
    return near


def _padded(at: np.ndarray) -> np.ndarray:
    """Unknown words around the text, so that every word meets every filter position."""
    edge = np.zeros(max(WIDTHS) - 1, at.dtype)
    return np.concatenate([edge, at, edge])


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class ConvolutionTrainer:
    """Stochastic gradient training with per-parameter step sizes (AdaGrad)."""

    size: int = 8
    filters: int = 6
    rate: float = 0.05
    passes: int = 2
    seed: int = 7

    def fit(self, texts: Sequence[np.ndarray], labels: Sequence[int]) -> ToxicityModel:
        random = np.random.default_rng(self.seed)
        texts = [buckets(words, BITS).astype(np.int32) for words in texts]
        labels = np.asarray(labels, float)
        embedding = random.normal(0, 0.01, (1 << BITS, self.size)).astype(np.float32)
        embedding[:, 0] = _toxic_share(texts, labels)
        embedding[-1] = 0  # padding
        filters = [random.normal(0, 0.1, (w, self.size, self.filters)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0] += 0.5
        biases = np.zeros((len(WIDTHS), self.filters), np.float32)
        output = np.full(len(WIDTHS) * self.filters, 0.3, np.float32)
        rate = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
        output_bias = np.array([np.log(rate / (1 - rate))], np.float32)
        weights = [*filters, biases, output, output_bias]
        squares = [np.full_like(x, 1e-3) for x in weights]
        embedding_squares = np.full(1 << BITS, 1e-3, np.float32)
        used = embedding[:, 0] > 0
        used[-1] = False

        for _ in range(self.passes):
            for n in random.permutation(len(texts)):
                words = np.concatenate([[-1, -1], texts[n], [-1, -1]])
                rows = embedding[words]
                where, responses = [], []
                for k, width in enumerate(WIDTHS):
                    last = len(words) - width + 1
                    total = sum(rows[o : last + o] @ filters[k][o] for o in range(width)) + biases[k]
                    where.append(total.argmax(axis=0))
                    responses.append(total.max(axis=0))
                pooled = np.maximum(np.array(responses), 0)
                error = _logistic(pooled.ravel() @ output + output_bias[0]) - labels[n]
                back = error * output.reshape(pooled.shape) * (pooled > 0)
                slopes = [np.zeros_like(f) for f in filters]
                for k, width in enumerate(WIDTHS):
                    for o in range(width):
                        at = where[k] + o
                        slopes[k][o] = rows[at].T * back[k]
                        change = back[k][:, None] * filters[k][o].T
                        # One step for each filter's chosen word; a word chosen twice takes both.
                        real = words[at] >= 0
                        hit = words[at][real]
                        np.add.at(embedding_squares, hit, (change[real] ** 2).mean(axis=1))
                        np.add.at(embedding, hit, -self.rate * change[real] / np.sqrt(embedding_squares[hit])[:, None])
                        used[hit] |= np.abs(back[k][real]) > 1e-4
                slopes += [back, error * pooled.ravel(), np.array([error])]
                for x, slope, square in zip(weights, slopes, squares):
                    square += slope**2
                    x -= self.rate * slope / np.sqrt(square)
        known = np.flatnonzero(used)
        slots = np.zeros(1 << BITS, np.int32)
        slots[known] = np.arange(1, len(known) + 1)
        table = np.concatenate([np.zeros((1, self.size), np.float32), embedding[known]])
        responses = np.array([table @ f[o] for f in filters for o in range(len(f))], np.float32)
        return ToxicityModel(slots, responses, biases, output, float(output_bias[0]))


def _toxic_share(texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per bucket, how surely it occurs more often in toxic texts: 0 for no evidence, about 1 for strong."""
    counts = np.zeros((2, 1 << BITS), np.float32)
    for words, label in zip(texts, labels):
        counts[int(label), np.unique(words)] += 1
    share = counts / np.maximum(1, np.bincount(labels.astype(int), minlength=2))[:, None]
    surplus = (share[1] - share[0]) / np.maximum(share[1] + share[0], 1e-9)
    return np.maximum(surplus, 0) * (1 - np.exp(-counts[1] / 5)) * (surplus > 0.5)


def train_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 12_000) -> ToxicityModel:
    """Fits the network on at most about ``max_texts`` labelled texts (``labels.toxic`` is 0 or 1)."""
    return ConvolutionTrainer().fit(*collect_sample(documents, labels, "toxic", max_texts, lower_case=True))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "score", keep_text: bool = False
) -> DataFrame:
    """Every row with ``name``, its toxicity (0 to 1, higher: likelier toxic); the text goes unless ``keep_text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_score(documents, lambda text: shared.value.score(word_hashes(text.lower())), text_column, name, keep_text)


def calibrate_thresholds(scored: DataFrame, default: float = 0.3, least: int = 50) -> dict[str, float]:
    """For each language, the score that separates ``toxic`` 1 from 0 with the best F1.

    ``scored`` has ``lang``, ``score`` and ``toxic``. Scores are counted in hundredths, so what
    reaches the driver is 100 rows a language at most. Languages with fewer than ``least`` toxic
    texts keep ``default``, as does a NULL language.
    """
    bins = scored.where("toxic in (0, 1) and lang is not null").groupBy(
        "lang", F.least(F.floor(F.col("score") * 100), F.lit(99)).cast("int").alias("bin")
    )
    table: dict[str, np.ndarray] = {}
    for row in bins.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).toLocalIterator():
        table.setdefault(row["lang"], np.zeros((2, 100)))[:, row["bin"]] = row["toxic"], row["n"] - row["toxic"]
    found = {}
    for lang, (toxic, clean) in table.items():
        caught, wrong = np.cumsum(toxic[::-1])[::-1], np.cumsum(clean[::-1])[::-1]
        f1 = 2 * caught / np.maximum(caught + wrong + toxic.sum(), 1)
        best = np.flatnonzero(f1 >= f1.max() - 1e-12)
        found[lang] = float(best[len(best) // 2]) / 100 if toxic.sum() >= least else default
    return found


def flag(scored: DataFrame, thresholds: Mapping[str, float], default: float = 0.3) -> DataFrame:
    """Adds ``flagged``: whether ``score`` reaches the threshold of the row's ``lang``."""
    limit = F.lit(default)
    for lang, threshold in thresholds.items():
        limit = F.when(F.col("lang") == lang, threshold).otherwise(limit)
    return scored.withColumn("flagged", F.col("score") >= limit)
