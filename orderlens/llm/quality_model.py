"""A document quality classifier on supervised subword embeddings.

A text is the average of learned vectors of its words and of the character
n-grams in them, all hashed into one table; a softmax layer turns the average
into class probabilities. Table and layer are trained together by stochastic
gradient descent on a bounded sample of labelled texts.

For scoring, every table row is multiplied with the softmax layer once. What is
left per text is a sum of one number per n-gram, which numpy computes for whole
blocks of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.textbytes import SPACE, WordBlock, as_bytes, text_blocks

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
NGRAM_BYTES = (3, 4, 5)

_LETTER_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)
#: Stands for a word that repeats the word before it, whatever the word.
_REPEAT_BUCKET = 0


def text_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket of each feature, first feature of each text) for one kind of feature after another.

    The kinds are whole words, immediate repeats of a word, and character
    n-grams of three to five bytes that may include the space around a word.
    """
    words = WordBlock(texts)
    yield (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), words.bounds
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (words.doc[1:] == words.doc[:-1])) + 1
    yield np.full(len(same), _REPEAT_BUCKET), np.searchsorted(same, words.bounds)

    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n" * max(NGRAM_BYTES), np.uint8)
    space = SPACE[data]
    letters = np.where(space, np.uint8(0x20), data).astype(np.uint32) + np.uint32(1)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    size = len(data) - max(NGRAM_BYTES) + 1
    total = letters[:size] * _LETTER_FACTORS[0] + letters[1:size + 1] * _LETTER_FACTORS[1]
    inside = np.ones(size, bool)
    for n in range(3, max(NGRAM_BYTES) + 1):
        total = total + letters[n - 1:size + n - 1] * _LETTER_FACTORS[n - 1]
        inside &= ~space[n - 2:size + n - 2]
        at = np.flatnonzero(inside)
        mixed = total[at] ^ (total[at] >> np.uint32(15))
        mixed *= np.uint32(0x2C1B3C6D) + np.uint32(2 * n)
        yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), np.searchsorted(at, text_starts)


@dataclass
class QualityModel:
    """``bucket_scores``: what one feature adds to the log odds of the good class, before averaging."""

    bucket_scores: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the good class; a text without words scores one half."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, bounds in text_features(texts):
            sums = np.append(0.0, np.cumsum(self.bucket_scores[buckets], dtype=np.float64))
            total += sums[bounds[1:]] - sums[bounds[:-1]]
            count += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1), -500, 500)))


def train_quality_model(texts: list[bytes], good: np.ndarray, dims: int = 16, least_steps: int = 12_000,
                        rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit the table and the softmax layer on texts and their labels (1: good) by gradient descent."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    layer = np.zeros((dims, 2), np.float32)
    examples: list[tuple[np.ndarray, np.ndarray]] = []
    for first, last in text_blocks(texts, 1 << 18):  # the features of a block are several times its size
        kinds = list(text_features(texts[first:last]))
        for i in range(last - first):
            buckets = np.concatenate([b[s[i]:s[i + 1]] for b, s in kinds])
            ids, counts = np.unique(buckets, return_counts=True)
            examples.append((ids.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
    epochs = -(-least_steps // max(1, len(examples)))
    steps = epochs * len(examples)
    for epoch in range(epochs):
        for n, i in enumerate(rng.permutation(len(examples))):
            ids, shares = examples[i]
            if not len(ids):
                continue
            step = rate * (1 - (epoch * len(examples) + n) / steps)
            vectors = table[ids]
            average = shares @ vectors
            logits = average @ layer
            chances = np.exp(logits - logits.max())
            chances /= chances.sum()
            chances[int(good[i])] -= 1
            back = layer @ chances
            layer -= step * np.outer(average, chances)
            # Shares are tiny for long texts; scaling by their size keeps the step alike at every length.
            table[ids] -= (step / float(shares @ shares)) * 0.05 * np.outer(shares, back)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 3000) -> QualityModel:
    """Train on at most ``max_examples`` labelled texts, chosen by a hash of the document id.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); other values and
    null are left out. Without any label every text scores one half.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    # The sample is bounded by max_examples, so it may go to every task and to the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    return train_quality_model(as_bytes(rows["text"]), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; null and empty texts score one half. Columns that
    ``docs`` already has under these names are replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = as_bytes(texts)
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(found[a:b]) for a, b in text_blocks(found))]))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
