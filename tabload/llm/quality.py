"""Quality scores of whole texts from pooled word vectors and a small network.

Words and runs of punctuation get vectors by random indexing: every token has a
fixed random vector, and a token's meaning is the sum of its neighbours' in the
training texts. A text is the mean over its tokens; a two-layer network scores
it, and a temperature fitted on texts it has not seen makes scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.words import NOT_ALPHANUMERIC, Words, chunks

#: Only this many labelled rows, picked by a hash of their id, are used to fit the model.
TRAINING_ROWS = 4000

#: Training texts are turned into vectors this many at a time, to keep memory low.
SLICE = 100

TOKEN_BITS = 15
DIMENSIONS = 32
HIDDEN = 24

_NOT_SYMBOL = bytes(i > 127 or chr(i).isalnum() or chr(i).isspace() for i in range(256))


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._logit((pooled - self.centre) / self.spread) / self.temperature))

    def _logit(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh(x @ w + b) @ v + c


def _tokens(texts: pa.Array) -> list[tuple[np.ndarray, Words]]:
    """Vector buckets of the words and of the punctuation runs."""
    kinds = [Words(texts, NOT_ALPHANUMERIC), Words(texts, _NOT_SYMBOL)]
    return [((x.hashes >> np.uint64(64 - TOKEN_BITS)).astype(np.int64), x) for x in kinds]


def _pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's tokens, words and punctuation side by side."""
    out = []
    for buckets, words in _tokens(texts):
        sums = np.zeros((len(texts), DIMENSIONS))
        full = np.flatnonzero(np.diff(words.first))
        if len(full):
            sums[full] = np.add.reduceat(vectors[buckets], words.first[:-1][full], axis=0)
        out.append(sums / (np.diff(words.first)[:, None] + 1))
    return np.concatenate(out, axis=1)


def _index_words(texts: pa.Array) -> np.ndarray:
    """Random indexing over the given texts, with one neighbour on each side."""
    own = np.random.default_rng(11).standard_normal((1 << TOKEN_BITS, DIMENSIONS)).astype(np.float32)
    met = np.zeros_like(own)
    for i in range(0, len(texts), SLICE):
        (words, a), (symbols, b) = _tokens(texts.slice(i, SLICE))
        tokens = np.concatenate([words, symbols])[np.argsort(np.concatenate([a.starts, b.starts]), kind="stable")]
        np.add.at(met, tokens[1:], own[tokens[:-1]])
        np.add.at(met, tokens[:-1], own[tokens[1:]])
    met /= np.maximum(np.linalg.norm(met, axis=1, keepdims=True), 1)
    return met + own


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.01, decay: float = 1e-3) -> tuple:
    """Train tanh units and a logistic output with Adam on all rows at once."""
    rng = np.random.default_rng(5)
    params = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, rounds + 1):
        w, b, v, c = params
        hidden = np.tanh(x @ w + b)
        error = (1 / (1 + np.exp(-(hidden @ v + c))) - y) / len(y)
        back = np.outer(error, v) * (1 - hidden**2)
        for i, slope in enumerate((x.T @ back + decay * w, back.sum(axis=0), hidden.T @ error + decay * v, error.sum(keepdims=True))):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.001 * (slope**2 - second[i])
            params[i] = params[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit a model on up to ``rows`` documents with a 0/1 label; a fifth of them sets the temperature."""
    ids = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("y")).dropna().dropDuplicates(["id"])
    ids = ids.orderBy(F.xxhash64("id"), "id").limit(rows)
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(ids), "id").orderBy(F.xxhash64("id"), "id").toArrow()
    texts, y = table["text"].combine_chunks(), table["y"].to_numpy()
    vectors = _index_words(texts)
    pooled = np.concatenate([_pool(texts.slice(i, SLICE), vectors) for i in range(0, len(texts), SLICE)] or [np.zeros((0, 2 * DIMENSIONS))])
    if not len(y):
        return QualityModel(vectors, np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS), (np.zeros((2 * DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0), 1.0)
    centre, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    x, apart = (pooled - centre) / spread, np.arange(len(y)) % 5 == 0
    model = QualityModel(vectors, centre, spread, _fit(x[~apart], y[~apart]) if (~apart).any() else _fit(x, y), 1.0)

    def loss(temperature: float) -> float:
        p = np.clip(1 / (1 + np.exp(-model._logit(x[apart]) / temperature)), 1e-9, 1 - 1e-9)
        return -np.mean(y[apart] * np.log(p) + (1 - y[apart]) * np.log(1 - p))

    model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``score``, the probability of label 1, for every input row.

    Null, empty and wordless texts all get the score of a text without tokens.
    Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(held.value.score(_pool(batch["text"], held.value.vectors)))], names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(score, "doc_id long, score double")
