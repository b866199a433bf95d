"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Features of a line and its two neighbours speak for
one or the other, and a line tends to be like the one before.  Forward-backward
gives each line's probability of being bad; weighted by length, these make the
document's quality.

Only whole documents are labelled.  Training starts with a document's label on
all its lines.  Then lines of bad documents that look like those of good ones
become good, and the model is fitted once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm.common import read_documents
from trailframe.llm.rolling import BASES, rolling_hashes, word_hashes, word_places
from trailframe.llm.tokens import BLANK, blocks, string_buffers
from trailframe.llm.workers import map_batches

#: Shares of a line's bytes that are features.
KINDS = ("A-Z", "0-9", "#*$%&<>@^~_=+/\\{}[]", "|", "!", ".,;:?", "blank", "beyond ASCII")
N_OWN = len(KINDS) + 4
N_FEATURES = 3 * N_OWN + 1
TRAINING_DOCUMENTS = 6000
#: Lines of one document that reach training at most, and how many of them follow each other.
TRAINING_LINES = 100
RUN_LINES = 10
BLOCK_BYTES = 2 << 20


def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)
    table[ord("A") : ord("Z") + 1] = 0
    table[ord("0") : ord("9") + 1] = 1
    for k in range(2, 6):
        table[list(KINDS[k].encode())] = k
    table[BLANK] = 6
    table[128:] = 7
    return table


KIND = _kind_table()


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes, and where each text's lines begin, with the end last.

    A text has a line more than it has line feeds; an empty text has one empty line.
    """
    data, offsets = string_buffers(texts)
    feeds = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    n_lines = 1 + np.searchsorted(feeds, offsets[1:]) - np.searchsorted(feeds, offsets[:-1])
    begin = np.concatenate([[0], np.cumsum(n_lines)])
    # A text that begins right after another's last line feed would sort with that text's last, empty line; both start there.
    ends = np.empty(len(starts), np.int64)
    ends[:-1] = starts[1:] - 1
    if len(n_lines):
        ends[begin[1:] - 1] = offsets[1:]
    length = np.maximum(ends - starts, 0)
    own = np.zeros((len(starts), N_OWN), np.float32)
    filled = np.flatnonzero(length)
    if len(filled):
        kinds = KIND[data]
        edges = np.stack([starts[filled], ends[filled]], axis=1).ravel()
        for k in range(len(KINDS)):
            total = np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int64)])[edges]
            own[filled, k] = (total[1::2] - total[::2]) / length[filled]
        # Equal lines of one text: all after the first are repeats.
        hashes = rolling_hashes(data.astype(np.uint64) + np.uint64(1), starts[filled], ends[filled], BASES[0])
        doc = np.searchsorted(begin, filled, "right")
        order = np.lexsort((hashes, doc))
        again = np.zeros(len(order), bool)
        again[1:] = (hashes[order[1:]] == hashes[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
        own[filled[order], len(KINDS)] = again
        # Words that equal the one before.
        places, words = word_places(data, offsets)[0], word_hashes(texts)[0]
        line = np.searchsorted(starts[filled], places, "right") - 1
        many = np.bincount(line, minlength=len(filled))
        same = np.bincount(line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])], minlength=len(filled))
        own[filled, len(KINDS) + 1] = same / np.maximum(many, 1)
    own[:, len(KINDS) + 2] = np.log1p(length) / 5
    own[:, len(KINDS) + 3] = length == 0
    features = np.zeros((len(starts), N_FEATURES), np.float32)
    features[:, :N_OWN] = own
    features[1:, N_OWN : 2 * N_OWN] = own[:-1]
    features[:-1, 2 * N_OWN : 3 * N_OWN] = own[1:]
    if len(starts):
        features[begin[:-1], N_OWN : 2 * N_OWN] = 0
        features[begin[1:] - 1, 2 * N_OWN : 3 * N_OWN] = 0
    features[:, -1] = 1
    return features, length, begin


def forward_backward(scores: np.ndarray, begin: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of (good, bad), and the summed probabilities of each move between neighbouring lines.

    ``scores`` speak for bad; ``moves`` are the scores of going from one state
    to the next.  All chains are walked at once, the longest first.
    """
    n = np.diff(begin)
    order = np.argsort(-n, kind="stable")
    first, longest = begin[:-1][order], int(n.max()) if len(n) else 0
    active = np.searchsorted(-n[order], -np.arange(longest), "left")
    own = np.exp(np.stack([-scores, scores], axis=1) / 2 - np.abs(scores)[:, None] / 2)
    step = np.exp(moves - moves.max())
    ahead, behind = np.ones_like(own), np.ones_like(own)
    for t in range(longest):
        at = first[: active[t]] + t
        value = own[at] if t == 0 else own[at] * (ahead[at - 1] @ step)
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        value = (own[at + 1] * behind[at + 1]) @ step.T
        behind[at] = value / value.sum(axis=1, keepdims=True)
    states = ahead * behind
    states /= states.sum(axis=1, keepdims=True)
    inner = np.ones(len(scores), bool)
    inner[begin[:-1]] = False
    later = np.flatnonzero(inner)
    both = ahead[later - 1][:, :, None] * step[None] * (own[later] * behind[later])[:, None, :]
    return states, (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(later) else np.zeros((2, 2))


@dataclass
class LineModel:
    """Weights of the features, scores of the moves, and what makes a document's score of its lines."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    level: float

    def badness(self, features: np.ndarray, length: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Length-weighted share of bad lines, as log-odds."""
        states, _ = forward_backward(features @ self.weights, begin, self.moves)
        weight = length + 1.0
        share = np.add.reduceat(states[:, 1] * weight, begin[:-1]) / np.add.reduceat(weight, begin[:-1])
        return np.log((share + 1e-4) / (1 - share + 1e-4))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(self.slope * self.badness(*line_features(texts)) + self.level))


def _climb(gradient, parameters: np.ndarray, steps: int, rate: float = 0.05) -> np.ndarray:
    """Adam (Kingma and Ba, 2015)."""
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, steps + 1):
        g = gradient(parameters)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        parameters = parameters + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return parameters


def fit_line_model(features: np.ndarray, length: np.ndarray, begin: np.ndarray, good: np.ndarray, steps: int = 250) -> LineModel:
    """Fit the field and the document score to documents of which ``good`` says the label."""
    n = np.diff(begin)
    # Both labels weigh the same, or bad lines, the rarer, would count for little.
    labels = np.repeat(~good, n).astype(float)
    inner = np.ones(len(features), bool)
    inner[begin[:-1]] = False
    later = np.flatnonzero(inner)
    parameters = np.zeros(N_FEATURES + 4)
    for last in (False, True):
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[later - 1].astype(int), labels[later].astype(int)), 1)

        def gradient(p: np.ndarray, labels=labels, seen=seen) -> np.ndarray:
            states, moves = forward_backward(features @ p[:N_FEATURES], begin, p[N_FEATURES:].reshape(2, 2))
            change = np.concatenate([features.T @ (labels - states[:, 1]), (seen - moves).ravel()]) / len(features)
            return change - 1e-4 * p

        parameters = _climb(gradient, parameters, steps)
        model = LineModel(parameters[:N_FEATURES], parameters[N_FEATURES:].reshape(2, 2), 1.0, 0.0)
        if not last:
            states, _ = forward_backward(features @ model.weights, begin, model.moves)
            labels = labels * (states[:, 1] >= 0.2)
    odds = model.badness(features, length, begin)

    def fit(p: np.ndarray) -> np.ndarray:
        wrong = good - 1 / (1 + np.exp(p[0] * odds + p[1]))
        return -np.array([(wrong * odds).mean(), wrong.mean()]) - 1e-4 * p

    model.slope, model.level = map(float, _climb(fit, np.array([1.0, 0.0]), 500))
    return model


def spread_lines(n: int) -> np.ndarray:
    """All of ``n`` lines, or of a long text runs of lines spread evenly from its first to its last line."""
    if n <= TRAINING_LINES:
        return np.arange(n)
    starts = np.linspace(0, n - RUN_LINES, TRAINING_LINES // RUN_LINES).astype(int)
    return (starts[:, None] + np.arange(RUN_LINES)).ravel()


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """A model of ``most`` labelled documents at most, the first by a hash of their ids; None without both labels.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null: not
    labelled).  Of each document the features of up to ``TRAINING_LINES`` lines
    from all over its text reach Spark's driver.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, BLOCK_BYTES)):
            features, length, begin = line_features(batch["text"])
            lines = [a + spread_lines(b - a) for a, b in zip(begin[:-1], begin[1:])]
            parts = [(features[at], length[at]) for at in lines]
            columns = [batch["doc_id"], batch["quality"], pa.array([x.tobytes() for x, _ in parts], pa.binary()), pa.array([x.tobytes() for _, x in parts], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "features", "length"])

    known = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_batches(known.select("doc_id", "quality", "text"), collect, f"doc_id {kind}, quality int, features binary, length binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["features"]))
    good = np.array([r["quality"] == 1 for r in rows], bool)
    if not len(rows) or good.all() or not good.any():
        return None
    length = [np.frombuffer(r["length"], np.int64) for r in rows]
    features = np.concatenate([np.frombuffer(r["features"], np.float32).reshape(-1, N_FEATURES) for r in rows]).astype(float)
    return fit_line_model(features, np.concatenate(length), np.concatenate([[0], np.cumsum([len(x) for x in length])]), good)


def held_out() -> Column:
    """A quarter of the ids, never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Add ``score`` to ``docs``: 0 to 1, higher for better text.

    Every line of every text counts.  A null text is one empty line.  Without a
    model, for want of labels, all scores are 1.  A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, BLOCK_BYTES)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch["text"]), pa.float64())], [*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_batches(docs, score, f"{schema}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a model trained on labelled documents that aren't held out."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = score_documents(docs, train(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
