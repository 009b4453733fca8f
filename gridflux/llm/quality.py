"""Document quality by attention over passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.words import pieces, text_bytes, word_hashes

PASSAGE_WORDS = 50
#: Distances at which a passage's words are compared with earlier ones, to see repetition.
LAGS = (1, 2, 3, 4, 8)
BYTE_KINDS = 129  # each ASCII byte, and all others together
FEATURES = BYTE_KINDS + len(LAGS) + 1
#: Bytes at which a passage's features count half, so that a few words alone say little.
HALF_TRUST = 200


@dataclass
class QualityModel:
    """Gated attention over encoded passages; every array is small and fixed in size."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance that each document is good; `starts` has each one's first passage."""
        return _forward(self.weights, self.standard(features), starts)["score"]

    def standard(self, features: np.ndarray) -> np.ndarray:
        return (features[:, :-1] - self.mean) / self.scale * features[:, -1:]


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample: int = 4000, steps: int = 250) -> QualityModel:
    """Learn from at most `sample` labelled documents, those with the smallest hash of their id.

    Labels are 1 for good and 0 for bad; rows whose label or id is null are left
    out. Without documents of both labels every score is the share of good ones,
    or one half where there are none. Only the text is an input.
    """
    chosen = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    chosen = chosen.where("id is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.mapInArrow(_encode, "id string, label double, passages binary").toPandas().sort_values(["id", "passages"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES + 1) for b in rows["passages"]]
    good = rows["label"].to_numpy(float)
    features = np.concatenate(bags) if bags else np.zeros((1, FEATURES + 1), np.float32)
    model = QualityModel(features[:, :-1].mean(axis=0), features[:, :-1].std(axis=0) + 1e-3, _start(good.mean() if len(good) else 0.5))
    if 0 < good.sum() < len(good):
        starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
        _train(model.weights, model.standard(features), starts, good, steps)
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, `score` from 0 to 1 and `predicted`, 1 from a score of one half on.

    Whole texts are scored. Null, empty and blank texts count as one passage
    without words. Rows without an id and repeated rows are scored like others.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                scores = model.score(*passage_features(batch.column("text")))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores.astype(float)), pa.array((scores >= 0.5).astype(np.int32))],
                                                 ["id", "score", "predicted"])
    scored = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(score, f"id {kind}, score double, predicted int")
    return scored.withColumnRenamed("id", id_column)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every passage of every text, and each text's first passage.

    They are the shares of each kind of byte, the shares of words that repeat one
    a few places before, and the mean length of a word. The last column is the
    trust in the row, by its length.
    """
    data, edges = text_bytes(texts)
    words, begins, first = word_hashes(texts)
    counts = np.maximum(-(-np.diff(first) // PASSAGE_WORDS), 1)
    starts = np.cumsum(counts) - counts
    total = int(counts.sum())
    text = np.repeat(np.arange(len(counts)), np.diff(first))
    passage = starts[text] + (np.arange(len(words)) - first[text]) // PASSAGE_WORDS
    size = np.bincount(passage, minlength=total)
    features = np.zeros((total, FEATURES + 1), np.float32)
    if len(words):
        spans = np.diff(np.append(begins, len(data)))
        of_byte = np.repeat(passage, spans)
        kinds = np.minimum(data[begins[0]:], BYTE_KINDS - 1)
        histogram = np.bincount(of_byte * BYTE_KINDS + kinds, minlength=total * BYTE_KINDS).reshape(total, BYTE_KINDS)
        length = np.maximum(histogram.sum(axis=1), 1)
        features[:, :BYTE_KINDS] = histogram / length[:, None]
        for k, lag in enumerate(LAGS):
            same = (words[lag:] == words[:-lag]) & (passage[lag:] == passage[:-lag])
            features[:, BYTE_KINDS + k] = np.bincount(passage[lag:][same], minlength=total) / np.maximum(size, 1)
        features[:, -2] = np.log1p(length / np.maximum(size, 1))
        features[:, -1] = length * (size > 0) / (length + HALF_TRUST)
    return features, starts


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            features, starts = passage_features(batch.column("text"))
            bags = [bag.tobytes() for bag in np.split(features, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.string()), batch.column("label"), pa.array(bags, pa.binary())],
                                             ["id", "label", "passages"])


def _start(good: float, hidden: int = 16) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    good = min(max(good, 1e-3), 1 - 1e-3)
    return {"encode": normal(FEATURES, hidden), "shift": np.zeros(hidden), "content": normal(hidden, hidden), "gate": normal(hidden, hidden),
            "attend": normal(hidden), "read": np.zeros(hidden), "bias": np.array([np.log(good / (1 - good))])}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
    code = np.tanh(features @ w["encode"] + w["shift"])
    content, gate = np.tanh(code @ w["content"]), _sigmoid(code @ w["gate"])
    energy = (content * gate) @ w["attend"]
    weight = np.exp(energy - np.maximum.reduceat(energy, starts)[of])
    weight /= np.add.reduceat(weight, starts)[of]
    document = np.add.reduceat(weight[:, None] * code, starts)
    return {"of": of, "code": code, "content": content, "gate": gate, "weight": weight, "document": document,
            "score": _sigmoid(document @ w["read"] + w["bias"])}


def _gradients(w: dict[str, np.ndarray], features: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy of the documents' scores."""
    f = _forward(w, features, starts)
    code, content, gate, weight = f["code"], f["content"], f["gate"], f["weight"]
    error = (f["score"] - good) / len(good)
    pull = error[f["of"], None] * w["read"]
    worth = (pull * code).sum(axis=1)
    energy = weight * (worth - np.add.reduceat(weight * worth, starts)[f["of"]])
    both = energy[:, None] * w["attend"]
    to_content, to_gate = both * gate * (1 - content ** 2), both * content * gate * (1 - gate)
    to_code = (weight[:, None] * pull + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
    return {"encode": features.T @ to_code, "shift": to_code.sum(axis=0), "content": code.T @ to_content, "gate": code.T @ to_gate,
            "attend": (content * gate).T @ energy, "read": f["document"].T @ error, "bias": error.sum(keepdims=True)}


def _train(w: dict[str, np.ndarray], features: np.ndarray, starts: np.ndarray, good: np.ndarray, steps: int, rate: float = 0.02, decay: float = 1e-4) -> None:
    """Adam over all documents at once."""
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in _gradients(w, features, starts, good).items():
            g = g + decay * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
