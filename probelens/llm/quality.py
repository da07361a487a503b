"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label.  Every passage
is encoded from how its characters are mixed and follow each other.  Gated
attention gives each passage a weight, and the classifier scores the weighted
mean of the encoded passages, so a few telling passages can decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.common import fold, labelled_sample, read_table

PASSAGE_BYTES = 512
# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 3000
# Passages of one of them, at most: longer texts teach by passages at even distances.
TRAINING_PASSAGES = 64
PREDICT_FROM = 0.3
HIDDEN, ATTENTION, EPOCHS, BAGS_PER_STEP, RATE = 16, 8, 30, 64, 0.01

# Lower case, upper case, digit, blank, line end, other ASCII, beyond ASCII.
_KINDS = np.array([6 if b >= 128 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
                   else 4 if b == 10 else 3 if b in (9, 32) else 5 for b in range(256)])
_BYTES = np.minimum(np.arange(256), 128)
FEATURES = 129 + 49


def passages(text: bytes) -> np.ndarray:
    """One row for each passage: shares of every ASCII character and of every pair of character kinds.

    An empty text has one passage of zeros.
    """
    data = np.frombuffer(text, np.uint8)
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    at = np.arange(len(data)) // PASSAGE_BYTES
    kinds = _KINDS[data]
    single = np.bincount(at * 129 + _BYTES[data], minlength=n * 129).reshape(n, 129)
    pairs = np.bincount(at[1:] * 49 + kinds[:-1] * 7 + kinds[1:], minlength=n * 49).reshape(n, 49)
    return np.sqrt(np.hstack([single, pairs]) / np.maximum(1, single.sum(axis=1, keepdims=True))).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Encoder, gated attention and classifier, fitted by gradient descent (Adam)."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        shapes = {"encode": (FEATURES, HIDDEN), "value": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "weigh": (ATTENTION,), "classify": (HIDDEN,), "bias": (1,)}
        self.p = {k: (draw.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Bags lie one after the other in ``x``; ``starts`` has their first rows."""
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["encode"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        raw = (value * gate) @ p["weigh"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(weight[:, None] * h, starts)
        return {"x": x, "h": h, "value": value, "gate": gate, "weight": weight, "bag": bag, "sizes": sizes,
                "score": _sigmoid(bag @ p["classify"] + p["bias"])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for every parameter."""
        p, f = self.p, self.forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * p["classify"], f["sizes"], axis=0)
        own = np.repeat(f["bag"], f["sizes"], axis=0)
        to_raw = f["weight"] * (to_bag * (f["h"] - own)).sum(axis=1)
        gated = to_raw[:, None] * p["weigh"]
        to_value = gated * f["gate"] * (1 - f["value"] ** 2)
        to_gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
        to_h = f["weight"][:, None] * to_bag + to_value @ p["value"].T + to_gate @ p["gate"].T
        return {"encode": f["x"].T @ (to_h * (1 - f["h"] ** 2)), "value": f["h"].T @ to_value,
                "gate": f["h"].T @ to_gate, "weigh": (f["value"] * f["gate"]).T @ to_raw,
                "classify": f["bag"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.02
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(EPOCHS):
            order = draw.permutation(len(bags))
            for i in range(0, len(order), BAGS_PER_STEP):
                some, step = order[i:i + BAGS_PER_STEP], step + 1
                chosen = [bags[j] for j in some]
                starts = np.cumsum([0, *map(len, chosen[:-1])])
                for k, g in self.gradients(np.concatenate(chosen), starts, labels[some]).items():
                    g = g + 1e-4 * self.p[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.p[k] = self.p[k] - (RATE * first[k] / (1 - 0.9 ** step)
                                             / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self

    def score(self, text: bytes) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))["score"][0])


def learn_quality(sample: DataFrame) -> AttentionModel:
    """Fit the model on a bounded ``sample`` of (text, label) rows, label 1 for good texts.

    Passages are encoded in Spark's tasks, and what reaches the driver is bounded
    by TRAINING_PASSAGES for each row.  Without rows the model is left as drawn
    at random.
    """
    def some(rows: np.ndarray) -> np.ndarray:
        return rows[np.linspace(0, len(rows) - 1, min(len(rows), TRAINING_PASSAGES)).astype(int)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "label": batch.column("label"),
                "bag": pa.array([some(passages(t.as_py())).astype(np.float16).tobytes() for t in batch.column("text")])})

    kind = sample.schema["id"].dataType.simpleString()
    rows = sample.select("id", "label", F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, f"id {kind}, label int, bag binary").toPandas().sort_values("id")
    if rows.empty:
        return AttentionModel()
    bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES).astype(np.float32) for b in rows["bag"]]
    return AttentionModel().fit(bags, rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with the column ``into``: how likely each whole text is good, 0 to 1.

    A null text scores as an empty one.  An existing column ``into`` is replaced.
    """
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.score(t.as_py() or b"") for t in batch], pa.float64())

    return docs.withColumn(into, F.arrow_udf(score, "double").asNondeterministic()(F.col(text).cast("binary")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_quality(labelled_sample(docs, read_table(spark, tables_dir, "labels").where(~held_out), "quality",
                                          TRAINING_DOCUMENTS))
    return score_quality(docs, model, into="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
