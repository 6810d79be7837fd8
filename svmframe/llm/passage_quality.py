"""Scores documents for quality by their passages.

Labels say whether a document is good, not which part of it is bad. Each document is a bag of
passages; every passage is encoded, a gated attention network learns from the document labels
how much each passage counts, and the document is scored on the weighted mean of its passage
codes. Passages are described by their characters and words alone, so the model carries over
to unseen languages and sources.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.llm.common import BYTE_VALUES, Hasher, batches_of, chunks_of, map_arrow, text_bytes, word_spans

PASSAGE_WORDS = 32
#: Kinds of byte that are counted in each passage.
KINDS = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "stop": b".,;:?'\"-()",
    "bang": b"!", "bar": b"|/\\<>{}[]=_", "noise": b"#$%&*@^~+`", "other": range(0x80, 0x100),
}
KIND = np.full(256, len(KINDS), np.int64)
for _i, _codes in enumerate(KINDS.values()):
    KIND[list(_codes)] = _i
FEATURES = len(KINDS) + 5


def passage_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the passages of each text; an empty text has one."""
    start, end, rows = word_spans(raw, offsets)
    words = np.diff(rows)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    n = int(passages.sum())
    out = np.zeros((n, FEATURES))
    if len(start):
        row = np.repeat(np.arange(len(words)), words)
        passage = first[row] + (np.arange(len(start)) - rows[row]) // PASSAGE_WORDS
        size = np.bincount(passage, minlength=n).astype(float)
        length = end - start
        # Bytes by kind: count between the passage's first and last byte.
        heads = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        tails = np.r_[heads[1:], len(start)] - 1
        where = passage[heads]
        kind = KIND[raw]
        total = np.bincount(passage, length, minlength=n)
        for k in range(len(KINDS)):
            seen = np.r_[0, np.cumsum(kind == k)]
            out[where, k] = (seen[end[tails]] - seen[start[heads]]) / total[where]
        word = Hasher(BYTE_VALUES[raw]).of(start, end)
        key = np.unique(word ^ (passage.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
        out[:, -5] = np.bincount(passage[key], minlength=n) / np.maximum(size, 1)
        repeat = np.r_[False, (word[1:] == word[:-1]) & (passage[1:] == passage[:-1])]
        out[:, -4] = np.bincount(passage, repeat, minlength=n) / np.maximum(size, 1)
        out[:, -3] = total / np.maximum(size, 1) / 10
        out[:, -2] = size / PASSAGE_WORDS
        out[:, -1] = np.log1p(np.repeat(words, passages)) / 5
    return out, passages


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights, with the scaling of the features."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def _forward(self, x: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        code = np.tanh(x @ w["encode"] + w["encode0"])
        gate, look = 1 / (1 + np.exp(-(code @ w["gate"]))), np.tanh(code @ w["look"])
        raw = (gate * look) @ w["attend"]
        top = np.repeat(np.maximum.reduceat(raw, first), sizes)
        attention = np.exp(raw - top)
        attention /= np.repeat(np.add.reduceat(attention, first), sizes)
        bag = np.add.reduceat(code * attention[:, None], first)
        return {"code": code, "gate": gate, "look": look, "attention": attention, "bag": bag, "score": 1 / (1 + np.exp(-(bag @ w["out"] + w["out0"])))}

    def scores(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, np.cumsum(sizes) - sizes, sizes)["score"]


def fit_attention(features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, hidden: int = 16, epochs: int = 60, seed: int = 7) -> AttentionModel:
    """Learns the model from bags of passages by gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    f = features.shape[1]
    weights = {
        "encode": rng.normal(0, f**-0.5, (f, hidden)), "encode0": np.zeros(hidden), "gate": rng.normal(0, 0.3, (hidden, hidden)),
        "look": rng.normal(0, 0.3, (hidden, hidden)), "attend": rng.normal(0, 0.3, hidden), "out": rng.normal(0, 0.3, hidden), "out0": np.zeros(1),
    }
    model = AttentionModel(weights, features.mean(0), features.std(0) + 1e-3)
    x = (features - model.mean) / model.scale
    begin = np.cumsum(sizes) - sizes
    m1, m2 = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    t = 0
    for epoch in range(epochs):
        order = rng.permutation(len(sizes))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            size = sizes[batch]
            first = np.cumsum(size) - size
            at = np.arange(int(size.sum())) + np.repeat(begin[batch] - first, size)
            xb = x[at]
            r = model._forward(xb, first, size)
            error = (r["score"] - labels[batch]) / len(batch)
            d_bag = np.repeat(error[:, None] * weights["out"], size, axis=0)
            a, code = r["attention"], r["code"]
            gain = np.einsum("ij,ij->i", d_bag, code)
            d_raw = a * (gain - np.repeat(np.add.reduceat(a * gain, first), size))
            d_gl = d_raw[:, None] * weights["attend"]
            d_gate, d_look = d_gl * r["look"] * r["gate"] * (1 - r["gate"]), d_gl * r["gate"] * (1 - r["look"] ** 2)
            d_code = (d_bag * a[:, None] + d_gate @ weights["gate"].T + d_look @ weights["look"].T) * (1 - code**2)
            slopes = {
                "encode": xb.T @ d_code, "encode0": d_code.sum(0), "gate": code.T @ d_gate, "look": code.T @ d_look,
                "attend": (r["gate"] * r["look"]).T @ d_raw, "out": r["bag"].T @ error, "out0": np.array([error.sum()]),
            }
            t += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.0005
            for k, g in slopes.items():
                g = g + 1e-4 * weights[k] / len(batch)
                m1[k] = 0.9 * m1[k] + 0.1 * g
                m2[k] = 0.999 * m2[k] + 0.001 * g * g
                weights[k] -= rate * (m1[k] / (1 - 0.9**t)) / (np.sqrt(m2[k] / (1 - 0.999**t)) + 1e-8)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AttentionModel | None:
    """Fits the model on at most ``max_rows`` labelled documents (those with the smallest id hashes).

    Labels other than 0 and 1 and rows without an id are left out. Only passage features reach
    the driver. Returns None if fewer than two classes are labelled.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), F.col("_key") == F.col("_id"))

    def describe(batch):
        for part in batches_of(batch, "text"):
            x, sizes = passage_features(*text_bytes(part.column("text")))
            ends = np.r_[0, np.cumsum(sizes)] * FEATURES
            flat = pa.array(x.astype(np.float32).ravel())
            yield pa.RecordBatch.from_arrays([part.column("_id").cast(pa.int64()), part.column("_label"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["id", "label", "x"])

    got: pd.DataFrame = map_arrow(rows.select("_id", "_label", "text"), describe, "id long, label double, x array<float>").toPandas()
    got = got.sort_values("id", kind="stable")  # the same model however Spark deals the rows
    if got.label.nunique() < 2:
        return None
    sizes = got.x.map(len).to_numpy() // FEATURES
    return fit_attention(np.concatenate(got.x.to_list()).reshape(-1, FEATURES).astype(float), sizes, got.label.to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel | None, text_col: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher for good documents) to every row of ``docs``.

    The whole text counts; a null text is scored as an empty one. Without a model every score
    is 1. An input column named ``score`` is left out.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for at, to in chunks_of(text_bytes(texts)[1]):
            parts.append(model.scores(*passage_features(*text_bytes(texts.slice(at, to - at)))))
        return pa.array(np.concatenate(parts))

    # Only texts go to Python and only scores come back, so that tasks hold no second copy of the rows.
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "score"]
    return docs.select(*others, (F.lit(1.0) if model is None else score(text_col)).alias("score"))
