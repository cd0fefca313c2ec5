"""Text quality from how well examples of good and bad text help to compress it.

A Zstandard dictionary holds strings that recur in the texts it was made from, so text of
the same kind compresses better with it. Each text is compressed with a dictionary of good
and one of bad examples; the difference of the sizes, relative to their sum, says which it
resembles more. Text that compresses to almost nothing whatever the dictionary repeats itself,
so the curve that turns the difference into a probability also sees the compression ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

SECTION = 1024  # bytes compressed at a time, so that long texts don't become their own dictionary
STEADY = 100  # bytes added to the sizes, so that a few letters don't decide over a short text


@dataclass
class QualityModel:
    """Dictionaries of both kinds of text, and the weights of a logistic curve over `Scorer.sizes`."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    offset: float


class Scorer:
    def __init__(self, model: QualityModel):
        self.model, self.compressors = model, []
        for content in (model.good, model.bad):
            entries = zstandard.ZstdCompressionDict(content)
            entries.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=entries, write_content_size=False,
                                                             write_checksum=False, write_dict_id=False))

    def sizes(self, text: str | None) -> tuple[float, float, float]:
        """Difference of the compressed sizes, above 0 if the good examples help more; ratio to the plain size and its square."""
        data = (text or "").encode()
        good, bad = (sum(len(c.compress(data[i : i + SECTION])) for i in range(0, len(data), SECTION))
                     for c in self.compressors)
        ratio = (good + bad + STEADY) / (2 * len(data) + 2 * STEADY)
        return (bad - good) / (bad + good + STEADY), ratio, ratio**2

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.model.weights, self.sizes(text)) + self.model.offset, -50, 50))))


def _dictionary(texts: list[str], size: int) -> bytes:
    sections = [s for t in texts for d in [t.encode()] for i in range(0, len(d), SECTION) if len(s := d[i : i + SECTION]) >= 8]
    try:
        return zstandard.train_dictionary(size, sections).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few examples to find what recurs: take them as they are
        return b"".join(sections)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a slightly shrunken logistic regression, by Newton's method."""
    middle, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    a = np.column_stack([(x - middle) / scale, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -50, 50)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(len(w)), a.T @ (y - p) - 0.1 * w)
        w += step
        if abs(step).max() < 1e-9:
            break
    return w[:-1] / scale, float(w[-1] - (w[:-1] * middle / scale).sum())


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, dictionary_bytes: int = 65536,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learns from at most ``per_class`` texts of each label (1 good, 0 bad), chosen by a hash of their id.

    Two thirds of them make the dictionaries; the others, which the dictionaries haven't seen,
    fit the curve, weighted by how common each label is. Documents without a text or a label are
    left out; of rows that repeat an id the first text in order counts. If a label has no texts,
    every score is the share of good labels.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    texts_of = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Ids alone are enough to choose by; only the chosen texts travel.
    ids = texts_of.select("id").join(marked, "id").groupBy("id").agg(F.max("label").alias("label"))
    ids = ids.withColumn("h", F.xxhash64(F.col("id").cast("string")))
    n = {r["label"]: r["n"] for r in ids.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = [ids.where(F.col("label") == k).orderBy("h", "id").limit(per_class) for k in (1, 0)]
    rows = texts_of.join(F.broadcast(chosen[0].union(chosen[1])), "id").groupBy("id", "label", "h").agg(F.min("text").alias("text")).collect()
    texts = {k: [r["text"] for r in sorted(rows, key=lambda r: (r["h"], r["text"])) if r["label"] == k] for k in (1, 0)}
    share = (n.get(1, 0) + 0.5) / (sum(n.values()) + 1)
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0), float(np.log(share / (1 - share))))
    cut = {k: max(1, len(v) * 2 // 3) for k, v in texts.items()}
    model = QualityModel(*(_dictionary(texts[k][: cut[k]], dictionary_bytes) for k in (1, 0)), (), 0.0)
    scorer = Scorer(model)
    rest = {k: np.array([scorer.sizes(t) for t in texts[k][cut[k]:] or texts[k]]) for k in (1, 0)}
    x, y = np.concatenate([rest[1], rest[0]]), np.repeat([1.0, 0.0], [len(rest[1]), len(rest[0])])
    weights, offset = _logistic(x, y)
    model.weights = tuple(map(float, weights))
    model.offset = float(offset + np.log(share / (1 - share)) - np.log(len(rest[1]) / len(rest[0])))
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each whole text is good, and 1 where it reaches ``threshold``.

    Columns ``id_col``, ``score``, ``predicted``; other input columns are left out. A null text
    counts as empty and gets the score of a text that neither dictionary helps with.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([scorer.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
