"""Text quality from compression: does a text compress better beside good or beside bad examples?"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.common import row_slices, text_bytes

#: Bytes of text that are compressed at a time, so that a long text is held against the examples all the way.
BLOCK = 1000
LEVEL = 3
#: Added to a text's length, so that very short texts lean to neither side.
WEIGHT = 64


@dataclass
class QualityModel:
    """Dictionaries of good and bad text and the line that turns the size difference into a probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """Compressed size beside bad examples less that beside good ones, for each byte of text."""
        beside_good, beside_bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(x), level=LEVEL, write_content_size=False)
            for x in (self.good, self.bad))
        found = []
        for text in texts:
            blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
            gain = sum(len(beside_bad.compress(x)) - len(beside_good.compress(x)) for x in blocks)
            found.append(gain / (len(text) + WEIGHT))
        return np.array(found)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    blocks = [text[i:i + BLOCK] for text in texts for i in range(0, len(text), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
        return b"\n".join(blocks)[-size:]


def _fit_line(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, with a little shrinkage."""
    scale = x.std() or 1.0
    inputs, weights = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (y - p) - 1e-2 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return weights[0] / scale, weights[1]


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_per_class: int = 3000,
                      max_sample_bytes: int = 16_000, dictionary_bytes: int = 32_000,
                      id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from labelled documents (1: good, 0: bad).

    The driver gets at most `sample_per_class` labelled texts of each class,
    chosen by a hash of their id, and of these the ones of up to
    `max_sample_bytes`. Two thirds make the dictionaries, the rest sets the
    line. Rows without id or label teach nothing. If a class has no text,
    every document gets the smoothed share of good labels as its score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)).distinct()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_per_class)
        chosen = some if chosen is None else chosen.union(some)
    # The sample has a fixed greatest number of rows, so it can go to every executor.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.octet_length("text").between(1, max_sample_bytes))
            .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "text").collect())
    texts = {label: [r["text"].encode() for r in rows if r["label"] == label] for label in (0, 1)}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    prior = float(np.log(share / (1 - share)))
    if min(map(len, texts.values())) < 3:
        return QualityModel(b"", b"", 0.0, prior)
    cut = {label: len(x) * 2 // 3 for label, x in texts.items()}
    model = QualityModel(_dictionary(texts[1][:cut[1]], dictionary_bytes), _dictionary(texts[0][:cut[0]], dictionary_bytes))
    rest = {label: x[cut[label]:] for label, x in texts.items()}
    differences = model.differences(rest[0] + rest[1])
    answers = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    slope, offset = _fit_line(differences, answers)
    # The sample holds the classes in other shares than the labels do.
    model.slope, model.offset = float(slope), float(offset + prior - np.log(len(rest[1]) / len(rest[0])))
    return model


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id, score, predicted` for each row; `predicted` is 1 from `threshold` on.

    The whole text is scored. A missing or empty text gets the score of a
    text that favours neither side. Equal texts get equal scores; repeated
    rows and missing ids stay as they are, and nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part in row_slices(batch, 1, 4_000_000):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.scores(text_bytes(part.column(1))))],
                                                 names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
