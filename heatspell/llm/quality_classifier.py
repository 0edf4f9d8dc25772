"""Quality classifier: a linear support vector machine on naive Bayes features.

A text is described by which n-grams of character classes it holds (upper and
lower case, digits, kinds of punctuation, ...) and by how much of it repeats
the word before.  Each indicator is scaled by its naive Bayes log-count ratio
between the classes; a hinge-loss model on the scaled indicators is then fit
by dual coordinate descent.  Such shapes tell markup debris, shouting, word
lists and stuttering from prose in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatspell.llm.storage import stored
from heatspell.sources.tables import read_table

#: Characters of each class, by class number; all others in ASCII are class 0.
_CLASSES = {
    1: "abcdefghijklmnopqrstuvwxyz",
    2: "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    3: "0123456789",
    4: " ",
    5: "\n",
    6: ".",
    7: ",;:",
    8: "!",
    9: "?",
    10: "*#$%&",
    11: "|",
    12: "<>{}[]=_\\/",
    13: "'\"()-",
}
#: Bytes of characters beyond ASCII: mostly letters.
_BEYOND = 14
_GRAM = 4
_REPEATS = 10
N_FEATURES = 16**_GRAM + _REPEATS


def _class_table() -> bytes:
    table = bytearray(128) + bytearray([_BEYOND]) * 128
    for number, characters in _CLASSES.items():
        for c in characters:
            table[ord(c)] = number
    return bytes(table)


_TABLE = _class_table()


def features(text: bytes) -> np.ndarray:
    """Sorted ids of the features that a text has; every text has one at least."""
    shape = np.frombuffer((b"\n" + text + b"\n\n").translate(_TABLE), np.uint8).astype(np.uint16)
    grams = (shape[:-3] << 12) | (shape[1:-2] << 8) | (shape[2:-1] << 4) | shape[3:] if len(shape) > 3 else shape[:0]
    found = np.zeros(N_FEATURES, bool)
    found[grams] = True
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    found[16**_GRAM + (repeats * _REPEATS // len(words) if words else 0)] = True
    return np.flatnonzero(found).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """score = 1 / (1 + exp(-(weights of the text's features + bias)))"""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        margin = float(self.weights[features(text)].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of how much likelier each feature is in texts labelled 1 than in those labelled 0."""
    counts = np.full((2, N_FEATURES), smoothing)
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    counts /= np.array([[np.sum(labels == 0)], [np.sum(labels == 1)]]) + 2 * smoothing
    return np.log(counts[1] / counts[0])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, rounds: int = 20, seed: int = 0) -> QualityModel:
    """Fits the model to feature sets and their 0/1 labels.  With one class only, every text gets that class."""
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(N_FEATURES), 0.0 if not len(labels) else 4.0 * (2 * int(labels[0]) - 1))
    ratios = log_count_ratios(rows, labels)
    # Texts have unit length, so that long ones don't dominate.
    values = [ratios[r] / max(1e-12, np.sqrt(np.sum(ratios[r] ** 2) + 1)) for r in rows]
    ones = np.array([1 / np.sqrt(np.sum(ratios[r] ** 2) + 1) for r in rows])
    signs = 2.0 * labels - 1
    # The rarer class counts as much as the other.
    bound = cost * len(labels) / (2 * np.where(labels == 1, np.sum(labels == 1), np.sum(labels == 0)))
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(N_FEATURES), 0.0
    order = np.random.default_rng(seed)
    squares = np.array([v @ v for v in values]) + ones**2
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias * ones[i]) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), bound[i])
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step * ones[i]
                alpha[i] = new
    margins = np.array([weights[r] @ ratios[r] for r in rows]) + bias
    scale = 2 / max(1e-9, float(np.median(np.abs(margins))))
    return QualityModel(weights * ratios * scale, bias * scale)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, id_column: str = "doc_id",
    text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """Fits a model to labelled documents, at most ``most_rows`` of them, chosen by a hash of their ids.

    Rows without an id or label are left out.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
        .select(F.col(id_column), F.col(label_column).cast("int").alias("_label"))
        .orderBy(F.xxhash64(id_column), id_column, "_label")
        .limit(most_rows)
    )

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [features(text.as_py() or b"") for text in part.column(1)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["label", "features"]
            )

    rows = (
        docs.select(id_column, F.col(text_column).cast("binary").alias("_text"))
        .join(stored(chosen, "labelled-sample"), id_column)
        .select("_label", "_text")
        .mapInArrow(batches, "label int, features array<int>")
        .toArrow()
    )
    # A fixed order of rows gives the same model in every run.
    sets = [np.array(x, np.int32) for x in rows["features"].to_pylist()]
    marks = rows["label"].to_numpy().astype(np.int64)
    order = sorted(range(len(sets)), key=lambda i: (marks[i], sets[i].tobytes()))
    return fit([sets[i] for i in order], marks[order])


def score_quality(
    docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column and ``score`` (0 to 1, higher for better texts) of every row.

    Null texts count as empty, which get a score too; repeated rows and null
    ids are kept; other columns are ignored; no rows give no rows.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = [model.score(text.as_py() or b"") for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=[id_column, "score"])

    named = docs.select(id_column, F.col(text_column).cast("binary").alias("_text"))
    return named.mapInArrow(batches, T.StructType([named.schema[0], T.StructField("score", T.DoubleType())]))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of ids that no model is fit on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
