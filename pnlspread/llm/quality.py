"""Document quality by a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of transformed statistics.  Both classes get a
mean and a covariance that is shrunk towards its diagonal; a document's score
compares its log densities under the two, from Mahalanobis distances by way of
Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.bytetext import IS_SPACE, blocks, distinct, span_hashes, string_bytes, word_spans

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_STOP = np.isin(_CODES, [ord(c) for c in ".?!"])
_COMMA = np.isin(_CODES, [ord(c) for c in ",;:"])
_LINE = _CODES == 10
_HIGH = _CODES >= 128
_OTHER = ~(_UPPER | _DIGIT | _LOWER | _STOP | _COMMA | _HIGH | IS_SPACE)
KINDS = [_UPPER, _DIGIT, _STOP, _COMMA, _LINE, _HIGH, _OTHER]
STATISTICS = [
    "log_bytes", "upper", "digits", "stops", "commas", "line_ends", "non_ascii", "symbols",
    "word_length", "word_length_spread", "distinct_words", "bytes_per_line", "short_words", "stops_per_word",
]


def text_statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; shares go through a square root, sizes through a logarithm."""
    n = np.diff(starts)
    size = np.maximum(n, 1)
    full = np.flatnonzero(n)
    out = np.zeros((len(n), len(STATISTICS)))
    out[:, 0] = np.log1p(n)
    shares = np.zeros((len(KINDS), len(n)))
    for k, kind in enumerate(KINDS):
        if len(full):
            shares[k, full] = np.add.reduceat(kind[data], starts[full], dtype=np.int64)
        out[:, 1 + k] = np.sqrt(shares[k] / size)
    begin, end, words = word_spans(data, starts)
    length = np.minimum(end - begin, 255).astype(float)
    some = np.flatnonzero(words)
    first = (np.cumsum(words) - words)[some]
    many = np.maximum(words, 1)
    if len(some):
        mean = np.add.reduceat(length, first) / many[some]
        out[some, 8] = np.log1p(mean)
        out[some, 9] = np.log1p(np.sqrt(np.maximum(np.add.reduceat(length**2, first) / many[some] - mean**2, 0)))
        kinds = distinct(span_hashes(data, begin, end), words)[1]
        out[some, 10] = (np.log1p(kinds) / np.log1p(many))[some]
        out[some, 12] = np.sqrt(np.add.reduceat((length <= 3).astype(float), first) / many[some])
    out[:, 11] = np.log1p(n / (shares[4] + 1))
    out[:, 13] = np.sqrt(shares[2] / many)
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the vector ``x`` of every whole text; null texts are empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = string_bytes(batch.column("text"))
            for i, j in blocks(starts):
                x = text_statistics(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                bounds = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(bounds, x.ravel())], ["doc_id", "x"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(measured, "doc_id long, x array<double>")


class Discriminant:
    """Two Gaussian classes with shrunk covariances, as means, inverse Cholesky factors and constants."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.1):
        """``moments``: for classes 0 and 1 the number of rows, the sum of x and the sum of x times its transpose."""
        self.prior = 0.5 if not moments else float(1 in moments)
        self.classes = []
        if len(moments) < 2:
            return
        pooled = sum(m[2] for m in moments.values()) / sum(m[0] for m in moments.values())
        floor = 1e-3 * np.diag(pooled).mean() + 1e-9
        for _, (n, total, square) in sorted(moments.items()):
            mean = total / n
            covariance = square / n - np.outer(mean, mean)
            weight = min(1.0, shrinkage + len(mean) / n)
            covariance = (1 - weight) * covariance + weight * np.diag(np.diag(covariance)) + floor * np.eye(len(mean))
            factor = np.linalg.cholesky(covariance)
            self.classes.append((mean, np.linalg.inv(factor).T, np.log(n) - np.log(np.diag(factor)).sum()))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row; with one class known only, that class; with none, one half."""
        if not self.classes:
            return np.full(len(x), self.prior)
        zero, one = (constant - 0.5 * (((x - mean) @ factor) ** 2).sum(axis=1) for mean, factor, constant in self.classes)
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def class_moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of squares for each class of ``rows`` (``quality``, ``x``), added up in Spark over all rows."""
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(size) for j in range(i, size)]
    out = {}
    for row in rows.filter("quality in (0, 1)").groupBy("quality").agg(F.count("*"), *sums).collect():
        square = np.zeros((size, size))
        square[np.triu_indices(size)] = row[2 + size :]
        out[int(row[0])] = float(row[1]), np.array(row[2 : 2 + size]), square + np.triu(square, 1).T
    return out


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from one half on)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return statistics.select("doc_id", "x").mapInArrow(scored, "doc_id long, score double, predicted int")
