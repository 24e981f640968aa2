"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics. For each class, the fit takes their mean
and covariance over all labelled rows in one aggregation; the covariance is shrunk towards
the pooled one and the identity, so a small class still has a well-conditioned matrix. A
score is the difference of two Gaussian log densities: squared Mahalanobis lengths through
the inverse Cholesky factors, which are computed once and travel with the scoring function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table

#: The statistics of a text, in order.
STATISTICS = (
    "log words", "log bytes a word", "upper case", "digits", "sentence signs", "other signs", "beyond ASCII",
    "log words a line", "short words", "log different words", "repeated lines",
)
_SIZE = len(STATISTICS)
#: At so many words, a text's statistics count half; those of shorter ones are mostly chance.
FEW_WORDS = 30


def _classes_of_bytes() -> np.ndarray:
    kinds = np.zeros((256, 5))
    for code in range(256):
        char = chr(code)
        if code >= 128:
            kinds[code, 4] = 1
        elif char.isupper():
            kinds[code, 0] = 1
        elif char.isdigit():
            kinds[code, 1] = 1
        elif char in ".,;:'\"?()-":
            kinds[code, 2] = 1
        elif not char.isspace() and not char.isalpha():
            kinds[code, 3] = 1
    return kinds


_KINDS = _classes_of_bytes()


def text_statistics(text: str) -> np.ndarray:
    """The statistics of one text. Shares are taken as square roots, which spreads out the
    small ones; counts as logarithms. An empty text has zeros."""
    data = text.encode()
    words = data.split()
    if not words:
        return np.zeros(_SIZE)
    n = len(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    letters = len(data) - data.count(b" ")
    signs = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS / letters)
    short = sum(len(w) <= 3 for w in words) / n
    return np.array([
        np.log1p(n), np.log(letters / n), *signs, np.log1p(n / len(lines)), np.sqrt(short),
        np.log(len(set(words)) / n), np.sqrt(1 - len(set(lines)) / len(lines)),
    ])


def statistics_column(text: Column) -> Column:
    """The statistics of every text, as an array; zeros for null."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussian classes; row 0 is label 0. ``None`` stands for a class without rows."""

    prior: float
    means: np.ndarray | None
    inverse_factors: np.ndarray | None
    log_determinants: np.ndarray | None

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        if self.means is None:
            return np.full(len(x), self.prior)
        lengths = [((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.inverse_factors, strict=True)]
        density = [-0.5 * (d.sum(axis=1) + log) for d, log in zip(lengths, self.log_determinants, strict=True)]
        words = np.expm1(x[:, 0])
        evidence = (density[1] - density[0]) * words / (words + FEW_WORDS)
        odds = evidence + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = 0.1) -> QualityModel:
    """Fit the classes 0 and 1 of column ``label`` on all documents with a label.

    Only statistics cross the join, and only sums over them reach the driver: one row for
    each class. Rows without an id or a label are left out. With rows of a single class,
    every score is that class; with none, 0.5.
    """
    x = docs.select("doc_id", statistics_column(F.col("text")).alias("x"))
    y = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    pairs = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
    sums = [F.sum(F.col("x")[i]) for i in range(_SIZE)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]
    found = {r["y"]: (r["n"], r["sums"]) for r in x.join(y, "doc_id").groupBy("y").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect()}
    if len(found) < 2:
        return QualityModel(float(next(iter(found), 0.5)), None, None, None)
    counts = np.array([found[k][0] for k in (0, 1)], float)
    totals = np.array([found[k][1] for k in (0, 1)])
    means, scatter = totals[:, :_SIZE] / counts[:, None], np.zeros((2, _SIZE, _SIZE))
    for k, (i, j) in enumerate(pairs):
        scatter[:, i, j] = scatter[:, j, i] = totals[:, _SIZE + k] - counts * means[:, i] * means[:, j]
    pooled = scatter.sum(axis=0) / counts.sum()
    ridge = np.diag(np.diag(pooled) + 1e-4)
    weight = np.maximum(shrinkage, _SIZE / (_SIZE + counts))[:, None, None]
    covariances = (1 - weight) * scatter / counts[:, None, None] + weight * (pooled + ridge) / 2
    covariances += 1e-6 * np.eye(_SIZE)
    factors = np.linalg.cholesky(covariances)
    determinants = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(counts[1] / counts.sum(), means, np.linalg.inv(factors), determinants)


def score_column(model: QualityModel, text: Column) -> Column:
    """The score of every text, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = [text_statistics(t.as_py() or "") for t in texts]
        return pa.array(model.score(np.array(x).reshape(-1, _SIZE)))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with classes fitted on those that are not held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least 0.5, with all their columns."""
    return docs.where(score_column(fit(docs, labels), docs["text"]) >= 0.5)
