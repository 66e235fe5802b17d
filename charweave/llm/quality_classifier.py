"""Score documents by how likely readers would call them good.

Random Fourier features turn a few statistics of a document into a vector whose inner
products approximate a Gaussian kernel.  A ridge regression on that vector learns from
the labelled documents: each partition adds up its part of the normal equations, Spark
sums the parts, and only the small system is solved on the driver.  Isotonic regression
on labels kept out of the fit then turns the raw value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.llm.quality_rules import document_counts
from charweave.session import cut_lineage
from charweave.sources.tables import read_table

FEATURES = 128
RIDGE = 1e-3
# Raw values are calibrated in steps of this size.
STEP = 0.005
GOOD = 0.7
STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "lines": "try_divide(n_lines, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}


@dataclass
class QualityModel:
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    # Calibration: raw values and the probabilities at them; straight lines between.
    raw: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    probability: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.mean, self.deviation) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.raw, self.probability)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, deviation: np.ndarray, seed: int = 0) -> np.ndarray:
    """Random features of a Gaussian kernel over the standardised statistics, and a constant."""
    rng = np.random.default_rng(seed)
    width = statistics.shape[1]
    directions = rng.normal(0, 1 / np.sqrt(width), (width, FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((statistics - mean) / deviation, -5, 5)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + phases), np.ones(len(x))])


def statistics_of(counts: DataFrame) -> list[Column]:
    return [F.coalesce(F.expr(e), F.lit(0.0)).cast("double").alias(name) for name, e in STATISTICS.items()]


def normal_equations(labelled: DataFrame, mean: np.ndarray, deviation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the features' outer products, and of the features times ``label``."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = fourier_features(batch[list(STATISTICS)].to_numpy(), mean, deviation)
            total += z.T @ np.column_stack([z, batch["label"]])
        if total[-1, -2]:
            row, column = np.indices(total.shape)
            yield pd.DataFrame({"row": row.ravel(), "column": column.ravel(), "value": total.ravel()})

    parts = labelled.select(*STATISTICS, "label").mapInPandas(add_up, "row int, column int, value double")
    summed = parts.groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    total[summed["row"], summed["column"]] = summed["value"]
    return total[:, :-1], total[:, -1]


def isotonic(raw: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising probabilities close to ``good / total`` over ascending ``raw``: neighbours that fall are pooled."""

    def pooled(raw: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pools: list[list[float]] = []
        for x, g, n in zip(raw, good, total, strict=True):
            pools.append([x * n, g, n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
        x, g, n = np.array(pools).T
        return x / n, g, n

    x, g, n = pooled(raw, good, total)
    # Half a document more of each label keeps certainty out of small pools.  These may fall then, and are pooled again.
    x, g, n = pooled(x, n * (g + 0.5) / (n + 1), n)
    return x, g / n


def train_quality_model(labelled: DataFrame, id_col: str = "doc_id") -> QualityModel | None:
    """Learn from all of ``labelled``: the statistics, ``label`` (0 or 1) and an id.

    A fifth of the rows, chosen by a hash of the id, calibrates.  None without labels.
    """
    names = list(STATISTICS)
    row = labelled.agg(F.count("*"), *[F.mean(n) for n in names], *[F.stddev_pop(n) for n in names]).first()
    if not row[0]:
        return None
    mean, deviation = np.array(row[1 : len(names) + 1], float), np.array(row[len(names) + 1 :], float)
    deviation[deviation < 1e-9] = 1
    kept_out = F.pmod(F.xxhash64(id_col), F.lit(5)) == 0
    products, targets = normal_equations(labelled.where(~kept_out), mean, deviation)
    size = max(products[-1, -1], 1.0)
    model = QualityModel(mean, deviation, np.linalg.solve(products / size + RIDGE * np.eye(FEATURES + 1), targets / size))
    raw = quality_score(model, calibrated=False)
    steps = (
        labelled.where(kept_out)
        .groupBy(F.round(F.greatest(F.least(raw, F.lit(2.0)), F.lit(-1.0)) / STEP).alias("step"))
        .agg(F.sum("label").alias("good"), F.count("*").alias("total"))
        .orderBy("step")
        .toPandas()
    )
    if len(steps):
        model.raw, model.probability = isotonic(*(steps[c].to_numpy(float) for c in ("step", "good", "total")))
        model.raw = model.raw * STEP
    return model


def quality_score(model: QualityModel | None, calibrated: bool = True) -> Column:
    """The score of a row of statistics; one half without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(statistics: pd.DataFrame) -> pd.Series:
        x = statistics.to_numpy(float)
        return pd.Series(model.scores(x) if calibrated else model.raw_scores(x))

    return score(F.struct(*STATISTICS))


def score_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    ``labels`` has ``doc_id`` and ``quality``; null labels are ignored, and if a document has
    several the lowest counts.  ``learn_from`` is a condition on ``doc_id``.  Null and empty
    texts get the score of a text without words.
    """
    counts = document_counts(docs)
    statistics = cut_lineage(counts.select("doc_id", *statistics_of(counts)))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    if learn_from is not None:
        known = known.where(learn_from)
    labelled = cut_lineage(statistics.join(known, "doc_id"))
    model = train_quality_model(labelled)
    return statistics.select("doc_id", quality_score(model).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learn_from=~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
