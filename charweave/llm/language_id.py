"""Language identification by averaged subword embeddings.

Every word is cut into its character 2- to 4-grams, which are hashed into a fixed
number of buckets.  A text is the average of its subwords' embeddings, and a linear
softmax over that average gives the language.  Both are trained together by
stochastic gradient descent on a bounded sample.  On texts kept out of the training
the scores are calibrated and a cut-off is set below which a prediction is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.llm.vocabulary import WordNumbers, slices
from charweave.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
SUBWORD_LENGTHS = (2, 3, 4)
BUCKET_BITS = 15
DIMENSIONS = 16
UNDETERMINED = "und"


def words_of(text: str) -> list[str]:
    """The lower-case words of a text, runs of letters."""
    found = WORD.findall(text.lower())
    if "".join(found).isalpha():
        return found
    # The pattern also finds signs such as fractions and Roman numerals, which are no letters.
    return [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every subword: the place of its word in ``words``, and its bucket."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.cumsum(codes == ord("<")) - 1
    owners, buckets = [], []
    for n in SUBWORD_LENGTHS:
        places = max(0, len(codes) - n + 1)
        h = np.full(places, n, np.uint32)
        for j in range(n):
            h = (h ^ codes[j : j + places]) * np.uint32(0x01000193)
        within = owner[:places] == owner[n - 1 :][:places]
        owners.append(owner[:places][within])
        buckets.append(((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))[within])
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    # Each bucket's part in each language's logit: its embedding times the softmax weights.
    bucket_logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    # Calibrated scores below this are rejected.
    cutoff: float = 0.0

    def word_logits(self, words: list[str]) -> np.ndarray:
        """Sums over each word's subwords, and in the last column their number."""
        owner, bucket = subwords(words)
        columns = [np.bincount(owner, self.bucket_logits[bucket, c], len(words)) for c in range(len(self.languages))]
        return np.stack([*columns, np.bincount(owner, minlength=len(words))], axis=1)

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        logits = (sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias) / self.temperature
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def bucket_counts(labelled: DataFrame, label_col: str, text_col: str) -> DataFrame:
    """Each text as its label and its different buckets with their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                words, times = np.unique(words_of(text), return_counts=True)
                if len(words):
                    owner, bucket = subwords(words.tolist())
                    counts = np.bincount(bucket, times[owner])
                    found = np.flatnonzero(counts)
                    yield pd.DataFrame({"label": [label], "buckets": [found.astype(np.int32)], "counts": [counts[found]]})

    rows = labelled.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    return rows.where("label is not null and text is not null").mapInPandas(
        count, "label string, buckets array<int>, counts array<double>"
    )


def fit(samples: pd.DataFrame, epochs: int = 12, rate: float = 0.5, seed: int = 0) -> LanguageModel:
    """Train on four of every five ``samples`` (see ``bucket_counts``) and calibrate on the others."""
    languages = sorted(samples["label"].unique())
    y = samples["label"].map({l: i for i, l in enumerate(languages)}).to_numpy()
    x = [(np.array(b), np.array(c) / sum(c)) for b, c in zip(samples["buckets"], samples["counts"], strict=True)]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    train, check = order[len(x) // 5 :], order[: len(x) // 5]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            buckets, share = x[i]
            mean = share @ embeddings[buckets]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y[i]] -= 1
            # The share of a single subword is tiny, so embeddings take longer steps.
            embeddings[buckets] -= 20 * step * share[:, None] * (weights @ error)
            weights -= step * np.outer(mean, error)
            bias -= step * error
    model = LanguageModel(languages, embeddings @ weights, bias)
    if len(check):
        logits = np.stack([c @ model.bucket_logits[b] + bias for b, c in (x[i] for i in check)])
        calibrate(model, logits, y[check])
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, y: np.ndarray, lost: float = 0.002) -> None:
    """Choose the temperature of the highest likelihood, and a cut-off that at most the
    share ``lost`` of the right predictions stays below, never over one half."""

    def scores(temperature: float) -> np.ndarray:
        e = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
        return e / e.sum(axis=1, keepdims=True)

    at = np.arange(len(y))
    model.temperature = min(np.geomspace(0.1, 10, 41), key=lambda t: -np.log(scores(t)[at, y] + 1e-12).mean())
    final = scores(model.temperature)
    right = np.sort(final.max(axis=1)[final.argmax(axis=1) == y])
    if len(right):
        model.cutoff = min(0.5, float(right[int(lost * len(right))]))


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_language: int = 500
) -> LanguageModel | None:
    """Train on about ``per_language`` texts of each language, chosen by a hash of their id.

    Rows without text, letters or label are left out.  None if nothing is left.
    """
    counts = {r[0]: r[1] for r in labelled.where(F.col(text_col).isNotNull()).groupBy(F.col(label_col).cast("string")).count().collect()}
    known = {k: n for k, n in counts.items() if k is not None}
    if not known:
        return None
    share = F.create_map(*[F.lit(v) for k, n in known.items() for v in (k, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(place < F.try_element_at(share, F.col(label_col).cast("string")))
    samples = bucket_counts(chosen, label_col, text_col).toPandas()
    return fit(samples.sort_values("label", kind="stable")) if len(samples) else None


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each whole text.

    Null texts and texts without a letter are undetermined, with score 0, and rejected;
    without a model all texts are.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers, logits = WordNumbers(), None
        for batch in batches:
            found = []
            for texts in slices(batch.fillna("").tolist()):
                if numbers.known > numbers.max_words:
                    numbers.clear()
                    logits = None
                words = [numbers.numbers(words_of(t)) for t in texts]
                if new := numbers.new_words():
                    more = model.word_logits(new)
                    logits = more if logits is None else np.concatenate([logits, more])
                width = len(model.languages) + 1
                found += [logits[w].sum(axis=0) if len(w) else np.zeros(width) for w in words]
            sums = np.stack(found) if found else np.zeros((0, len(model.languages) + 1))
            p = model.probabilities(sums)
            empty, best = sums[:, -1] == 0, p.argmax(axis=1)
            score = np.where(empty, 0.0, p.max(axis=1))
            names = np.where(empty, UNDETERMINED, np.array(model.languages, object)[best])
            yield pd.DataFrame({"lang_pred": names, "score": score, "rejected": empty | (score < model.cutoff)})

    if model is None:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
        )
    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the other three quarters."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    judged = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), model).alias("p"))
    return judged.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected")
