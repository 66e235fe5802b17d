"""Turn raw documents into training data.

Each stage works on what the one before has kept:

1. documents whose language cannot be told are dropped;
2. of each group of near copies, one document stays;
3. documents that hold passages of benchmark items are dropped;
4. personal data is replaced by pseudonyms;
5. texts are encoded as token ids, with the text that the ids stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charweave.llm import decontamination, language_id, pieces, pseudonyms, simhash
from charweave.operators.repeats import without_repeats
from charweave.session import broadcast_if_small, cut_lineage
from charweave.sources.tables import read_table

# Lists of dropped documents up to this size are broadcast.
BROADCAST_BYTES = 32 * 1024 * 1024


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(cut_lineage(dropped), BROADCAST_BYTES), "doc_id", "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language.  Null texts and texts without a letter have none."""
    model = language_id.train_language_model(docs)
    judged = docs.withColumn("_language", language_id.predict_language(F.col("text"), model))
    return judged.where(~F.col("_language.rejected")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.  Rows without an id stay."""
    groups = simhash.near_duplicates(docs)
    return without_repeats(_without(docs, groups.where("doc_id <> component_id").select("doc_id")), "doc_id")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in their texts."""
    return docs.withColumn("text", pseudonyms.pseudonymised(F.col("text"), pseudonyms.EXAMPLE_KEY)["text"])


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``piece_ids`` and ``decoded``."""
    return pieces.encode_texts(docs, pieces.PieceModel.load(pieces.model_path()))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each from the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
