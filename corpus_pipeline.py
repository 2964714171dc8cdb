"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns a DataFrame, which is
written and read again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlens.llm import decontamination, packing, personal_data, quality, simhash
from landlens.llm.texts import read_table
from landlens.session import fresh_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose length, repetition and histograms are those of ordinary text."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return simhash.keep_first_copies(spark, docs, shingle_words=3, distance=3)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(spark, docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, packed into sequences of 2,048 ids."""
    return packing.pack_documents(spark, docs, packing.word_tokenizer())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
