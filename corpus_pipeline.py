"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cardwarden.llm.jobs import (
    LANGUAGE_WEIGHTS,
    train_language_classifier,
    train_quality_model,
    read_table,
)
from cardwarden.llm.mixing import Mixture, resample_corpus
from cardwarden.llm.packing import assign_sequences, tokenize_and_split
from cardwarden.llm.personal_data import redact_personal_data
from cardwarden.llm.quality import keep_good_documents
from cardwarden.llm.simhash import SimHashSettings, drop_near_duplicates
from cardwarden.llm.tokens import Vocabulary
from cardwarden.scratch import spill_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `sf_dir`."""
    return keep_good_documents(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=2))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No documents are dropped."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages. Upsampling is disabled because it would reintroduce duplicates."""
    return resample_corpus(
        docs,
        train_language_classifier(docs),
        Vocabulary().count("text"),
        Mixture(LANGUAGE_WEIGHTS, max_rate=1),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, their checksum and its position in a sequence."""
    return assign_sequences(
        tokenize_and_split(docs, Vocabulary()).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = spill_result(spark, lambda: stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return spill_result(spark, run_stages)
