"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory containing the ``labels`` and ``benchmark`` tables. All stages
except the last return documents.

Stages drop extra columns and return an empty result for empty input. Null, empty, very long and
duplicate texts are handled by each stage's underlying operator. Rows with a null id and duplicate
rows are removed during near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.llm.decontamination import drop_contaminated
from rooktally.llm.quality import filter_by_quality
from rooktally.llm.queries import (
    QUALITY_THRESHOLD,
    pack_and_explode_chunks,
    build_quality_model,
    read_corpus_table,
)
from rooktally.llm.repeats import remove_duplicate_spans
from rooktally.llm.simhash import drop_near_duplicates
from rooktally.operators.sizing import spread
from rooktally.sources.scratch import materialize, releasing_shuffles

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty ones."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_quality(
        spread(docs), build_quality_model(docs, sf_dir), QUALITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near-duplicate texts, keeping the lowest id in each group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents this leaves empty."""
    deduped_df = remove_duplicate_spans(docs.select(*DOCUMENT_COLUMNS), min_words=13)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's token ids and position."""
    return pack_and_explode_chunks(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared scratch space as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(result)
    return docs
