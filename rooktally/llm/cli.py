"""Prepare training data. Inputs are Parquet tables, and a run replaces its earlier output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooktally.commands import run_command
from rooktally.llm import decontamination, quality, sharding, toxicity
from rooktally.llm.extraction import extract_main_text
from rooktally.llm.neighbors import find_nearest_neighbors
from rooktally.llm.packing import pack_documents
from rooktally.llm.records import write_records
from rooktally.llm.repeats import remove_duplicate_spans
from rooktally.llm.simhash import drop_near_duplicates
from rooktally.llm.tokens import TokenEncoder
from rooktally.llm.vector_index import build_index
from rooktally.sources.folders import replacing, require_disjoint_folders


def extract(spark: SparkSession, pages: str, output: str) -> None:
    """Extract the main text of web pages and drop their HTML."""
    _write(extract_main_text(*_read_tables(spark, output, pages)).drop("html"), output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    trusted: str,
    output: str,
    threshold: float = 0.7,
) -> None:
    """Filter documents with a quality classifier trained on the ids in the trusted table."""
    documents_df, trusted_df = _read_tables(spark, output, documents, trusted)
    _write(
        quality.filter_by_quality(
            documents_df,
            quality.train_quality_model(documents_df, trusted_df),
            threshold,
        ),
        output,
    )


def score_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = 0.3,
) -> None:
    """Train on document labels, then add each document's toxicity score and flagged sentences."""
    documents_df, labels_df = _read_tables(spark, output, documents, labels)
    _write(
        toxicity.score_toxicity(
            documents_df, toxicity.train_toxicity(documents_df, labels_df), threshold
        ),
        output,
    )


def drop_copies(
    spark: SparkSession, documents: str, output: str, max_distance: int = 4
) -> None:
    """Deduplicate documents, keeping one per cluster of near duplicates."""
    (documents_df,) = _read_tables(spark, output, documents)
    _write(drop_near_duplicates(documents_df, max_distance=max_distance), output)


def cut_repeats(
    spark: SparkSession, documents: str, output: str, min_words: int = 13
) -> None:
    """Remove spans that also occur in a document with a smaller id."""
    _write(
        remove_duplicate_spans(*_read_tables(spark, output, documents), min_words),
        output,
    )


def drop_contaminated(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents whose overlap with a benchmark reaches the contamination threshold."""
    _write(
        decontamination.drop_contaminated(
            *_read_tables(spark, output, documents, benchmark)
        ),
        output,
    )


def cut_contamination(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Remove spans that match a benchmark from the documents."""
    _write(
        decontamination.remove_contaminated_spans(
            *_read_tables(spark, output, documents, benchmark)
        ),
        output,
    )


def shard(
    spark: SparkSession, documents: str, columns: str, shards: int, output: str
) -> None:
    """Write shards clustered by the comma-separated columns along a Hilbert curve."""
    (documents_df,) = _read_tables(spark, output, documents)
    sharding.write_shards(
        sharding.assign_hilbert_shards(documents_df, columns.split(","), shards), output
    )


def pack(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Pack the documents' token ids into training sequences."""
    _write(
        pack_documents(
            *_read_tables(spark, output, documents), TokenEncoder(tokenizer, end_id)
        ),
        output,
    )


def encode(
    spark: SparkSession, documents: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write the documents' token ids as binary records with an index."""
    write_records(
        *_read_tables(spark, output, documents), TokenEncoder(tokenizer, end_id), output
    )


def neighbors(
    spark: SparkSession, embeddings: str, queries: str, output: str, k: int = 20
) -> None:
    """Find the top-k embeddings by inner product for each query."""
    embeddings_df, queries_df = _read_tables(spark, output, embeddings, queries)
    _write(find_nearest_neighbors(build_index(embeddings_df), queries_df, k), output)


_COMMANDS = (
    *(
        extract,
        filter_quality,
        score_toxicity,
        drop_copies,
        cut_repeats,
        drop_contaminated,
    ),
    *(cut_contamination, shard, pack, encode, neighbors),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    return run_command("rooktally.llm", __doc__, _COMMANDS, argv)


def _read_tables(
    spark: SparkSession, output: str, *input_paths: str
) -> list[DataFrame]:
    for path in input_paths:
        require_disjoint_folders(spark, path, output)
    return [spark.read.parquet(path) for path in input_paths]


def _write(df: DataFrame, output: str) -> None:
    with replacing(df.sparkSession, output) as path:
        df.write.parquet(path)
