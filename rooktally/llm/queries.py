"""Queries that run each operator on a full table of a dataset directory with production settings.

For operators that output text or token ids, the query reports their lengths and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooktally.llm.decontamination import find_contamination
from rooktally.llm.extraction import extract_main_text
from rooktally.llm.neighbors import find_nearest_neighbors
from rooktally.llm.packing import explode_chunks, pack_documents
from rooktally.llm.quality import QualityModel, score_quality, train_quality_model
from rooktally.llm.records import read_records, write_records
from rooktally.llm.repeats import remove_duplicate_spans
from rooktally.llm.sharding import assign_hilbert_shards
from rooktally.llm.simhash import find_near_duplicate_groups
from rooktally.llm.tokens import TokenEncoder
from rooktally.llm.toxicity import score_toxicity, train_toxicity
from rooktally.llm.vector_index import build_index
from rooktally.operators.sizing import spread
from rooktally.sources.dataset import get_table_path
from rooktally.sources.scratch import make_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(text, r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_spans(
        _read_documents(spark, data_dir), min_words=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and the path of its source container."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars", "path")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and length."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.octet_length(text_bytes).cast("long") + 1).alias("size")
    dimensions = ["lang", "source", "n_chars"]
    documents = read_corpus_table(spark, data_dir, "documents")
    metadata = documents.select(
        "doc_id", size, F.crc32(text_bytes).alias("text_crc32"), *dimensions
    )
    return assign_hilbert_shards(metadata, dimensions, shards=8).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "curve_index"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in sequences of 512, 1024 and 2048 tokens."""
    return pack_and_explode_chunks(_read_documents(spark, data_dir)).drop("ids")


def pack_and_explode_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return one row per chunk, with its token ``ids`` and their checksum."""
    encoder = _load_encoder(tokenizer_dir, end_id=1)
    return explode_chunks(pack_documents(documents, encoder)).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "step_id", "device", "window", "ids"),
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's offset and checksum after a round trip through binary record files."""
    encoder = _load_encoder(tokenizer_dir, end_id=0)
    output_dir = make_scratch_path(spark, "token_records")
    write_records(read_corpus_table(spark, data_dir, "documents"), encoder, output_dir)
    records = read_records(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and whether it is contaminated."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT *, row_number() OVER () AS text_no, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
places AS MATERIALIZED (
    SELECT doc_id, item_id, place, least(size, 13) AS length, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (
        SELECT *, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split)),
windows AS (SELECT item_id, length, ahead FROM places WHERE doc_id IS NULL AND len(ahead) = length),
hits AS (
    SELECT doc_id, w.item_id::VARCHAR AS item, unnest(range(place, place + w.length)) AS hit
    FROM (
        SELECT doc_id, place, ahead[:wanted] AS seen
        FROM places, (SELECT DISTINCT length AS wanted FROM windows)) p
    JOIN windows w ON p.seen = w.ahead)
SELECT doc_id, coalesce(any_value(size), 0) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS size FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic sentences."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity(documents, _read_training_labels(spark, data_dir))
    scored = score_toxicity(_read_documents(spark, data_dir), model, TOXICITY_THRESHOLD)
    toxic_sentence_count = F.size("toxic_sentences").alias("n_toxic_sentences")
    return scored.select(
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD), toxic_sentence_count
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    model = build_quality_model(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = score_quality(_read_documents(spark, data_dir), model)
    return scored.select(*_prediction_columns("quality", QUALITY_THRESHOLD))


def build_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier using only the positive training labels as the trusted set."""
    trusted_ids = _read_training_labels(documents.sparkSession, data_dir).where(
        F.col("quality") == 1
    )
    return train_quality_model(documents, trusted_ids)


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 20 == 0)
    return find_nearest_neighbors(build_index(embeddings), queries, k=20)


def _is_held_out() -> Column:
    """Return a predicate for the quarter of documents held out to evaluate the classifiers."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return [F.col("doc_id"), held_out, F.col(score_col).alias("score"), predicted]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _load_encoder(tokenizer_dir: str | None, end_id: int) -> TokenEncoder:
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenEncoder(os.path.join(resolved_dir, TOKENIZER_FILE), end_id)
