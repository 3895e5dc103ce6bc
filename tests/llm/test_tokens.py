"""Test token encoding, sequence packing and record files against full-text tokenization."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rooktally.llm import queries, records, tokens
from rooktally.llm.packing import (
    DocumentChunk,
    attention_cost,
    pack_documents,
    plan_steps,
)
from rooktally.llm.tokens import TokenEncoder
from tests.helpers import to_multiset, values
from tests.llm.awkward_corpus import EDGE_CASE_TEXTS, read_texts


def reference_token_ids(tokenizer_file: str, texts, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def reference_token_ids_by_document(
    tokenizer_file: str, corpus_dir: str, end_id: int
) -> dict[int, list[int]]:
    texts = read_texts(corpus_dir)
    return dict(zip(texts, reference_token_ids(tokenizer_file, texts.values(), end_id)))


def checksum(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize(
    ("file_name", "end_id"), [("byte_bpe_50k.json", 1), ("word_bpe_49k.json", 70_000)]
)
def test_token_ids_match_full_text_tokenization(
    tokenizer_file, monkeypatch, file_name, end_id
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 50_000)
    path = str(Path(tokenizer_file).with_name(file_name))
    rng = random.Random(0)
    fragments = [
        *"aasZ19'.,!   \n\t\r\x00\x1c\x85\xa0\u2003\u1680\u3000éß中😀",
        "'ll",
        "the",
        "\u0301",
    ]
    encoder = TokenEncoder(path, end_id)
    for _ in range(4):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
        ]
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        ids = [np.frombuffer(buffer, encoder.id_type).tolist() for buffer in encoded]
        assert ids == reference_token_ids(path, texts, end_id)


def test_packs_each_token_once_with_minimal_padding(spark, any_corpus, tokenizer_file):
    ids = reference_token_ids_by_document(tokenizer_file, any_corpus, end_id=1)
    chunks = queries.packed_pieces(spark, any_corpus).collect()
    packed_counts = defaultdict(int)
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(ids[chunk.doc_id]),
        )
        packed_counts[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == checksum(
            ids[chunk.doc_id][chunk.start : packed_counts[chunk.doc_id]]
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id] and chunk.length > 0
        seq_lengths[chunk.sequence_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    padded_seq_ids = {
        chunk.sequence_id
        for chunk in chunks
        if seq_lengths[chunk.sequence_id] != chunk.window
    }
    assert len(padded_seq_ids) <= 1 and max(seq_lengths.values(), default=0) <= 2048


@hypothesis_settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    lengths=st.lists(st.integers(1, 150), max_size=60),
    windows=st.sampled_from([(64,), (16, 32, 64), (4, 64)]),
    devices=st.integers(1, 3),
)
def test_all_steps_and_sequences_but_the_last_are_full(lengths, windows, devices):
    steps = list(
        plan_steps(
            [DocumentChunk(n, i, 0) for i, n in enumerate(lengths)], windows, devices
        )
    )
    sequences = [(step.window, seq) for step in steps for seq in step.sequences]
    packed = [
        (doc, start + i)
        for _, seq in sequences
        for n, doc, start in seq
        for i in range(n)
    ]
    assert sorted(packed) == [
        (doc, i) for doc, n in enumerate(lengths) for i in range(n)
    ]
    padding = [window - sum(chunk.length for chunk in seq) for window, seq in sequences]
    assert not any(padding[:-1]) and all(0 <= size < min(windows) for size in padding)
    assert all(step.window * len(step.sequences) == devices * 64 for step in steps[:-1])


def test_window_tiers_limit_document_splits_and_balance_attention_cost():
    rng = random.Random(0)
    documents = [
        DocumentChunk(min(int(rng.lognormvariate(6, 0.9)) + 1, 2048), i, 0)
        for i in range(3000)
    ]
    steps = list(plan_steps(documents, (512, 1024, 2048), devices=8))
    assert {step.window for step in steps} == {512, 1024, 2048}
    assert sum(len(seq) for step in steps for seq in step.sequences) < 1.3 * len(
        documents
    )
    costs = [list(map(attention_cost, step.sequences)) for step in steps]
    assert sum(map(max, costs)) < 1.05 * sum(map(np.mean, costs))


def test_packing_is_independent_of_partitioning(spark, awkward_corpus, tokenizer_file):
    documents_df = queries.read_corpus_table(spark, awkward_corpus, "documents")
    baseline, repartitioned = (
        sorted(
            pack_documents(
                df, TokenEncoder(tokenizer_file, 1), pool_bytes=200_000
            ).collect()
        )
        for df in (documents_df, documents_df.repartition(5))
    )
    assert baseline == repartitioned
    assert len({row.sequence_id >> 32 for row in baseline}) > 2


def test_records_round_trip_token_ids_in_document_order(
    spark, any_corpus, tokenizer_file
):
    ids = reference_token_ids_by_document(tokenizer_file, any_corpus, end_id=0)
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (i, start, len(ids[i]), checksum(ids[i])) for i, start in zip(ids, starts)
    ]
    assert to_multiset(queries.token_records(spark, any_corpus)) == to_multiset(
        expected
    )


def test_files_from_retried_tasks_can_be_scanned_shuffled_and_verified(
    spark, awkward_corpus, tokenizer_file, tmp_path
):
    class FailOnceEncoder(TokenEncoder):
        def encode_batch(self, documents):
            yield from super().encode_batch(documents)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    ids = reference_token_ids_by_document(tokenizer_file, awkward_corpus, end_id=0)
    output_dir = tmp_path / "the ids"
    documents_df = queries.read_corpus_table(spark, awkward_corpus, "documents")
    records.write_records(
        documents_df,
        FailOnceEncoder(tokenizer_file, 0),
        str(output_dir),
        file_bytes=20_000,
    )
    files = sorted(output_dir.glob("*.records"))
    scanned_records = []
    for content in map(Path.read_bytes, files):
        while content:
            length, _, doc_id = struct.unpack_from("<QIq", content)
            scanned_records.append(
                (doc_id, np.frombuffer(content[20 : 12 + length], "<u2").tolist())
            )
            content = content[length + 16 :]
    assert len(files) > 5 and scanned_records == list(ids.items())

    shuffled_df = records.read_records(spark, str(output_dir), shuffle_seed=1)
    actual = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in shuffled_df.collect()
    }
    assert actual == ids and list(ids) != list(actual) == values(shuffled_df)

    # Flip one bit to trigger a checksum failure.
    corrupted = bytearray(files[0].read_bytes())
    corrupted[21] ^= 1
    files[0].write_bytes(corrupted)
    with pytest.raises(PythonException, match="checksums"):
        records.read_records(spark, str(output_dir)).collect()


def test_decode_rejects_truncated_or_corrupted_records():
    record = records.encode_record(b"123456789")
    assert record[-4:] == struct.pack("<I", (0x724D97E8 + 0xA282EAD8) % 2**32)
    assert records.decode_record(record) == b"123456789"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + b"\xff" + record[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                records.decode_record(corrupted)
