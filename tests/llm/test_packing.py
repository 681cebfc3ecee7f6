"""Tests for token chunking and sequence packing under token, document and attention limits."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import jobs
from gridtally.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_chunks,
)
from gridtally.llm.tokens import (
    BatchEncoder,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from tests.llm.corpus import documents, generate_text, stored, with_conflicting_columns

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u3000",
    " ",
    "  ",
    "a",
    " the",
    *"é😀語'",
    "'s",
    "12",
    ".",
    "<|endoftext|>",
    "«",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE))


def encode_text(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(packed_rows, max_tokens: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = BatchEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=600, deadline=None)
    @given(edge_case_texts)
    def assert_encodings_match(texts):
        column = pa.array(["cut off", *texts], pa.string()).slice(1)
        assert [ids.tolist() for ids in encoder.encode(column)] == [
            encode_text(reference, t) for t in texts
        ]

    assert_encodings_match()


@given(
    st.lists(st.integers(1, 12), max_size=60),
    st.integers(1, 6),
    st.integers(20, 144),
    st.sampled_from(["residual_norm", "dot_product"]),
)
def test_packing_respects_limits_and_leaves_no_mergeable_sequences(
    lengths, max_docs, max_attention, choice
):
    capacity, lengths = SequenceCapacity(
        12, max_docs, max_attention, choice=choice
    ), np.array(lengths, np.int64)
    sequence_ids, _ = pack_best_fit(lengths, capacity)
    sequences = [
        lengths[sequence_ids == sequence_id] for sequence_id in set(sequence_ids)
    ]
    loads = [
        np.array([sequence.sum(), len(sequence), (sequence**2).sum()])
        for sequence in sequences
    ]
    for i, load in enumerate(loads):
        assert (load <= capacity.limits).all() or load[1] == 1
        assert not any(
            (load + other_load <= capacity.limits).all() for other_load in loads[:i]
        )


@pytest.mark.parametrize("choice", ["residual_norm", "dot_product"])
def test_weights_determine_best_fit_among_feasible_sequences(choice):
    lengths = np.array([7, 4, 4, 2])
    by_tokens, _ = pack_best_fit(
        lengths, SequenceCapacity(10, weights=(1, 0, 0), choice=choice)
    )
    by_attention, _ = pack_best_fit(
        lengths, SequenceCapacity(10, weights=(0, 0, 1), choice=choice)
    )
    assert by_tokens.tolist() == [0, 1, 1, 1] and by_attention.tolist() == [0, 1, 1, 0]


def test_sequences_preserve_all_tokens_of_edge_case_and_long_texts(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(0, 30_000)),
        (4, " a" * 63),
        (5, " a" * 64),
        (None, "x"),
    ]
    rows += [(6, "twice")] * 2 + [
        (10 + n, generate_text(n, n % 20)) for n in range(200)
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), 64, 2
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df),
        SequenceCapacity(64, documents=4),
        shard_size=50,
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_contiguous(packed_rows, 64)
    assert max(len(sequence.doc_ids) for sequence in sequences.values()) == 4
    expected = {doc_id: [*encode_text(tokenizer, text), 2] for doc_id, text in rows}
    token_counts = Counter()
    for row in packed_rows:
        actual = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        assert (
            actual.tolist() == expected[row.doc_id][row.start : row.start + row.length]
        )
        assert row.length == 64 or row.piece == 0
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        doc_id: len(ids) * (1 + (doc_id == 6)) for doc_id, ids in expected.items()
    }
    assert sorted(row.length for row in packed_rows if row.doc_id in (4, 5)) == [
        1,
        64,
        64,
    ]


def test_job_sequence_count_is_within_one_percent_of_lower_bound(
    spark, corpus_dir, tokenizer
):
    token_ids = {
        d["doc_id"]: [*encode_text(tokenizer, d["text"]), 2]
        for d in stored(corpus_dir, "documents")
    }
    packed_rows = jobs.vector_best_fit_packing(spark, corpus_dir).collect()
    for row in packed_rows:
        chunk = np.array(
            token_ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(chunk)
    total_tokens = sum(row.length for row in packed_rows)
    assert total_tokens == sum(map(len, token_ids.values()))
    lower_bound = max(
        math.ceil(total_tokens / 1024), sum(row.length > 512 for row in packed_rows)
    )
    assert assert_contiguous(packed_rows, 1024) <= 1.01 * lower_bound
