"""Tests for trie-based unigram token counts against brute-force segmentation."""

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import models

from gridtally.llm import jobs
from gridtally.llm.token_counts import (
    UNKNOWN_PENALTY,
    PrefixTrie,
    count_tokens,
    read_vocabulary,
)
from gridtally.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, stored

VOCABULARY = {"▁": -2.0, "▁a": -3.0, "a": -2.0, "b": -2.0, "ab": -1.0, "aa": -4.0}


def enumerate_segmentations(text: str, vocabulary: dict):
    """Yield the cost and token count of every possible segmentation of the text."""
    if not text:
        yield 0, 0
        return
    n_bytes = len(text[0].encode())
    prefixes = [(1, n_bytes * (UNKNOWN_PENALTY - min(vocabulary.values())), n_bytes)]
    prefixes += [
        (len(token), -score, 1)
        for token, score in vocabulary.items()
        if text.startswith(token)
    ]
    for length, cost, count in prefixes:
        for suffix_cost, suffix_count in enumerate_segmentations(
            text[length:], vocabulary
        ):
            yield cost + suffix_cost, count + suffix_count


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-4, 0), min_size=1
    ),
    st.lists(st.text("abé😀", max_size=6), max_size=10),
    st.sampled_from([3, 1000]),
)
def test_count_matches_optimal_segmentation_regardless_of_trie_state(
    vocabulary, words, max_nodes
):
    trie = PrefixTrie(vocabulary, max_nodes)
    for word in words:
        assert trie.insert(word)[0] == min(enumerate_segmentations(word, vocabulary))[1]


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(VOCABULARY)
    for word in ("▁abab", "▁abaa", "▁ab", "▁abab"):
        trie.insert(word)
    assert len(trie) == 6


def test_counts_tokens_in_edge_case_rows_and_long_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " ab\ta\n"),
        (4, " ab\ta\n"),
        (None, "a\u00a0b"),
    ]
    rows += [(5, "ab" * 200_000), (6, "ab " * 200_000)]
    counts = (
        count_tokens(documents(spark, rows), VOCABULARY).orderBy("doc_id").collect()
    )
    assert list(map(tuple, counts)) == [
        (None, 1, 4, -33.0),
        (1, 0, 0, 0.0),
        (2, 0, 0, 0.0),
        (3, 0, 0, 0.0),
        (4, 2, 3, -6.0),
        (4, 2, 3, -6.0),
        (5, 1, 200_001, -200_002.0),
        (6, 200_000, 400_000, -600_000.0),
    ]
    assert count_tokens(documents(spark, []), VOCABULARY).collect() == []


def test_job_matches_reference_unigram_tokenizer(spark, corpus_dir):
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model"), by_rank=True
    )
    fallback_tokens = [
        ("<unk>", -20.0),
        *((f"<0x{byte:02X}>", -20.0) for byte in range(256)),
    ]
    model = models.Unigram([*fallback_tokens, *vocabulary.items()], 0, True)
    counts = dict(
        jobs.trie_token_counts(spark, corpus_dir).select("doc_id", "n_tokens").collect()
    )
    for doc in stored(corpus_dir, "documents"):
        word_tokens = (
            model.tokenize("▁" + word.decode()) for word in doc["text"].encode().split()
        )
        assert counts.pop(doc["doc_id"]) == sum(map(len, word_tokens))
    assert not counts
