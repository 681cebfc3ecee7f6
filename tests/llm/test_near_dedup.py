"""Tests for min-max hash signatures and near-duplicate detection against an all-pairs reference."""

import re
import string
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from gridtally.llm import jobs, near_dedup
from gridtally.llm.minmax import MinMaxHasher
from gridtally.llm.near_dedup import find_near_duplicates
from tests.builders import values
from tests.llm.corpus import documents, replace_random_words, generate_text, stored
from tests.llm.test_tables import reference_connected_components

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, shingle_size: int) -> set:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def brute_force_groups(
    texts: dict, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        intersection_size = len(a & b)
        return 100 * intersection_size >= threshold_pct * (
            len(a) + len(b) - intersection_size
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = reference_connected_components(edges)
    return sorted(
        (n, len(shingle_sets[n]), component_ids.get(n, n), n not in component_ids)
        for n in shingle_sets
    )


def test_minmax_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    minmax_estimates = []
    minhash_estimates = []
    hasher_32 = MinMaxHasher(permutations=32)
    hasher_64 = MinMaxHasher(permutations=64)
    for _ in range(4000):
        elements = rng.integers(2**62, size=4)
        a, b = elements[:3], elements[1:]
        minmax_estimates.append(
            np.mean(hasher_32.signature(a) == hasher_32.signature(b))
        )
        minhash_estimates.append(
            np.mean(hasher_64.signature(a)[:64] == hasher_64.signature(b)[:64])
        )
    assert np.mean(minmax_estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(minmax_estimates) < 0.8 * np.var(minhash_estimates)


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_the_threshold_share_a_bucket(percent):
    hasher = MinMaxHasher(percent=percent)
    rng = np.random.default_rng(1)
    shingle_sets = [rng.integers(2**62, size=100) for _ in range(1000)]
    collisions = np.array(
        [
            hasher.buckets(hashes) == hasher.buckets(hashes[:percent])
            for hashes in shingle_sets
        ]
    )
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(
        (percent / 100) ** hasher.band_width, abs=0.01
    )


def test_groups_match_brute_force_on_large_clusters_chains_and_edge_cases(spark):
    base_text = generate_text(1, 100)
    long_text = generate_text(2, 60_000)
    words = generate_text(3, 102).split()
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo ",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 50),
        f"{long_text[:200_000]} {generate_text(4, 30_000)}",
    ]
    texts += [" ".join(words), " ".join(words[:87]), " ".join(words[16:])]
    texts += [
        replace_random_words(base_text, seed, 2 + seed % 4) for seed in range(150)
    ] + [generate_text(5, 50)] * 150
    chain_words = generate_text(6, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    hasher = MinMaxHasher(shingle_words=3, percent=85)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), hasher, block_size=20_000
    )
    expected = brute_force_groups(dict(enumerate(texts)), 3, 85)
    assert sorted(map(tuple, result_df.drop("row_key").collect())) == expected
    assert [row[2] for row in expected[14:17]] == [14, 14, 16]


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark):
    texts = [
        f"{generate_text(0, 75)} {generate_text(seed, 25)}" for seed in range(1, 300)
    ]
    with mock.patch.object(
        near_dedup._CandidateVerifier, "_neighbourhoods", side_effect=AssertionError
    ):
        assert (
            find_near_duplicates(documents(spark, enumerate(texts)))
            .filter("kept")
            .count()
            == 299
        )


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (5, replace_random_words(text, 0, 1)),
        (5, replace_random_words(text, 0, 1)),
        (9, text),
        (9, other_text),
    ]
    rows += [(None, "on its own"), (None, None)]
    result_df = find_near_duplicates(documents(spark, rows))
    assert values(result_df, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        (None, 5, False),
        *[(5, 5, True)] * 2,
        (9, 5, False),
        (9, 9, True),
    ]


def test_job_matches_brute_force(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(corpus_dir, "documents")}
    actual = jobs.minmax_near_dedup(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_groups(texts, 3, 85)
