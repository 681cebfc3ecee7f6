"""Tests for text counts, quantile sketches and the quality thresholds derived from them."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtally.llm import jobs
from gridtally.llm import quality_rules as rules
from gridtally.llm.signals import compute_text_counts
from gridtally.llm.tables import load
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, stored, uses_python

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_counts(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", " \r\n", *"\n\t#\u00a0😀\u2028\x1c\v"]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        generate_text(1, 60_000) + " x y z v w" * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    counts_df = compute_text_counts(
        documents(spark, enumerate(texts)), "doc_id"
    ).orderBy("doc_id")
    assert list(map(tuple, counts_df.select(*COUNT_COLUMNS).collect())) == list(
        map(brute_counts, texts)
    )
    assert not uses_python(counts_df)


def test_sketches_merge_exactly_and_estimate_quartiles_within_error_bound(
    spark, corpus_dir
):
    docs_df = load(spark, corpus_dir, "documents")
    counts_df = spark.createDataFrame(
        compute_text_counts(docs_df, "doc_id", *rules.GROUP_KEYS).toArrow()
    )
    in_left = F.col("doc_id") < 300
    left_df, right_df = (
        rules.sketch_signals(counts_df.where(predicate))
        for predicate in (in_left, ~in_left)
    )
    sketches_df = left_df.union(right_df)
    assert_same_rows(rules.merge_sketches(sketches_df), rules.sketch_signals(counts_df))
    exact_pdf = counts_df.toPandas().assign(
        value=lambda pdf: pdf.word_chars / pdf.n_words
    )
    for row in (
        rules.estimate_quartiles(sketches_df, ["lang"])
        .where("signal = 'word_length'")
        .collect()
    ):
        expected = np.quantile(
            exact_pdf.value[exact_pdf.lang == row.lang],
            [0.25, 0.75],
            method="inverted_cdf",
        )
        assert [row.lower, row.upper] == pytest.approx(
            expected, rel=rules.RELATIVE_ERROR * 1.001
        )


def test_thresholds_adapt_to_language_and_source_and_ignore_mass_duplicates(spark):
    def generate_table_text(seed):
        return generate_text(seed, 40).replace(" ", "| ")

    rows = [(n, generate_text(n, 40), "en", "news") for n in range(60)]
    rows += [
        (100 + n, generate_text(n, 40, syllables=8), "fi", "news") for n in range(60)
    ]
    rows += [(200 + n, generate_table_text(n), "en", "tables") for n in range(60)]
    rows += [(300 + n, generate_table_text(0), "en", "news") for n in range(300)]
    rows += [
        (-1, generate_text(99, 40, syllables=8), "en", "news"),
        (-2, generate_text(99, 40, syllables=8), "fi", "new source"),
        (-3, generate_text(99, 40, syllables=1), "fi", "new source"),
        (-4, generate_text(98, 40), None, None),
        (-5, generate_text(98, 40).upper(), None, None),
        (-6, generate_text(97, 9), "en", "news"),
        (-7, generate_text(97, 10), "en", "news"),
        (
            -8,
            f"{generate_text(96, 5)} {generate_text(95, 40)} {generate_text(96, 5)}",
            "en",
            "news",
        ),
        (
            -9,
            f"{generate_text(96, 5)} {generate_text(95, 39)} {generate_text(96, 5)}",
            "en",
            "news",
        ),
        (None, None, "xx", "only junk"),
        (None, None, "xx", "only junk"),
    ]
    results = rules.evaluate_quality_rules(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    kept_ids = {row.doc_id for row in results if row.kept}
    assert kept_ids == {*range(60), *range(100, 160), *range(200, 260), -2, -4, -7, -8}
    failed_rules = {row.doc_id: row.failed_rules for row in results}
    assert [failed_rules[n] for n in (-1, -3, -5, 300)] == ["word_length"] * 2 + [
        "capitals",
        "symbols",
    ]


def test_job_matches_brute_force_counts_and_quality_labels(spark, corpus_dir):
    results_by_id = {
        row.doc_id: row
        for row in jobs.adaptive_quality_rules(spark, corpus_dir).collect()
    }
    for doc in stored(corpus_dir, "documents"):
        assert tuple(
            results_by_id[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ) == brute_counts(doc["text"])
    labelled = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in stored(corpus_dir, "labels")
    ]
    assert (
        np.mean([row.kept for row, label in labelled if label and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row, label in labelled if not label]) < 0.05
