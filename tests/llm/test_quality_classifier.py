"""Tests for the quality classifier and the effect of site-level scores."""

import numpy as np
from pyspark.sql import functions as F

from gridtally.llm.quality_classifier import classify_quality
from gridtally.llm.tables import load
from tests.llm.corpus import documents, generate_text, make_df_from_rows, stored

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_match_labels(spark, corpus_dir):
    docs_df, labels_df = (
        load(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(
        docs_df, labels_df.filter(F.col("doc_id") % 2 == 0), "source", "lang"
    )
    predictions = {row.doc_id: row.kept for row in scored_df.collect()}
    held_out = [row for row in stored(corpus_dir, "labels") if row["doc_id"] % 2]
    assert len(predictions) == docs_df.count()
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if row["quality"]])
        > 0.97
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["quality"]])
        < 0.15
    )


def test_site_score_falls_back_from_path_to_host_to_corpus(spark):
    site_quality = {
        (f"p{path}", f"good{host}"): 1 for host in range(4) for path in range(3)
    }
    site_quality |= {
        (f"p{path}", f"bad{host}"): 0 for host in range(4) for path in range(3)
    }
    site_quality[("forum", "good0")] = 0
    sites = [site for site in site_quality for _ in range(12)]
    rows = [(n, generate_text(n, 40), *site) for n, site in enumerate(sites)]
    labels = [(n, site_quality[site]) for n, site in enumerate(sites)]
    eval_sites = [
        ("p0", "good0"),
        ("p9", "good1"),
        ("p9", "new"),
        ("p9", "bad0"),
        ("forum", "good0"),
    ]
    rows += [
        (-1 - n, generate_text(999, 40), *site)
        for n, site in enumerate([*eval_sites, ("own", "own")])
    ]
    labels = make_df_from_rows(spark, LABELS_SCHEMA, [*labels, (-6, 0)])
    scored_df = classify_quality(documents(spark, rows), labels, "source", "lang")
    known_path, new_path, new_host, bad_host, forum, labelled = (
        scored_df.filter("doc_id < 0").orderBy(F.desc("doc_id")).collect()
    )
    assert known_path.text_score == forum.text_score
    assert known_path.kept and new_path.kept and not bad_host.kept and not forum.kept
    assert (
        0.4 < new_host.site_score < 0.6 and labelled.site_score == new_host.site_score
    )


def test_edge_case_rows_without_valid_labels_get_neutral_score(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(0, 50_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    labels_df = make_df_from_rows(
        spark, LABELS_SCHEMA, [(1, None), (None, 1), (3, 1), (3, 0), (4, 7), (99, 1)]
    )
    scored_df = classify_quality(
        documents(spark, rows), labels_df, "source", "lang"
    ).orderBy("doc_id")
    assert [(row.score, row.kept) for row in scored_df.collect()] == [
        (0.5, is_kept) for is_kept in (True, False, False, True, True, True)
    ]


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    labels_df = make_df_from_rows(spark, LABELS_SCHEMA, [])
    assert classify_quality(docs_df, labels_df, "source", "lang").collect() == []
