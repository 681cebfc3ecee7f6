"""Tests for per-source mixing targets and Pareto sampling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from gridtally.llm import jobs
from gridtally.llm.mixing import apply_mix, plan_mix
from gridtally.session import setting
from tests.llm.corpus import documents, stored


def compute_expected_targets(sizes: dict, share: Fraction = Fraction(3, 2)) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, budget, targets = (
        dict(zip(names, cycle([5, 2, 1]))),
        share * sum(sizes.values()),
        {},
    )
    while True:
        quotas = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in quotas if quotas[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | quotas
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_meets_targets(plan: list, source_by_doc_id: dict) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[source_by_doc_id[row.doc_id]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, full_epochs = by_source[source], target // max(sizes[source], 1)
        abs_error = abs(sum(row.taken for row in rows) - target)
        assert abs_error <= max(row.size for row in rows) / 2 + 0.01
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row.taken in (
                full_epochs * row.size,
                min(full_epochs + 1, 2) * row.size,
            )


def test_job_meets_every_target(spark, corpus_dir):
    sources = {doc["doc_id"]: doc["source"] for doc in stored(corpus_dir, "documents")}
    plan = jobs.pareto_source_mix(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in plan) == sorted(sources)
    assert_meets_targets(plan, sources)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    names = ["hot"] * 6 + ["Z", "a", "é", "", "😀", "\uffff", None]
    rows = [(n, "w " * (1 + n % 17), None, names[n % len(names)]) for n in range(700)]
    rows += [
        (-1, None, None, "blank"),
        (-2, " \n", None, "blank"),
        (-3, "w " * 90_000, None, "a"),
    ]
    rows += [(-4, "said twice", None, "hot")] * 2 + [(None, "no id", None, "hot")]
    docs = documents(spark, rows)
    plan = plan_mix(docs, **jobs.MIX).collect()
    assert len(plan) == len(rows)
    assert_meets_targets(plan, {row[0]: row[3] for row in rows})
    repartitioned = plan_mix(docs.repartition(3), **jobs.MIX).collect()
    assert Counter((r.doc_id, r.taken) for r in repartitioned) == Counter(
        (r.doc_id, r.taken) for r in plan
    )


def test_samples_have_fixed_size_and_match_inclusion_probabilities(spark):
    weights = [1, 1, 1, 1, 3, 3, 5, 5, 100, 0]
    rows = [(n, "w", None, str(n // 10)) for n in range(10_000)] + [
        (-1, "", None, "unlisted")
    ]
    plan = plan_mix(
        documents(spark, rows),
        {str(source): 1.0 for source in range(1000)},
        share=0.3,
        preference=F.get(F.lit(weights), (F.col("doc_id") % 10).cast("int")),
        fixed="documents",
    ).toPandas()
    assert plan.target[plan.doc_id == -1].tolist() == [0]
    plan = plan[plan.doc_id >= 0]
    assert set(plan.copies.groupby(plan.doc_id // 10).sum()) == {3}
    expected = [0.1, 0.1, 0.1, 0.1, 0.3, 0.3, 0.5, 0.5, 1, 0]
    group_means = plan[["inclusion", "copies"]].groupby(plan.doc_id % 10).mean()
    assert group_means.inclusion.tolist() == pytest.approx(expected)
    assert group_means.copies.tolist() == pytest.approx(expected, abs=0.05)
    assert group_means.copies.tolist()[-2:] == [1, 0]


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_skewed_duplicates_match_planned_counts_and_spread_across_partitions(
    spark, share
):
    rows = [(n, f"text {n}", None, "calm") for n in range(600)]
    docs = documents(
        spark, rows + [(None, "said often", None, "flood")] * 1200
    ).repartition(16)
    plan = plan_mix(docs, {"calm": 1, "flood": 2}, share)
    planned = Counter(row.doc_id for row in plan.collect() for _ in range(row.copies))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        mixed = apply_mix(docs, plan)
        actual = mixed.select("doc_id", F.spark_partition_id().alias("task")).collect()
    assert mixed.columns == docs.columns
    assert (
        Counter(row.doc_id for row in actual) == planned
        and planned[None] == 1200 * share
    )
    assert (
        max(Counter(r.task for r in actual if r.doc_id is None).values())
        < 0.6 * planned[None]
    )
