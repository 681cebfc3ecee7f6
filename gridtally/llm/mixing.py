"""Mix sources to target weights using Pareto order sampling (Rosen, 1997).

Each document is first repeated once for every full copy of its source that fits in the source's
target. The remainder is sampled without replacement with unequal inclusion probabilities: documents
are ranked by the odds of a uniform draw divided by their inclusion odds, then selected in rank
order up to a fixed quota. Independent draws would meet the target only in expectation.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.draws import DEFAULT_SEED, uniform
from gridtally.llm.tables import (
    Materializer,
    repeat_rows,
    row_key,
    steps,
    with_preceding_aggregates,
)
from gridtally.llm.text import words
from gridtally.operators.joins import null_safe_join, salted_join
from gridtally.sources.tables import create_literal_df
from gridtally.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def _compute_water_fill_level(
    items: DataFrame, keys: Sequence[str], store: Materializer
) -> DataFrame:
    """Find each group's ``level`` at which ``min(cap, level * weight)`` sums to its ``budget``.

    Items reach their caps in order of ``cap / weight``. Assuming that all preceding items are
    capped gives a lower bound on the level, which is exact for the first uncapped item.
    """
    items = items.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    ranked = with_preceding_aggregates(
        items, keys, ["full_at"], store, capped=(F.sum, "cap"), spent=(F.sum, "weight")
    ).fillna(0, ["capped", "spent"])
    uncapped_weight = F.greatest(F.col("all_weight") - F.col("spent"), "weight")
    level = F.max((F.col("budget") - F.col("capped")) / uncapped_weight)
    return ranked.groupBy(*keys).agg(level.alias("level"))


def _with_source_weights(
    sources: DataFrame, weights: Weights, store: Materializer
) -> DataFrame:
    if isinstance(weights, Mapping):
        lookup = [{"name": name, "weight": weight} for name, weight in weights.items()]
        lookup = create_literal_df(
            sources.sparkSession, lookup, "name string, weight double"
        )
        joined = null_safe_join(
            sources.select("*", "source.name"), lookup, ["name"], "left"
        )
        return joined.fillna(0.0, ["weight"]).drop("name")
    ranked = with_preceding_aggregates(
        sources, [], ["source"], store, rank=(F.sum, F.lit(1))
    )
    index = (F.coalesce("rank", F.lit(0)) % len(weights)).cast("int")
    return ranked.withColumn("weight", F.lit([float(w) for w in weights])[index]).drop(
        "rank"
    )


def _compute_source_targets(
    doc_stats: DataFrame,
    weights: Weights,
    share: float,
    most_copies: int,
    store: Materializer,
) -> DataFrame:
    """Compute each source's ``target``, ``whole`` copy count and remaining sampling ``budget``."""
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
        F.count("*").alias("n_rows"),
    )
    sources = store(_with_source_weights(store(sources), weights, store))
    total_size, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    cap = F.col("source_size") * float(most_copies)
    budget_cols = {
        "cap": cap,
        "budget": F.lit(share * total_size),
        "all_weight": F.lit(total_weight),
    }
    level = (
        _compute_water_fill_level(sources.withColumns(budget_cols), [], store)
        .first()
        .level
        or 0.0
    )
    target = F.least(cap, level * F.col("weight"))
    full_copies = F.floor(target / F.greatest("source_size", F.lit(1)))
    return sources.withColumns(
        {
            "target": target,
            "whole": full_copies,
            "budget": target - full_copies * F.col("source_size"),
        }
    ).drop("weight")


def _with_inclusion_probability(
    doc_stats: DataFrame, sources: DataFrame, store: Materializer
) -> DataFrame:
    """Add ``inclusion``: proportional to preference, capped at 1, scaled to the source's budget."""
    strata = doc_stats.groupBy("source", "preference").agg(F.sum("size").alias("cap"))
    strata = store(strata.withColumn("weight", F.col("cap") * F.col("preference")))
    budgets = sources.select(
        "source", "budget", F.col("preferred_size").alias("all_weight")
    )
    strata = salted_join(strata, budgets, ["source"], ["preference"])
    sources = null_safe_join(
        sources,
        _compute_water_fill_level(strata, ["source"], store),
        ["source"],
        "left",
    )
    docs = salted_join(
        doc_stats, store(sources), ["source"], ["row_key"], weight="n_rows"
    )
    inclusion = F.least(
        F.coalesce("level", F.lit(0.0)) * F.col("preference"), F.lit(1.0)
    )
    temp_cols = "budget", "level", "preferred_size", "n_rows"
    return docs.withColumn("inclusion", inclusion).drop(*temp_cols)


def pareto_sample(
    df: DataFrame,
    amount: Column,
    seed: int = DEFAULT_SEED,
    store: Materializer = materialize,
) -> DataFrame:
    """Add a ``sampled`` flag to rows with ``source``, ``row_key`` and an ``inclusion`` probability.

    Each source's sample size is fixed in advance at the expected sum of ``amount`` and is met to
    within half of one row's amount. An amount of 1 gives a fixed row count.
    """
    inclusion = F.col("inclusion")
    draw = uniform(seed, "source mix", "row_key")
    rank = F.try_divide(draw / (1 - draw) * (1 - inclusion), inclusion)
    df = df.withColumns(
        {"rank": rank, "amount": F.when(inclusion > 0, amount).otherwise(0)}
    )
    # Duplicate rows tie on rank; a materialized row id lets large runs of ties be partitioned.
    df = store(df.withColumn("number", F.monotonically_increasing_id()))
    quota = F.round(F.sum(inclusion * F.col("amount")), 2).alias("quota")
    quotas = df.groupBy("source").agg(quota, F.count("*").alias("n_rows"))
    df = salted_join(df, store(quotas), ["source"], ["number"], weight="n_rows")
    order_cols = ["rank", "row_key", "number"]
    ranked = with_preceding_aggregates(
        df, ["source"], order_cols, store, ahead=(F.sum, "amount")
    )
    within_quota = F.coalesce("ahead", F.lit(0)) + F.col("amount") / 2 <= F.col("quota")
    sampled = ranked.withColumn("sampled", (inclusion > 0) & within_quota)
    return sampled.drop("amount", "number", "quota", "n_rows", "ahead")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_copies: int = 2,
    preference: Column | None = None,
    fixed: Literal["words", "documents"] = "words",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many ``copies`` of each row (``doc_id``, ``text``, ``source``) go into the mix.

    A budget of ``share`` times the total word count is split across sources by ``weights``: either
    a mapping from name to weight, or a sequence cycled over the sources in code-point order, nulls
    last. Each target is capped at ``most_copies`` times the source's size, and any excess is
    redistributed to the other sources. Inclusion probabilities are proportional to ``preference``,
    an expression on ``docs`` that defaults to the log of the length, so short fragments are the
    most likely to be dropped. ``fixed`` is the unit in which the sample size is fixed.

    Returns per row: ``row_key``, ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words), ``copies``, ``inclusion`` and ``rank``. Random draws are keyed by row, so the
    result is deterministic under any partitioning. Rank ties go to the smaller id. Texts are never
    truncated or shuffled. A null or empty text has size 0 and is never selected. A null source is
    its own group, and a null preference is treated as 0. Duplicate rows and rows with a null id
    count as separate documents. Empty input returns an empty result.
    """
    source = F.col("source")
    raw_preference = F.lit(None) if preference is None else preference
    doc_stats = docs.select(
        row_key(docs),
        F.struct(source.isNull().alias("unnamed"), source.alias("name")).alias(
            "source"
        ),
        F.size(words("text")).cast("long").alias("size"),
        raw_preference.cast("double").alias("preference"),
    )
    sampling_weight = (
        F.log1p("size") if preference is None else F.nanvl("preference", F.lit(0.0))
    )
    sampling_weight = F.greatest(F.when(F.col("size") > 0, sampling_weight), F.lit(0.0))
    amount = {"words": F.col("size"), "documents": F.lit(1)}[fixed]
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.col("sampled").cast("long")
    ).otherwise(0)
    with steps(docs.sparkSession) as store:
        doc_stats = store(doc_stats.withColumn("preference", sampling_weight))
        sources = _compute_source_targets(doc_stats, weights, share, most_copies, store)
        sampled = pareto_sample(
            _with_inclusion_probability(doc_stats, sources, store), amount, seed, store
        )
        return materialize(
            sampled.select(
                "row_key",
                "row_key.doc_id",
                "size",
                "source_size",
                "target",
                (copies * F.col("size")).alias("taken"),
                copies.alias("copies"),
                "inclusion",
                "rank",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its copy count from ``plan_mix``, keeping its id and all columns."""
    return repeat_rows(docs, plan)
