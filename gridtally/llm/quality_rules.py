"""Quality rules with adaptive thresholds per language and source.

A fixed cutoff on word length or symbols rejects most documents in a language with long words, or in
a table-heavy source. Instead, each signal is summarized in a quantile sketch per language and
source, and a document fails if it lies far outside its group's interquartile range. Unlike trimming
a fixed percentile, this drops nothing from a group with no outliers.

The sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge by
adding counts, so the result is independent of partitioning and merge order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.signals import quality_signals, compute_text_counts
from gridtally.llm.tables import filter_by_verdicts, row_key
from gridtally.operators.joins import salted_join
from gridtally.operators.ranking import percentile, with_running_count
from gridtally.sources.workspace import materialize

GROUP_KEYS = ("lang", "source")
RELATIVE_ERROR = 0.01
MIN_SKETCH_VALUE = 1e-4

_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


@dataclass(frozen=True)
class QualityRule:
    """Limits a signal to ``reach`` interquartile ranges (IQRs) above the upper quartile.

    ``least_range`` is a floor on the IQR, so that a single symbol does not fail a document in a
    group where symbols are rare. A ``two_sided`` rule applies the same margin below the lower
    quartile.
    """

    signal: str
    least_range: float
    reach: float = 6.0
    two_sided: bool = False


RULES = (
    QualityRule("word_length", 0.5, two_sided=True),
    QualityRule("symbols", 0.025),
    QualityRule("duplicate_lines", 0.07),
    QualityRule("non_letters", 0.04),
    QualityRule("capitals", 0.04),
    QualityRule("echoed_words", 0.04),
)


def base_failed() -> Column:
    """Flag texts in any group with under 10 words, or over 20% of words in repeated n-grams."""
    return (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )


def sketch_signals(
    counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build quantile sketches from the output of ``compute_text_counts``.

    Returns ``lang``, ``source``, ``signal``, ``bucket`` and ``count``.
    """
    signals = quality_signals()
    wide_df = counts.select(
        *GROUP_KEYS, *(signals[rule.signal].alias(rule.signal) for rule in rules)
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(MIN_SKETCH_VALUE))) / math.log(_BUCKET_RATIO)
    )
    long_df = wide_df.unpivot(list(GROUP_KEYS), None, "signal", "value")
    return long_df.groupBy(*GROUP_KEYS, "signal", bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge sketches that have the same ``keys``, for example across crawls or sources."""
    return sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )


def estimate_quartiles(
    sketches: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Estimate the quartiles of each group and signal to within ``RELATIVE_ERROR``.

    Returns the ``lower`` and ``upper`` quartiles and the sample size ``n_texts``.
    """
    keys, merged = [*keys, "signal"], merge_sketches(sketches, keys)
    bucket_value = 2 * F.pow(F.lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1)
    return (
        with_running_count(merged, keys, "bucket")
        .groupBy(*keys)
        .agg(
            percentile(bucket_value, 25).alias("lower"),
            percentile(bucket_value, 75).alias("upper"),
            F.sum("count").alias("n_texts"),
        )
    )


def _compute_limits(
    sketches: DataFrame, keys: Sequence[str], rules: Sequence[QualityRule]
) -> DataFrame:
    def compute_bounds(rule: QualityRule) -> Column:
        is_rule_signal = F.col("signal") == rule.signal
        q1, q3 = (
            F.max(F.when(is_rule_signal, F.col(name))) for name in ("lower", "upper")
        )
        margin = rule.reach * F.greatest(q3 - q1, F.lit(rule.least_range))
        lower_bound = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(lower_bound.alias("low"), (q3 + margin).alias("high")).alias(
            rule.signal
        )

    limits = F.struct(F.max("n_texts").alias("n_texts"), *map(compute_bounds, rules))
    return estimate_quartiles(sketches, keys).groupBy(*keys).agg(limits.alias("limits"))


def compute_thresholds(
    sketches: DataFrame, rules: Sequence[QualityRule] = RULES, min_group_size: int = 50
) -> DataFrame:
    """Compute ``limits`` per language and source, with ``low`` and ``high`` for each rule's signal.

    Groups with fewer than ``min_group_size`` texts fall back to language-level limits, or to
    corpus-wide limits if the language also has too few texts.
    """
    lang_limits = _compute_limits(sketches, ["lang"], rules).withColumnRenamed(
        "limits", "of_language"
    )
    groups = salted_join(
        _compute_limits(sketches, GROUP_KEYS, rules), lang_limits, ["lang"], ["source"]
    )
    limits = (
        F.when(F.col("limits.n_texts") >= min_group_size, F.col("limits"))
        .when(F.col("of_language.n_texts") >= min_group_size, F.col("of_language"))
        .otherwise(_compute_limits(sketches, [], rules).scalar())
    )
    return groups.select(*GROUP_KEYS, limits.alias("limits"))


def evaluate_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_group_size: int = 50
) -> DataFrame:
    """Evaluate the quality rules on each row (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``row_key``, ``doc_id``, the ``compute_text_counts`` columns, ``base_failed``,
    ``failed_rules`` (comma-separated names) and ``kept``. Texts are read once and never truncated
    or shuffled.

    A null or empty text has no words and fails the base rule. A null language or source is its own
    group. Duplicate rows and rows with a null id are each evaluated. Thresholds are computed only
    from distinct texts that pass the base rule, so heavy duplication cannot skew them. A value
    equal to a threshold passes. Empty input returns an empty result.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    counts = materialize(
        compute_text_counts(docs, row_key(docs), *GROUP_KEYS, text_hash)
    )
    baseline_counts = counts.filter(~base_failed()).drop("row_key").distinct()
    sketches = materialize(sketch_signals(baseline_counts, rules))
    limits = materialize(compute_thresholds(sketches, rules, min_group_size))

    def get_name_if_failed(signal: str) -> Column:
        bounds = F.col("limits")[signal]
        return F.when(
            ~quality_signals()[signal].between(bounds.low, bounds.high), signal
        )

    failed_rules = F.concat_ws(
        ",", *(get_name_if_failed(rule.signal) for rule in rules)
    )
    result_cols = {
        "doc_id": F.col("row_key.doc_id"),
        "base_failed": base_failed(),
        "failed_rules": failed_rules,
        "kept": ~base_failed() & (failed_rules == ""),
    }
    results = salted_join(counts, limits, GROUP_KEYS, ["row_key"], "left").withColumns(
        result_cols
    )
    return results.drop("limits", "text_hash")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return rows that pass ``evaluate_quality_rules``, preserving duplicates and all columns."""
    return filter_by_verdicts(docs, evaluate_quality_rules(docs, rules))
