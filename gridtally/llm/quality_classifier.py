"""A document quality classifier that combines text features with a site-level prior.

Logistic regression on the text's quality signals gives a likelihood ratio. That ratio updates a
path-level prior rather than a global one: each path's estimate is shrunk towards its host's, and
each host's towards the corpus average. The site prior therefore dominates for ambiguous texts,
while strong evidence in the text overrides it.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, as_column
from gridtally.llm.shrinkage import compute_hierarchical_posteriors, clip_probability
from gridtally.llm.signals import quality_signals, compute_text_counts
from gridtally.llm.tables import row_key
from gridtally.operators.joins import salted_join
from gridtally.sources.workspace import materialize, materialized


def _feature_columns() -> list[Column]:
    ratios = quality_signals()
    log_ratios = [F.log1p(ratio) for ratio in ratios.values()]
    return [*log_ratios, F.sqrt(ratios["symbols"]), 1 / F.sqrt(F.col("n_words") + 1)]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_log_likelihood_ratio(
    counts: DataFrame, reg_param: float
) -> tuple[Column, float]:
    """Fit a logistic regression on all ``compute_text_counts`` rows that have a ``label``.

    Returns the log likelihood ratio expression and the prior log odds. The log likelihood ratio is
    0 unless both classes are present.
    """
    train_df = counts.filter("label IS NOT NULL").select(
        "label", array_to_vector(F.array(*_feature_columns())).alias("features")
    )
    with materialized(train_df.hint("rebalance")) as train_df:
        n_pos, n_neg = train_df.agg(
            *(F.count_if(F.col("label") == label) for label in (1, 0))
        ).first()
        prior = math.log((n_pos + 1) / (n_neg + 1))
        if not n_pos or not n_neg:
            return F.lit(0.0), prior
        model = LogisticRegression(regParam=reg_param).fit(train_df)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return sum(terms, F.lit(model.intercept - prior)), prior


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
    reg_param: float = 1e-3,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and score ``docs`` (``doc_id``, ``text``).

    ``host`` and ``path`` are expressions on ``docs`` that identify a document's site and section.
    Site scores use all of a site's documents, taking the label if present and the model's
    prediction otherwise. Each document is excluded from its own site score (leave-one-out).

    Returns ``row_key``, ``doc_id``, ``text_score``, ``site_score``, the combined ``score``, and
    ``kept``, true when ``score >= threshold``. Texts are read once and never truncated or shuffled.
    A text that is null or has no words is scored but never kept. A null host or path is its own
    group. Labels other than 0 and 1 are ignored. Multiple labels for one id are resolved by
    majority vote, with ties treated as unlabelled. Duplicate rows and rows with a null id are each
    scored. With no labels, every score is 0.5. Empty input returns an empty result.
    """
    doc_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    positive_rate = F.avg("quality")
    doc_labels = doc_labels.groupBy(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    ).agg(F.when(positive_rate != 0.5, F.round(positive_rate)).alias("label"))
    site_cols = as_column(host).alias("host"), as_column(path).alias("path")
    with materialized(
        compute_text_counts(docs, row_key(docs), "doc_id", *site_cols)
    ) as counts:
        counts = materialize(
            salted_join(counts, doc_labels, ["doc_id"], ["row_key"], "left")
        )
    log_ratio, prior = fit_log_likelihood_ratio(counts, reg_param)
    scored = (
        counts.select(
            "row_key", "host", "path", "label", "n_words", log_ratio.alias("evidence")
        )
        .withColumn("text_score", _sigmoid(F.col("evidence") + prior))
        .withColumn("outcome", F.coalesce("label", "text_score"))
    )
    posteriors = compute_hierarchical_posteriors(scored, ["host", "path"])
    site_score = clip_probability(
        (F.col("alpha") - F.col("outcome")) / (F.col("alpha") + F.col("beta") - 1)
    )
    score = F.round(
        _sigmoid(F.col("evidence") + F.log(site_score / (1 - site_score))), 6
    )
    return salted_join(
        scored, posteriors, ["host", "path"], ["row_key"], weight="n_rows"
    ).select(
        "row_key",
        "row_key.doc_id",
        F.round("text_score", 6).alias("text_score"),
        F.round(site_score, 6).alias("site_score"),
        score.alias("score"),
        ((score >= threshold) & (F.col("n_words") > 0)).alias("kept"),
    )
