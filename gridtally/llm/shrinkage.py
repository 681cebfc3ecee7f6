"""Empirical Bayes rate estimates for nested groups, such as hosts within domains within suffixes.

Each group's success rate has a beta prior centred on its parent's rate, excluding the group itself.
The prior concentration is estimated per level from the between-group variance. Groups with few
outcomes are shrunk towards their parent, while groups with many stay close to their observed rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.operators.joins import salted_join
from gridtally.sources.workspace import materialize

# Minimum and maximum prior concentration, in pseudo-observations.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0

_SUM_COLUMNS = ("n_rows", "n_outcomes", "good", "squares")


def clip_probability(rate: Column) -> Column:
    """Clip a rate to lie strictly between 0 and 1 so that its odds are defined."""
    return F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))


def estimate_prior_concentration(groups: DataFrame) -> float:
    """Estimate the beta-binomial concentration of one level by the method of moments.

    The intraclass correlation is 1 / (1 + concentration). It is estimated from pairwise products
    of deviations from the prior mean, weighting groups by size rather than by number of pairs.
    """
    n = F.col("n_outcomes")
    successes = F.col("good")
    prior = F.col("prior")
    squared_deviations = F.col("squares") - 2 * prior * successes + n * prior**2
    cross_products = ((successes - n * prior) ** 2 - squared_deviations) / n
    moment_ratio = F.try_divide(
        F.sum(cross_products), F.sum((n - 1) * prior * (1 - prior))
    )
    correlation = groups.filter(n > 1).agg(moment_ratio).first()[0] or 0.0
    return max(1 / max(correlation, 1 / (1 + STRONGEST_PRIOR)) - 1, WEAKEST_PRIOR)


def compute_hierarchical_posteriors(
    outcomes: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Compute each leaf group's beta posterior: ``alpha``, ``beta``, ``n_outcomes``, ``n_rows``.

    ``outcomes`` contains the ``levels`` columns, outermost first, and an ``outcome`` in [0, 1] that
    is null if unknown. Null keys form their own group. To avoid double counting, a group's outcomes
    are subtracted from its parent's posterior before that posterior is used as its prior.
    """
    outcome = F.col("outcome").cast("double")
    aggregates = F.count("*"), F.count(outcome), F.sum(outcome), F.sum(outcome**2)
    leaves = outcomes.groupBy(*levels).agg(*aggregates).toDF(*levels, *_SUM_COLUMNS)
    leaves = materialize(leaves.fillna(0, list(_SUM_COLUMNS)))
    n, successes = F.col("n_outcomes"), F.col("good")
    global_rate = leaves.agg((F.sum(successes) + 1) / (F.sum(n) + 2)).first()[0] or 0.5
    posteriors = None
    for depth, level in enumerate(levels):
        keys = [*levels[:depth], level]
        groups = leaves.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        prior = F.lit(global_rate)
        if posteriors is not None:
            posteriors = posteriors.drop("n_outcomes", "n_rows")
            groups = salted_join(groups, posteriors, levels[:depth], [level])
            prior = (F.col("alpha") - successes) / (F.col("alpha") + F.col("beta") - n)
        groups = materialize(
            groups.select(*keys, *_SUM_COLUMNS, clip_probability(prior).alias("prior"))
        )
        concentration = estimate_prior_concentration(groups)
        prior = F.col("prior")
        posteriors = groups.select(
            *keys,
            (successes + concentration * prior).alias("alpha"),
            (n - successes + concentration * (1 - prior)).alias("beta"),
            "n_outcomes",
            "n_rows",
        )
    return posteriors


def posterior_bound(z: float) -> Column:
    """Return the rate ``z`` standard errors from the mean of Beta(``alpha``, ``beta``).

    Uses the Wilson score bound, which closely approximates the beta quantile and stays in [0, 1].
    """
    n = F.col("alpha") + F.col("beta")
    spread = F.sqrt(F.col("alpha") * F.col("beta") / n + z * z / 4)
    return (F.col("alpha") + z * z / 2 + z * spread) / (n + z * z)
