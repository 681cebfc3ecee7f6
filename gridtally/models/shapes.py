"""Daily load shapes per meter, and customer segmentation based on them."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.clock import HOURS_PER_DAY
from gridtally.functions.draws import DEFAULT_SEED
from gridtally.functions.exact import to_units
from gridtally.functions.readings import all_not_null
from gridtally.schema import READING_KEY
from gridtally.sources.workspace import cached, materialize

SHAPES_PER_TASK = 100_000


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def compute_load_shapes(clean_df: DataFrame) -> DataFrame:
    """Compute each meter's ``readings`` count and ``shape``: 24 hourly means scaled to sum to 1.

    Meters are excluded unless they cover every hour of the day and their means have a positive sum.
    """
    meters_df = (
        clean_df.filter(all_not_null(*READING_KEY, "consumption_kwh"))
        .groupBy("meter_id", F.hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(to_units("consumption_kwh")).alias("mean"),
        )
        .groupBy("meter_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias(
                "means"
            ),
        )
        .withColumn("total", _array_sum(F.col("means")))
        .filter((F.size("means") == HOURS_PER_DAY) & (F.col("total") > 0))
    )
    shape = F.transform("means", lambda mean: mean / F.col("total"))
    return meters_df.select("meter_id", "readings", shape.alias("shape"))


def _fit_best_k_means(
    features_df: DataFrame, num_clusters: int, starts: int, seed: int
) -> KMeansModel:
    # MLlib's initialisation depends on partitioning and row order, so make both deterministic.
    num_partitions = 2 + features_df.count() // SHAPES_PER_TASK
    sorted_df = features_df.repartition(
        num_partitions, "meter_id"
    ).sortWithinPartitions("meter_id")
    # Each initialisation step selects at least one more distinct shape, if any remain.
    k_means = KMeans(k=num_clusters, initSteps=num_clusters - 1, maxIter=100, tol=1e-9)
    with cached(sorted_df.select("features")) as train_df:
        models = [k_means.setSeed(seed + run).fit(train_df) for run in range(starts)]
    return min(
        models,
        key=lambda m: (-len(m.clusterCenters()), round(m.summary.trainingCost, 9)),
    )


def cluster_shapes(
    shapes_df: DataFrame,
    num_clusters: int = 4,
    starts: int = 3,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Segment the meters with k-means, keeping the best of ``starts`` random initialisations.

    Returns:
        The meters with their ``cluster`` and ``distance`` from its centre, and the clusters with
        their ``meters`` count and ``centre``. Clusters are numbered in order of smallest meter id.
    """
    features_df = materialize(shapes_df).withColumn(
        "features", array_to_vector("shape")
    )
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("prediction", F.lit(0))
    else:
        clustered_df = _fit_best_k_means(
            features_df, num_clusters, starts, seed
        ).transform(features_df)
    mean_shape = F.array([F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY)])
    centres_df = materialize(
        clustered_df.groupBy("prediction")
        .agg(
            F.min("meter_id").alias("smallest_id"),
            F.count("*").alias("meters"),
            mean_shape.alias("centre"),
        )
        .withColumn("cluster", F.row_number().over(Window.orderBy("smallest_id")) - 1)
    )
    distance = F.sqrt(
        _array_sum(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)))
    )
    assignments_df = clustered_df.join(centres_df, "prediction").select(
        "meter_id", "readings", "cluster", distance.alias("distance")
    )
    return assignments_df, centres_df.select("cluster", "meters", "centre")


def centre_profiles(centres_df: DataFrame) -> DataFrame:
    """Explode each cluster centre into one row per ``hour`` with its ``share`` of daily load."""
    return centres_df.select(
        "cluster", "meters", F.posexplode("centre").alias("hour", "share")
    )
