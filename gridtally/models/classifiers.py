"""Binary classifiers for meter failure risk and electric vehicle (EV) ownership."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.draws import DEFAULT_SEED, in_training_set
from gridtally.functions.exact import from_units
from gridtally.functions.readings import (
    is_faulty,
    is_usable,
    net_load_units,
    all_not_null,
)
from gridtally.operators.messages import distinct_messages
from gridtally.schema import READING_KEY
from gridtally.sources.workspace import materialize

FAILURE_OUTCOMES = ("repaired", "replaced")

# Lookback windows for aggregating a meter's history, in days before the snapshot (inclusive).
LOOKBACKS = ((1, 4), (5, 9), (10, 14), (15, 28))

# Time-of-day buckets with separate features, and the net load range that indicates EV charging.
DAY_PARTS = {
    "night": (23, 0, 1, 2, 3),
    "day": tuple(range(4, 17)),
    "evening": tuple(range(17, 23)),
}
CHARGER_LOAD_KWH = (3.5, 10.0)


def with_predicted_probability(
    df: DataFrame,
    is_train: Column,
    features: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on the ``is_train`` rows and add the positive-class probability.

    Falls back to the smoothed base rate unless the training set contains both classes. Model
    probabilities are rounded to six decimals to hide floating-point noise from summation order.
    """
    df = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        materialize(df).withColumn("label", F.col(label_col).cast("double"))
    )
    train_df = df.filter(is_train)
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return df.withColumn(output_col, F.lit((positive_count + 1) / (row_count + 2)))
    scored = LogisticRegression(regParam=0.01).fit(train_df).transform(df)
    return scored.withColumn(output_col, F.round(vector_to_array("probability")[1], 6))


def meter_failure_risk(
    feed: DataFrame,
    register: DataFrame,
    visits: DataFrame,
    cutoff: str,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each active meter's repair or replacement risk within ``horizon_days`` of ``cutoff``.

    The model is trained on all weekly snapshots whose horizon ends before the cutoff. Features use
    only the messages received and repairs made before each snapshot. A registered meter is active
    if a message was received from it in the preceding ``horizon_days``. ``failed`` holds the actual
    outcome, for evaluation.
    """
    daily_counts = feed.groupBy("meter_id", F.to_date("received_at").alias("date")).agg(
        F.count("*").alias("messages"), F.count_if(is_faulty()).alias("faults")
    )
    repairs = visits.filter(F.col("outcome").isin(*FAILURE_OUTCOMES)).select(
        "meter_id", F.to_date("visited_at").alias("date"), F.lit(1).alias("repairs")
    )
    max_age = max(horizon_days, LOOKBACKS[-1][1])
    days_before_cutoff = F.datediff(F.lit(cutoff), "date")
    # Assign each day to the current snapshot and the few past snapshots whose windows can cover it.
    last_week = F.floor((days_before_cutoff - 1) / 7)
    weeks = F.sequence(last_week - (max_age + horizon_days) // 7, last_week)
    past_offsets = F.transform(
        F.filter(weeks, lambda n: n >= 0), lambda week: horizon_days + 7 * week
    )
    snapshot_offsets = F.array_append(past_offsets, 0)
    age = days_before_cutoff - F.col("days_back")

    def sum_in_window(column: str, start_age: int, end_age: int) -> Column:
        in_window = F.col("age").between(start_age, end_age)
        return F.coalesce(F.sum(F.when(in_window, F.col(column))), F.lit(0))

    features = {}
    for lookback in LOOKBACKS:
        # Smooth with one extra day of valid readings to stabilise the rate when messages are few.
        fault_rate = sum_in_window("faults", *lookback) / (
            sum_in_window("messages", *lookback) + 24
        )
        features[f"fault_rate_{lookback[1]}"] = F.sqrt(fault_rate)
        features[f"repaired_{lookback[1]}"] = F.least(
            sum_in_window("repairs", *lookback), F.lit(1)
        )
    snapshots = (
        daily_counts.unionByName(repairs, allowMissingColumns=True)
        .withColumn("days_back", F.explode(snapshot_offsets))
        .withColumn("age", age)
        .filter(F.col("age").between(1 - horizon_days, max_age))
        .groupBy("meter_id", "days_back")
        .agg(
            (sum_in_window("messages", 1, horizon_days) > 0).alias("active"),
            (sum_in_window("repairs", 1 - horizon_days, 0) > 0).alias("failed"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter("active")
        .join(register, "meter_id", "left_semi")
    )
    is_train = F.col("days_back") > 0
    scored = with_predicted_probability(
        snapshots, is_train, list(features), "failed", "risk"
    )
    return scored.filter(~is_train).select("meter_id", "risk", "failed")


def ev_owner_detection(
    feed: DataFrame,
    register: DataFrame,
    min_messages: int = 168,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each registered meter for EV ownership using only its net load.

    Charging appears as high, irregular load in the evening and at night. The model is trained on
    the self-reported ``has_ev`` labels of the meters in the ``train`` split.
    """
    readings = feed.filter(is_usable() & all_not_null(*READING_KEY)).withColumns(
        {"hour": F.hour("timestamp"), "net_kwh": from_units(net_load_units())}
    )
    net_load = F.col("net_kwh")
    features = {}
    for day_part, hours in DAY_PARTS.items():
        in_day_part = F.col("hour").isin(*hours)
        charging_fraction = F.avg(
            F.when(in_day_part, net_load.between(*CHARGER_LOAD_KWH).cast("int"))
        )
        load_stddev = F.stddev_pop(
            F.when(in_day_part, F.least(net_load, F.lit(CHARGER_LOAD_KWH[1])))
        )
        features[f"{day_part}_high_share"] = F.sqrt(
            F.coalesce(charging_fraction, F.lit(0.0))
        )
        features[f"{day_part}_spread"] = F.round(F.coalesce(load_stddev, F.lit(0.0)), 6)
    split = (
        F.when(F.isnull("has_ev"), "unlabelled")
        .when(in_training_set("meter_id", seed=seed), "train")
        .otherwise("test")
    )
    meter_features = (
        distinct_messages(readings, "meter_id", "hour", "net_kwh")
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("messages"),
            *[f.alias(name) for name, f in features.items()],
        )
        .filter(F.col("messages") >= min_messages)
        .join(register.select("meter_id", "has_ev"), "meter_id")
        .withColumn("split", split)
    )
    is_train = F.col("split") == "train"
    scored = with_predicted_probability(
        meter_features, is_train, list(features), "has_ev", "ev_score"
    )
    return scored.select("meter_id", "has_ev", "split", "ev_score")
