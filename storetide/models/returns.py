"""Predict the probability that a customer returns."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from storetide.functions.clock import floor_div
from storetide.functions.macs import mac_kind
from storetide.operators.buckets import latest
from storetide.plans.records import extract_entries, filter_entry_records, load_records
from storetide.rules import DAY
from storetide.sources.scratch import materialize


def predict_return_probabilities(
    records: DataFrame, horizon_days: int = 14, holdout_days: int = 0
) -> DataFrame:
    """Return past_visits and ``p_return`` (probability of an entry within the horizon) per MAC seen by the cutoff.

    The cutoff is ``holdout_days`` before the latest entry; ``returned`` is the outcome observed after it.
    A logistic regression is trained on a snapshot one horizon earlier, whose labels are fully observed
    by the cutoff. If there is too little history to train, every MAC gets the smoothed base rate.
    """
    train_cutoff = holdout_days + horizon_days
    snapshots = materialize(
        _build_features_and_labels(records, [holdout_days, train_cutoff], horizon_days),
        "histories",
    )
    train_df, scoring_df = (
        snapshots.filter(col("cut") == cutoff)
        for cutoff in (train_cutoff, holdout_days)
    )
    return scoring_df.select(
        "mac",
        "past_visits",
        "returned",
        _fit_probability_expr(train_df).alias("p_return"),
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``features``, so no model object is serialized to tasks."""
    num_examples, num_returned = train_df.agg(count("*"), count_if("returned")).first()
    if not 0 < num_returned < num_examples:
        return lit((num_returned + 1) / (num_examples + 2))
    examples = train_df.select(
        array_to_vector("features"), col("returned").cast("int")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(examples)
    terms = [
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _build_features_and_labels(
    records: DataFrame, cutoffs: list[int], horizon_days: int
) -> DataFrame:
    """Build pre-cutoff features and a post-cutoff label per MAC and cutoff (in days before the latest entry)."""
    days_before_cutoff = col("days_ago") - col("cut")

    def before_cutoff(value: Column) -> Column:
        return when(days_before_cutoff >= 0, value)

    def log_active_days(lookback_days: int) -> Column:
        return log1p(count_if(days_before_cutoff.between(0, lookback_days - 1)))

    # Use fixed lookback windows so that counts are comparable between the training and scoring cutoffs.
    features = array(
        *(log_active_days(horizon_days * num_horizons) for num_horizons in (1, 2, 4)),
        log1p(F.min(before_cutoff(days_before_cutoff))),
        log(F.sum(before_cutoff(col("stay"))) / F.sum(before_cutoff(col("visits")))),
        (count_if(days_before_cutoff >= 0) > 1).cast("double"),
        (mac_kind("mac") == "factory").cast("double"),
    )
    return (
        extract_entries(records)
        .withColumn(
            "days_ago",
            floor_div(
                latest(filter_entry_records(records), "in_time") - col("in_time"), DAY
            ),
        )
        .groupBy("mac", "days_ago")
        .agg(count("*").alias("visits"), F.sum("stay_time").alias("stay"))
        .withColumn("cut", explode(lit(cutoffs)))
        .groupBy("mac", "cut")
        .agg(
            F.sum(before_cutoff(col("visits"))).alias("past_visits"),
            F.max(days_before_cutoff.between(-horizon_days, -1)).alias("returned"),
            features.alias("features"),
        )
        .filter(col("past_visits") > 0)
    )


def predict_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of returning within two weeks, holding out the last two weeks.

    Returns one row per MAC seen by the cutoff, two weeks before the latest entry: past_visits, p_return
    (fitted on data up to the cutoff) and returned (the outcome observed since).
    """
    return predict_return_probabilities(
        load_records(spark, data_dir), horizon_days=14, holdout_days=14
    )
