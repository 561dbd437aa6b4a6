"""Classify devices as shoppers, staff or fixed equipment from their visits, training on hand-labelled devices."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, substring

from storetide.functions.stays import is_bounce
from storetide.plans.records import extract_entries, load_records
from storetide.rules import HOUR
from storetide.sources.scratch import materialize, temporary_folder
from storetide.sources.tables import read_table

# Fallback prediction when there is no labelled training data.
DEFAULT_KIND = "shopper"


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return ``known_kind`` for each MAC whose labels all agree."""
    label_bounds = labels.groupBy("mac").agg(
        F.min("device_kind").alias("known_kind"), F.max("device_kind").alias("other")
    )
    return label_bounds.filter(col("known_kind") == col("other")).drop("other")


def build_behaviour_features(records: DataFrame) -> DataFrame:
    """Build a ``features`` array per MAC describing its visit frequency and stay time distribution."""
    stay = col("stay_time")
    stay_conditions = (is_bounce(), stay >= 2 * HOUR, stay >= 16 * HOUR)
    features = array(
        count("*"),
        avg(stay),
        avg(log(stay)),
        F.max(stay),
        F.sum(stay) / (F.max(col("in_time") + stay) - F.min("in_time") + 24 * HOUR),
        *(avg(condition.cast("int")) for condition in stay_conditions),
    )
    return extract_entries(records).groupBy("mac").agg(features.alias("features"))


def classify_devices(
    records: DataFrame, labels: DataFrame, held_out_endings: str = "", seed: int = 7
) -> DataFrame:
    """Return known_kind, held_out and a random forest's ``predicted_kind`` for each MAC with an entry.

    Labelled MACs whose last character is in ``held_out_endings`` are excluded from training for use
    as a test set. The trees are kept shallow to avoid overfitting to occasional mislabelled devices.
    """
    is_held_out = col("known_kind").isNotNull() & substring("mac", -1, 1).isin(
        list(held_out_endings)
    )
    devices = (
        build_behaviour_features(records)
        .join(get_consistent_labels(labels), "mac", "left")
        .withColumn("held_out", is_held_out)
    )
    devices = materialize(devices, "devices").withColumn(
        "features", array_to_vector("features")
    )
    train_df = devices.filter(col("known_kind").isNotNull() & ~col("held_out"))
    if train_df.isEmpty():
        predicted_kind = lit(DEFAULT_KIND)
    else:
        indexer = StringIndexer(inputCol="known_kind", outputCol="label")
        classifier = RandomForestClassifier(
            numTrees=15, maxDepth=4, minInstancesPerNode=2, bootstrap=False, seed=seed
        )
        indexer_model, model = (
            Pipeline(stages=[indexer, classifier]).fit(train_df).stages
        )
        if model.numClasses <= 2:
            model = _strip_training_summary(records.sparkSession, model)
        devices = model.transform(devices)
        predicted_kind = lit(indexer_model.labels)[col("prediction").cast("int")]
    return devices.select(
        "mac", "known_kind", "held_out", predicted_kind.alias("predicted_kind")
    )


def _strip_training_summary(
    spark: SparkSession, model: RandomForestClassificationModel
) -> RandomForestClassificationModel:
    """Save and reload the model to drop its binary training summary, which holds the non-serializable session."""
    with temporary_folder(spark, "model") as temp_dir:
        model.save(f"{temp_dir}/forest")
        return RandomForestClassificationModel.load(f"{temp_dir}/forest")


def classify_device_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each device as shopper, staff or fixture, holding out about a quarter of the labels for testing.

    Returns one row per MAC with an entry: known_kind (if its labels agree), held_out (whether the label was
    excluded from training) and predicted_kind.
    """
    labels = read_table(spark, data_dir, "device_labels")
    return classify_devices(
        load_records(spark, data_dir), labels, held_out_endings="0123"
    )
