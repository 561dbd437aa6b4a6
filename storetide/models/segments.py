"""Customer segmentation by visit frequency, stay time and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, log1p, stddev_pop

from storetide.operators.buckets import latest
from storetide.plans.records import extract_entries, filter_entry_records, load_records
from storetide.rules import DAY
from storetide.sources.scratch import materialize


def segment_customers(
    records: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Return visits, avg_stay and idle_days per MAC, with a k-means ``segment`` fitted on their standardised logs.

    Segments are numbered by ascending visit frequency, so that their ids are comparable across runs.
    """
    visit_stats = (
        extract_entries(records)
        .groupBy("mac")
        .agg(
            count("*").alias("visits"),
            avg("stay_time").alias("avg_stay"),
            F.max("in_time").alias("last_in"),
        )
    )
    idle_days = (
        latest(filter_entry_records(records), "in_time") - F.col("last_in")
    ) / DAY
    customers = materialize(
        visit_stats.withColumn("idle_days", idle_days).drop("last_in"), "customers"
    )

    features = [log("visits"), log("avg_stay"), log1p("idle_days")]
    feature_stats = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [
        (col - mean) / std
        for col, (mean, std) in zip(features, feature_stats)
        if std and std > 1e-12
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *customers.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four activity segments based on their visits.

    Returns one row per MAC: visits (entry count), avg_stay, idle_days and segment, from 0 for the least
    frequent visitors to 3 for the most frequent.
    """
    return segment_customers(load_records(spark, data_dir))
