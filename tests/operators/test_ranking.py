"""Test exact quantiles and top-N rows per group."""

import math
import random

from pyspark.sql.functions import col, desc

from storetide.operators.ranking import cumulative_histogram, quantile, top_per_group
from tests.brute_force import group_by_key
from tests.builders import make_df
from tests.support import collect_sorted_rows


def test_quantiles_use_nearest_rank_and_ignore_nulls():
    rng = random.Random(5)
    percentiles = (1, 50, 90, 100)
    rows = [(size, rng.randrange(-5, 12)) for size in range(1, 31) for _ in range(size)]
    histogram = cumulative_histogram(
        make_df("key int, v bigint", [*rows, (1, None), (99, None)]), ["key"], "v"
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, values in group_by_key(rows).items()
    ]
    quantiles = histogram.groupBy("key").agg(
        *(quantile("v", percentile) for percentile in percentiles)
    )
    assert collect_sorted_rows(quantiles) == [*expected, (99, None, None, None, None)]


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    top_rows = top_per_group(
        spark.range(10).withColumn("key", col("id") < 1), ["key"], [desc("id")], 2
    )
    top_rows.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert collect_sorted_rows(top_rows, "id", "rank_no") == [(0, 1), (8, 2), (9, 1)]
