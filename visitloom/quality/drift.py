"""Measure drift in the count features between two runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, log, when

from visitloom.functions.columns import COUNT_BINS, count_bin
from visitloom.operators.joins import zero_fill_missing_keys
from visitloom.schemas import COUNT_FEATURES


def compute_count_feature_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each count feature's mean in both tables and the population stability index (PSI) between them.

    Add-one smoothing keeps the index finite when a bin is empty.
    """
    binned_values = (
        before.withColumn("later", lit(False))
        .unionByName(after.withColumn("later", lit(True)))
        .unpivot("later", COUNT_FEATURES, "feature", "value")
        .withColumn("bin", count_bin(col("value")))
    )
    is_after = col("later")
    is_before = ~col("later")

    def smoothed_share(in_run: Column, bin_edge: int) -> Column:
        return (count_if(in_run & (col("bin") == bin_edge)) + 1) / (
            count_if(in_run) + len(COUNT_BINS)
        )

    bin_shares = [
        (smoothed_share(is_after, bin_edge), smoothed_share(is_before, bin_edge))
        for bin_edge in COUNT_BINS
    ]
    drift = binned_values.groupBy("feature").agg(
        avg(when(is_before, col("value"))).alias("mean_before"),
        avg(when(is_after, col("value"))).alias("mean_after"),
        sum((new - old) * log(new / old) for new, old in bin_shares).alias(
            "stability_index"
        ),
    )
    return zero_fill_missing_keys(
        drift, "feature", lit(COUNT_FEATURES), ["stability_index"]
    )
