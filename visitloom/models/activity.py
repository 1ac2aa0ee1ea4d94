"""Predict whether a hit was a click from its context in the client's sequence, as an alternative to rule-based fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, least, log, struct, when

from visitloom.functions.activities import is_click, is_pageload
from visitloom.functions.columns import known
from visitloom.models import training
from visitloom.operators.ordered import last_known, with_running_aggregates
from visitloom.sources.exports import export_parquet
from visitloom.sources.scratch import materialize

CONTEXT_COLUMNS = [
    "os",
    "product_step",
    "activity_before",
    "product_before_known",
    "pause",
]
CATEGORICAL_FEATURES = [
    "os",
    "pause",
    "concat_ws('/', product_step, product_before_known)",
    "concat_ws('/', product_step, activity_before)",
    "concat_ws('/', product_step, pause)",
]


def hit_context(visits: DataFrame) -> DataFrame:
    """Add the ``CONTEXT_COLUMNS``, which relate a hit's product, time and position to the client's previous hits."""
    visit_ts = col("visit_ts")
    received_at = col("received_at")
    timestamped_hits = visits.withColumn("at", least(visit_ts, received_at))
    hits_with_previous = with_running_aggregates(
        timestamped_hits,
        ["web_client_id"],
        ["at", "log_id"],
        before=last_known(struct("at", "activity", "product_id")),
        last_product=last_known(col("product_id")),
    )
    previous_hit = when(known("web_client_id"), col("before"))
    product_step = (
        when(~known("web_client_id"), "no client")
        .when(previous_hit.isNull(), "first hit")
        .when(col("product_id") == col("last_product"), "same")
        .when(col("product_id") != col("last_product"), "other")
        .otherwise("unknown")
    )
    return hits_with_previous.withColumns(
        {
            "product_step": product_step,
            "activity_before": previous_hit["activity"],
            "product_before_known": previous_hit["product_id"].isNotNull(),
            "pause": ceil(log(4.0, (col("at") - previous_hit["at"]).cast("long") + 1)),
        }
    )


def run_activity_model(
    visits: DataFrame, is_test: Column, output_dir: str
) -> DataFrame:
    """Predict ``click_probability`` for hits with no activity and for the labelled hits selected by ``is_test``.

    Test activities are masked before features are derived to prevent label leakage, so they only affect the metrics.
    """
    spark = visits.sparkSession
    label = when(is_click(), 1).when(is_pageload(), 0)
    is_held_out = label.isNotNull() & is_test
    masked_activity = when(~is_held_out, col("activity"))
    masked_visits = visits.withColumns(
        {"label": label, "held_out": is_held_out, "activity": masked_activity}
    )
    hits = hit_context(masked_visits).select(
        "log_id",
        "label",
        "held_out",
        (~known("activity")).alias("wanted"),
        *CONTEXT_COLUMNS,
    )
    hits = materialize(hits, "hit-context")

    # Contexts have low cardinality, so train on count-weighted groups instead of individual hits.
    train_hits = hits.where(known("label") & ~col("held_out"))
    examples = train_hits.groupBy("label", *CONTEXT_COLUMNS).agg(
        count("*").alias("weight")
    )
    training.save_model(
        spark,
        training.fit_linear_model(
            examples, "binomial", categories=CATEGORICAL_FEATURES
        ),
        output_dir,
    )
    scored = training.load_model(spark, output_dir).transform(hits.where("wanted"))
    scored = scored.select(
        "log_id", "held_out", training.probability().alias("click_probability"), "label"
    )
    scored = export_parquet(scored, f"{output_dir}/scores")
    training.report_metrics(
        spark, training.evaluate_classification(scored, "click_probability"), output_dir
    )
    return scored.drop("label")
