"""Predict the response probability of a campaign contact from the recipient's eight features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from visitloom.functions.times import midnight_lit
from visitloom.models import training
from visitloom.operators.joins import lookup_join
from visitloom.sources.exports import export_parquet

NUMERIC_FEATURES = [
    "days_visited_7d",
    "sign(days_visited_7d)",
    "log1p(products_viewed_15d)",
    "log1p(pageloads_7d)",
    "log1p(clicks_7d)",
    "clicks_7d / (clicks_7d + pageloads_7d + 1)",
    "log1p(greatest(user_vintage_days, 0) / 365)",
    "user_vintage_days IS NULL",
    "most_viewed_product_15d = recently_viewed_product",
]
CATEGORICAL_FEATURES = ["most_active_os"]


def train_response_model(features: DataFrame, contacts: DataFrame) -> PipelineModel:
    """Train on contacts with a known outcome, aggregated into one weighted example per user and label."""
    outcomes = (
        contacts.where(col("responded").isin(0, 1))
        .groupBy("user_id", col("responded").alias("label"))
        .agg(count("*").alias("weight"))
    )
    examples = features.join(outcomes, "user_id")
    return training.fit_linear_model(
        examples, "binomial", NUMERIC_FEATURES, CATEGORICAL_FEATURES, prior_weight=20
    )


def score_contacts(
    model: PipelineModel, features: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add a ``score`` to each contact, dropping contacts whose user has no features."""
    scores = model.transform(features).select(
        "user_id", training.probability().alias("score")
    )
    return lookup_join(contacts, scores, ["user_id"], "inner")


def run_response_model(
    features: DataFrame, contacts: DataFrame, split_date: date, output_dir: str
) -> DataFrame:
    """Train on contacts sent before ``split_date``, save the model, score later contacts and report metrics.

    ``features`` is read twice, so prefer a materialized table.
    """
    spark = features.sparkSession
    is_test = col("sent_at") >= midnight_lit(split_date)
    training.save_model(
        spark, train_response_model(features, contacts.where(~is_test)), output_dir
    )
    scored = score_contacts(
        training.load_model(spark, output_dir), features, contacts.where(is_test)
    )
    scored = export_parquet(scored, f"{output_dir}/scores")
    metrics = training.evaluate_classification(
        scored.withColumnRenamed("responded", "label"), "score"
    )
    training.report_metrics(spark, metrics, output_dir)
    return scored.select("contact_id", "user_id", "score")
