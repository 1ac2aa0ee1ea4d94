"""Train, save and evaluate the linear models used by most predictions in this project."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from visitloom.sources import files
from visitloom.sources.exports import get_latest_complete_run_path, get_next_run_path
from visitloom.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Probabilities are clipped to [epsilon, 1 - epsilon] to avoid log(0).
PROBABILITY_EPSILON = 1e-6

NUM_CATEGORY_BUCKETS = 1024


def recency_weight(date_col: str, cutoff: Column, half_life: float | Column) -> Column:
    """Return a decay weight that halves every ``half_life`` days before ``cutoff``, or 0 on and after the cutoff."""
    age_days = datediff(cutoff, date_col)
    return when(age_days >= 1, F.pow(0.5, age_days / half_life)).otherwise(0.0)


def fit_linear_model(
    train_df: DataFrame,
    family: str,
    numeric_features: Sequence[str] = (),
    categories: Sequence[str] = (),
    prior_weight: float = 1.0,
) -> PipelineModel:
    """Fit a ``binomial`` or ``gaussian`` GLM to the ``label`` column, using ``weight`` as a frequency weight.

    ``numeric_features`` and ``categories`` are SQL expressions. They are embedded in the pipeline, so the model scores
    raw rows and adds ``prediction``. Categorical features are hashed, so no vocabulary is collected. ``prior_weight``
    sets the L2 regularization, which weakens as the total weight grows. If the labels don't vary, the model predicts
    a constant: 0.5 for ``binomial``, or the single observed label for ``gaussian``.
    """
    stages = _build_feature_stages(numeric_features, categories)
    with scratch_scope():
        vectors_df = (
            PipelineModel(stages)
            .transform(train_df)
            .select("_terms", "label", "weight")
        )
        vectors_df = materialize(vectors_df, "examples")
        label, weight = col("label"), col("weight")
        total_weight, max_weight, label_mean, labels_vary = vectors_df.agg(
            F.sum(weight),
            F.max(weight),
            F.sum(label * weight) / F.sum(weight),
            F.min(label) < F.max(label),
        ).first()
        if not labels_vary:
            return _build_constant_model(
                0.5 if family == "binomial" else label_mean or 0.0
            )
        # Zero-variance features, such as unused hash buckets, would make the normal equations singular.
        selector = VarianceThresholdSelector(
            featuresCol="_terms", outputCol="features"
        ).fit(vectors_df)
        if not selector.selectedFeatures:
            return _build_constant_model(label_mean)
        # Scale the weights: the larger a weight, the closer the solver starts to that row's label, risking divergence.
        vectors_df = selector.transform(vectors_df).withColumn(
            "weight", weight / max_weight
        )
        regression = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=prior_weight / total_weight
        )
        return PipelineModel(
            [*stages, selector, regression.setTol(1e-4).fit(vectors_df)]
        )


def _build_feature_stages(
    numeric_features: Sequence[str], categories: Sequence[str]
) -> list[Transformer]:
    """Build the pipeline stages that turn a raw row into the feature vector ``_terms``."""
    numeric_exprs = {
        f"_number_{index}": f"coalesce(double({expr}), 0)"
        for index, expr in enumerate(numeric_features)
    }
    categorical_exprs = {
        f"_category_{index}": f"coalesce(string({expr}), 'null')"
        for index, expr in enumerate(categories)
    }
    select_list = ", ".join(
        f"{expr} AS {name}"
        for name, expr in (numeric_exprs | categorical_exprs).items()
    )
    sql_transformer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    if not categorical_exprs:
        return [
            sql_transformer,
            VectorAssembler(inputCols=list(numeric_exprs), outputCol="_terms"),
        ]
    hasher = FeatureHasher(
        inputCols=list(categorical_exprs),
        outputCol="_hashed",
        numFeatures=NUM_CATEGORY_BUCKETS,
    )
    return [
        sql_transformer,
        hasher,
        VectorAssembler(inputCols=[*numeric_exprs, "_hashed"], outputCol="_terms"),
    ]


def _build_constant_model(prediction: float) -> PipelineModel:
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({prediction}) AS prediction FROM __THIS__"
            )
        ]
    )


def probability() -> Column:
    """Return a binomial model's prediction, clipped to lie strictly between 0 and 1."""
    return least(
        greatest("prediction", lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save ``model`` as the latest version in ``model_dir``, keeping earlier versions."""
    path = get_next_run_path(spark, f"{model_dir}/model")
    model.write().save(path)
    files.create_text_file(spark, f"{path}/_SUCCESS", "")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    path = get_latest_complete_run_path(spark, f"{model_dir}/model")
    if path is None:
        raise FileNotFoundError(f"no complete model in {model_dir}")
    return PipelineModel.load(path)


def evaluate_classification(scored_df: DataFrame, score_col: str) -> dict[str, float]:
    """Compute ROC AUC and log loss of ``score_col`` against ``label``, plus the best constant predictor's log loss."""
    labeled_df = scored_df.where(col("label").isin(0, 1)).select(
        col("label").cast("double"), score_col
    )
    loss = -F.log(when(col("label") == 1, col(score_col)).otherwise(1 - col(score_col)))
    row_count, positive_rate, log_loss = labeled_df.agg(
        count("*"), avg("label"), avg(loss)
    ).first()
    if positive_rate in (None, 0, 1):
        return {"cases": row_count}
    return {
        "cases": row_count,
        "roc_area": BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            labeled_df
        ),
        "log_loss": log_loss,
        "constant_log_loss": -positive_rate * math.log(positive_rate)
        - (1 - positive_rate) * math.log(1 - positive_rate),
    }


def evaluate_regression(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> dict[str, float]:
    """Compute the RMSE of ``predicted`` and of a simple ``baseline``."""
    predictions = {"error": predicted, "baseline_error": baseline}
    rmse_exprs = [
        sqrt(avg((prediction - actual) ** 2)).alias(name)
        for name, prediction in predictions.items()
    ]
    return df.agg(count("*").alias("cases"), *rmse_exprs).first().asDict()


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float], model_dir: str
) -> None:
    """Log a model's evaluation metrics and save them as JSON alongside the model."""
    log.info("model quality in %s: %s", model_dir, metrics)
    path = get_next_run_path(spark, f"{model_dir}/quality")
    files.create_text_file(spark, f"{path}/quality.json", json.dumps(metrics))
    files.create_text_file(spark, f"{path}/_SUCCESS", "")
