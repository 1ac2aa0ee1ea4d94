"""Recommended Spark session settings for these jobs. Results do not depend on the session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution split skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job generates more classes than the default codegen cache holds, and streams rerun it for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """A builder with the settings above. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session. Other threads see them too, so they must not affect any result."""
    original_settings = {
        key: original
        for key, value in settings.items()
        if (original := spark.conf.get(key)) != value
    }
    try:
        for key in original_settings:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, original in original_settings.items():
            spark.conf.set(key, original)
