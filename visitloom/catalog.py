"""Registry of the batch and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from visitloom.analytics import queries as analytics
from visitloom.graph import queries as graph
from visitloom.models import queries as models
from visitloom.operators import queries as operators
from visitloom.plans import queries as plans
from visitloom.quality import queries as quality
from visitloom.sources import queries as sources
from visitloom.streaming.base import StreamJob
from visitloom.streaming.counts import HourlyActivity, TrendingProducts
from visitloom.streaming.ingest import LogIngest, UniqueHits
from visitloom.streaming.live_tables import LiveRepairedVisits, LiveUserFeatures
from visitloom.streaming.sequences import (
    PreviousVisitFill,
    UnclickedPageloads,
    UserSessions,
)

# Every function defined in a ``queries`` module whose first two parameters are ``spark`` and ``data_dir``.
BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (operators, sources, plans, quality, analytics, graph, models)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "log_ingest": LogIngest,
    "deduplicate": UniqueHits,
    "hourly_activity": HourlyActivity,
    "trending_products": TrendingProducts,
    "user_sessions": UserSessions,
    "fill_previous": PreviousVisitFill,
    "unclicked_pageloads": UnclickedPageloads,
    "repaired_visits": LiveRepairedVisits,
    "user_features": LiveUserFeatures,
}


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def accepts_parameter(job: Callable, parameter: str) -> bool:
    """Return whether a job accepts the given parameter, such as ``config``, ``output_dir`` or ``accounts``."""
    return parameter in inspect.signature(job).parameters
