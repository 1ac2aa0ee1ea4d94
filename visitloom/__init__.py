"""Repair raw web visit logs and build marketing features from them with Spark."""

from visitloom.config import Period, RunConfig
from visitloom.operators.features import build_user_features
from visitloom.operators.normalize import normalize_accounts, normalize_visits
from visitloom.operators.repair import repair_visits
from visitloom.plans.feature_job import read_features, run_on_csv, run_on_tables
from visitloom.plans.snapshot import LogSource, Snapshot

__all__ = [
    "LogSource",
    "Period",
    "RunConfig",
    "Snapshot",
    "build_user_features",
    "normalize_accounts",
    "normalize_visits",
    "read_features",
    "repair_visits",
    "run_on_csv",
    "run_on_tables",
]
