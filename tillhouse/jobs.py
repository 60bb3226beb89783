"""Job discovery.

A job is any public function in a job module whose first two parameters are (spark, source).
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# Listed in pipeline order.
_JOB_MODULES = (
    "plans.lake_run",
    "plans.landing.ingest",
    "plans.landing.inspection",
    "plans.bronze.raw",
    "plans.bronze.synthetic",
    "plans.bronze.delivery",
    "plans.bronze.product_ids",
    "plans.bronze.splits",
    "plans.bronze.build",
    "plans.silver.build",
    "plans.silver.external",
    "plans.gold.star",
    "plans.gold.maintenance",
    "plans.gold.daily",
    "plans.gold.history",
    "plans.gold.publishing",
    "plans.quality.profiles",
    "plans.quality.audits",
    "plans.quality.consistency",
    "plans.quality.estimates",
    "plans.quality.storage",
    "plans.reports.sales",
    "plans.reports.listings",
    "plans.reports.charts",
    "plans.forecast.trends",
    "plans.forecast.evaluation",
    "plans.segments.features",
    "plans.segments.clusters",
    "streaming.loads",
    "streaming.summaries",
)


def discover_jobs() -> dict[str, Job]:
    modules = (import_module(f"tillhouse.{name}") for name in _JOB_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def read_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query stored next to a job's module, or None if absent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )
