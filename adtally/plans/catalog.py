"""Discover and run plans (predefined queries) by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import (
    areas,
    audience,
    campaigns,
    estimates,
    predictions,
    quality,
    storage,
    streams,
    traffic,
    words,
)
from adtally.sinks.publish import publishing

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    areas,
    audience,
    campaigns,
    estimates,
    predictions,
    quality,
    storage,
    streams,
    traffic,
    words,
)


def get_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in get_module_plans(module).items()
    }


def get_module_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in a plan module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_plan(
    spark: SparkSession, plan: str, data_dir: str, output: str, *, replace: bool = False
) -> None:
    """Run the named plan on a data directory and write the result as Parquet."""
    with publishing(spark, output, data_dir, replace) as staging_path:
        get_plans()[plan](spark, data_dir).write.parquet(staging_path)
