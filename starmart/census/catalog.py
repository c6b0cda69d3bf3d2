"""Discover census jobs and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from starmart import census


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir)`` functions in the subpackages, in discovery order."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(census.__path__, f"{census.__name__}."):
        if module.name.rpartition(".")[0] == census.__name__:
            continue
        for name, member in vars(importlib.import_module(module.name)).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = member
    return jobs_by_name


def load_sql_statements() -> dict[str, str]:
    """Return the DuckDB statements keyed by file stem. They query the tables as views."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
