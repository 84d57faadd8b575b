"""Discover jobs and live views and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame

from postflow import plans
from postflow.streaming import views
from postflow.streaming.views.base import LiveView


def _iter_public_members() -> Iterator[tuple[str, Any]]:
    for package in (plans, views):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if getattr(
                    member, "__module__", None
                ) == module.name and not name.startswith("_"):
                    yield name, member


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_live_views() -> dict[str, type[LiveView]]:
    return {
        name: member
        for name, member in _iter_public_members()
        if inspect.isclass(member)
        and issubclass(member, LiveView)
        and member is not LiveView
    }
