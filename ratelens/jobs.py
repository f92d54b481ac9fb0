"""Catalogue of runnable jobs: every public ``(spark, base_dir)`` function of ``ratelens.plans``."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import ratelens.plans as plans

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Job name -> function, for every public function defined in a ``ratelens.plans`` module."""
    found: dict[str, Job] = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        if not mod.ispkg:
            module = importlib.import_module(f"{plans.__name__}.{mod.name}")
            for name, fn in vars(module).items():
                if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                    found[name] = fn
    return dict(sorted(found.items()))
