"""Physical-plan checks: native expressions only, pruned scans and pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from ratelens.operators import categories, checkins, profiles, users

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def review_read_schema(text: str) -> str:
    """ReadSchema of the reviews scan (the one that reads review_id or stars)."""
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    hits = [s for s in schemas if "stars" in s or "review_id" in s or "useful" in s]
    return " ".join(hits)


def test_no_job_evaluates_python(spark, sf0001):
    from ratelens.jobs import catalogue

    offenders = []
    for name, job in catalogue().items():
        text = plan_text(job(spark, sf0001))
        if any(node in text for node in PYTHON_NODES):
            offenders.append(name)
    assert offenders == []
