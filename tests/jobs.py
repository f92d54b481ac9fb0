"""Lookup of runnable jobs by name (the library's job catalogue)."""

from __future__ import annotations

from ratelens.jobs import catalogue


def all_jobs() -> dict:
    return catalogue()
