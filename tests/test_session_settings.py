"""Every job runs on the odd tables (nulls, repeats, damaged values) with ANSI mode off too.

The rest of the suite runs with Spark's default (ANSI on); this checks that no job relies on
either setting.
"""

from __future__ import annotations

import pytest

from ratelens.jobs import catalogue


@pytest.fixture()
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_all_jobs_run_without_ansi(ansi_off, odd_dir):
    failures = {}
    for name, job in catalogue().items():
        try:
            job(ansi_off, odd_dir).collect()
        except Exception as exc:
            failures[name] = str(exc)[:200]
    assert failures == {}
