"""Analyst SQL, report series, opening hours and regression on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from ratelens.operators.regression import least_squares
from ratelens.operators.reports import preview_report
from ratelens.plans import checkins, reports, users
from ratelens.sources.sql import sql_over


def test_queries_see_tables_by_name_and_leave_no_views(spark):
    spark.range(3).createOrReplaceTempView("markets")
    table = spark.range(10)
    query = "WITH big AS (SELECT * FROM markets WHERE id > 6) SELECT count(*) AS n FROM big; -- how many"
    assert sql_over(spark, query.split(" --")[0], markets=table).collect()[0]["n"] == 3
    assert sql_over(spark, "SELECT id FROM markets ORDER BY id DESC LIMIT 2 -- top", markets=table).collect() == [(9,), (8,)]
    assert [t.name for t in spark.catalog.listTables() if t.isTemporary and "markets" in t.name] == ["markets"]
    assert spark.table("markets").count() == 3
    spark.catalog.dropTempView("markets")


def test_any_question_over_the_results(spark, sf0001):
    found = reports.market_star_mix_sql(spark, sf0001, "SELECT max(total_reviews) AS most FROM market_summary")
    assert found.columns == ["most"] and found.first()["most"] > 0


def test_series_hold_every_report_in_order(spark, sf0001):
    series = reports.report_series(spark, sf0001)
    rows = series.collect()
    assert [r[:2] for r in rows] == sorted(r[:2] for r in rows) and len({r["report"] for r in rows}) == 16
    by_hour = [(r["label"], r["value"]) for r in rows if r["report"] == "checkins_by_hour"]
    assert by_hour == sorted(map(tuple, checkins.checkins_by_hour(spark, sf0001).collect()))
    top = sorted(map(tuple, users.top_reviewers(spark, sf0001).collect()))
    shown = preview_report(series, "top_reviewers", 3).collect()
    assert [(r["position"], r["label"], r["value"]) for r in shown] == [(rank, name, n) for rank, _, name, n in top[:3]]


def test_least_squares_match_the_textbook(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(40, 3)) * [1, 1000, 0.01] + [5, -3000, 2]
    y = 3 + x @ [0.5, 0.002, -7] + draw.normal(size=40)
    table = spark.createDataFrame(np.column_stack([y, x]).tolist(), "y double, a double, b double, c double")
    odd = spark.createDataFrame([(None, 1.0, 1.0, 1.0), (1.0, None, 1.0, 1.0)], table.schema)
    design = np.column_stack([np.ones(40), x])
    coefficients = np.linalg.solve(design.T @ design, design.T @ y)
    noise = ((y - design @ coefficients) ** 2).sum() / 36
    errors = np.sqrt(noise * np.diag(np.linalg.inv(design.T @ design)))
    found = {r["term"]: r for r in least_squares(table.union(odd), "y", ["a", "b", "c"]).collect()}
    for term, coefficient, error in zip(["intercept", "a", "b", "c"], coefficients, errors, strict=True):
        assert found[term]["coefficient"] == pytest.approx(coefficient, rel=1e-6)
        assert found[term]["std_error"] == pytest.approx(error, rel=1e-6) and found[term]["n"] == 40
    for unsolvable in (table.limit(4), table.selectExpr("y", "a", "2 * a + 1 b", "c"), table.selectExpr("y", "a", "1D b", "c"), table.limit(0)):
        rows = least_squares(unsolvable, "y", ["a", "b", "c"]).collect()
        assert len(rows) == 4 and all(r["coefficient"] is None and r["std_error"] is None for r in rows)
