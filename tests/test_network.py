"""Iterative jobs against exact solutions on small tables made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratelens.operators.effects import fair_business_ratings
from ratelens.operators.influence import reviewer_influence


@pytest.mark.parametrize("penalty", [0.2, 5.0])
def test_fair_ratings_match_the_exact_solution(spark, penalty):
    draw = random.Random(1)
    rows = [(f"u{draw.randrange(12)}", f"b{min(draw.randrange(20), 7)}", draw.randint(1, 10) / 2) for _ in range(300)]
    rows += rows[:5]
    odd = [(None, "b1", 1.0), ("u1", "b1", None), ("u1", "gone", 1.0), ("u1", None, 1.0)]
    businesses = spark.createDataFrame([(f"b{i}",) for i in [*range(9), 1]], "business_id string")
    reviews = spark.createDataFrame([*rows, *odd], "user_id string, business_id string, stars double")

    columns = sorted({b for _, b, _ in rows}) + sorted({u for u, _, _ in rows})
    design = np.zeros((len(rows), len(columns)))
    for i, (user, business, _) in enumerate(rows):
        design[i, [columns.index(user), columns.index(business)]] = 1
    stars = np.array([s for *_, s in rows])
    effects = np.linalg.solve(design.T @ design + penalty * np.eye(len(columns)), design.T @ (stars - stars.mean()))

    found = {r["business_id"]: r for r in fair_business_ratings(businesses, reviews, penalty).collect()}
    assert sorted(found) == columns[:8]
    for business, effect in zip(columns[:8], effects, strict=False):
        own = [s for _, b, s in rows if b == business]
        assert found[business]["rated_reviews"] == len(own)
        assert found[business]["avg_stars"] == pytest.approx(np.mean(own))
        assert found[business]["fair_stars"] == pytest.approx(stars.mean() + effect, abs=0.001)
    assert not fair_business_ratings(businesses, reviews.limit(0)).count()


def test_influence_matches_the_exact_solution(spark):
    friends = {
        "a": "b, c, b, a, nobody", "b": "c", "c": "None", "d": "a,b , c", "e": "", "f": "e", "g": "f", "h": "a",
    }
    people = sorted(friends)
    links = {p: sorted({f.strip() for f in friends[p].split(",")} & set(people) - {p}) for p in people}
    n = len(people)
    passes = np.zeros((n, n))
    for i, person in enumerate(people):
        for friend in people:
            share = 1 / len(links[person]) if friend in links[person] else 0
            passes[people.index(friend), i] = share if links[person] else 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))

    table = spark.createDataFrame([*friends.items(), ("a", friends["a"])], "user_id string, friends string")
    found = {r["user_id"]: r for r in reviewer_influence(table).collect()}
    assert sorted(found) == people and sum(r["influence"] for r in found.values()) == pytest.approx(1)
    for person, value in zip(people, exact, strict=True):
        listed_by = sum(person in own for own in links.values())
        assert (found[person]["friends"], found[person]["listed_by"]) == (len(links[person]), listed_by)
        assert found[person]["influence"] == pytest.approx(value, rel=0.001)
    assert len({found[p]["influence"] for p in ("d", "g", "h")}) == 1
    assert not reviewer_influence(table.limit(0)).count()
