"""Raw JSON-lines parsing: typed fields, quarantine reasons and record routing.

Every line below is made up for the test; several are deliberately damaged.
"""

from __future__ import annotations

from ratelens.sources import feed

LINES = [
    (1, "business.json", '{"business_id": "b1", "name": "Cafe", "stars": "4.5", "categories": ["A", "B"], "hours": {"monday": "9-17"}}'),
    (2, "business.json", '  {"business_id": "b2", "stars": "many", "categories": " A , ,B ", "extra": {"x": [1, {"y": null}]}}  '),
    (3, "business.json", '{"business_id": "b3", "name": null, "stars": 3, "categories": null, "hours": null}'),
    (4, "business.json", '{"business_id": "", "name": "x"}'),
    (5, "business.json", '{"name": "no id"}'),
    (6, "business.json", '{"business_id": 7, "name": "numeric id"}'),
    (7, "business.json", '{"business_id": "b7", "name": "Trunc'),
    (8, "business.json", "   "),
    (9, "business.json", "null"),
    (10, "business.json", "[]"),
    (11, "business.json", "not json at all"),
    (12, "business.json", '{"business_id": "b12"} {"business_id": "b13"}'),
    (13, "review.json", '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": "5", "text": "caf\\u00e9 \\ud83c\\udf55 ok", "date": "2016-01-01"}'),
    (14, "review.json", '{"business_id": "b1", "name": "misfiled business"}'),
    (15, "user.json", '{"user_id": "u1", "name": "A|B", "compliment_hot": "3", "compliment_more": "x", "compliment_profile": 2}'),
    (16, "checkin.json", '{"business_id": "b1", "date": "2016-01-01 10:00:00, 2016-01-02"}'),
    (17, "checkin.json", "{}"),
    (18, "user.json", '{"business_id": "b1", "date": "x"}'),
    (19, "review.json", '{"user_id": "u5"}'),
]


def feed_df(spark):
    return spark.createDataFrame(LINES, "line_id long, file string, line string")


def test_malformed_reasons(spark):
    got = {r.line_id: r.reason for r in feed.malformed_lines(feed_df(spark)).collect()}
    assert got == {
        4: "missing_id", 5: "missing_id", 6: "missing_id", 7: "not_object", 8: "blank",
        9: "not_object", 10: "not_object", 11: "not_object", 12: "not_object",
        14: "missing_id", 17: "missing_id", 18: "missing_id", 19: "missing_id",
    }


def test_typed_businesses(spark):
    typed, quarantine = feed.ingest(feed_df(spark), "business.json")
    got = {r.line_id: r for r in typed.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].stars == 4.5 and got[1].categories == ["A", "B"] and got[1].hours == {"monday": "9-17"}
    assert got[2].stars is None and got[2].categories == ["A", "B"] and got[2].name is None
    assert got[3].stars == 3.0 and got[3].categories is None and got[3].hours is None
    assert sorted(r.line_id for r in quarantine.collect()) == [4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_typed_reviews_users_checkins(spark):
    reviews, _ = feed.ingest(feed_df(spark), "review.json")
    (r,) = reviews.collect()
    assert (r.review_id, r.stars, r.text) == ("r1", 5.0, "café 🍕 ok")
    users, _ = feed.ingest(feed_df(spark), "user.json")
    (u,) = users.collect()
    assert (u.name, u.compliment_hot, u.compliment_more, u.compliment_profile) == ("A|B", 3, None, 2)
    checkins, _ = feed.ingest(feed_df(spark), "checkin.json")
    assert [c.date for c in checkins.collect()] == ["2016-01-01 10:00:00, 2016-01-02"]


def test_routing(spark):
    got = {r.line_id: (r.kind, r.misfiled) for r in feed.route_records(feed_df(spark)).collect()}
    assert got[1] == ("business", False)
    assert got[3] == ("business", False)
    assert got[2] == ("other", False)
    assert got[14] == ("business", True)
    assert got[18] == ("checkin", True)
    assert got[19] == ("user", True)
    assert got[7] == ("invalid", False)
    assert got[17] == ("other", False)


def test_read_json_lines_from_files(spark, scratch):
    import os

    biz = os.path.join(scratch, "business.json")
    rev = os.path.join(scratch, "review.json")
    spark.createDataFrame([(LINES[0][2],), (LINES[6][2],)], "value string").coalesce(1).write.text(biz)
    spark.createDataFrame([(LINES[12][2],)], "value string").coalesce(1).write.text(rev)
    raw = feed.read_json_lines(spark, {"business.json": biz, "review.json": rev})
    assert raw.select("line_id").distinct().count() == 3
    typed, quarantine = feed.ingest(raw, "business.json")
    assert [r.business_id for r in typed.collect()] == ["b1"]
    assert [r.reason for r in quarantine.collect()] == ["not_object"]


def test_text_after_the_object_and_repeated_keys_are_damage(spark):
    lines = ['{"user_id": "u"}]', '{"user_id": "u"}] words', '{"user_id": "u"}, "x"', '{"user_id": "u", "user_id": "v"}', '{"user_id": "u"}']
    rows = [(i, "user.json", line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file string, line string")
    assert {r.line_id: r.reason for r in feed.malformed_lines(df).collect()} == dict.fromkeys(range(4), "not_object")
    assert [r.line_id for r in feed.route_records(df).where("kind = 'invalid'").orderBy("line_id").collect()] == [0, 1, 2, 3]
    typed, _ = feed.ingest(df, "user.json")
    assert [r.user_id for r in typed.collect()] == ["u"]


def test_values_of_another_type_are_null(spark):
    stars = {"true": None, '"NaN"': None, '"4.5d"': None, "[4]": None, '"-3"': -3.0, "4": 4.0, "2.25": 2.25}
    rows = [(i, "business.json", '{"business_id": "b", "name": {"a": 1}, "stars": %s}' % v) for i, v in enumerate(stars)]
    typed, _ = feed.ingest(spark.createDataFrame(rows, "line_id long, file string, line string"), "business.json")
    got = {r.line_id: r for r in typed.collect()}
    assert [got[i].stars for i in sorted(got)] == list(stars.values())
    assert all(r.name is None for r in got.values())

    whole = {"2.7": None, '"3.0"': 3, "true": None, "12": 12, '"x"': None, "null": None}
    rows = [(i, "user.json", '{"user_id": "u", "compliment_hot": %s}' % v) for i, v in enumerate(whole)]
    typed, _ = feed.ingest(spark.createDataFrame(rows, "line_id long, file string, line string"), "user.json")
    assert [r.compliment_hot for r in typed.orderBy("line_id").collect()] == list(whole.values())
