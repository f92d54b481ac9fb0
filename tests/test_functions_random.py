"""Column functions against plain-Python versions of the same rules on generated odd text.

All inputs are made up for the test by a seeded generator.
"""

from __future__ import annotations

import json
import random
import re

from pyspark.sql import functions as F

from ratelens.functions import checkins as ck
from ratelens.functions.categories import canonical_categories, category_pieces
from ratelens.functions.hours import weekly_hours
from ratelens.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, sentiment_score, tokens

RNG = random.Random(20240601)
WORDS = list(POSITIVE_WORDS + NEGATIVE_WORDS) + ["goodness", "good_x", "not", "food", "x1", "Café"]
PIECES = [" ", "  ", "\t", "\n", ",", ".", "!", "'", '"', "-", "_", "é", "ß", "ö", "🍕", "{", "}", "0", "7"]


def random_text() -> str:
    parts = []
    for _ in range(RNG.randint(0, 12)):
        w = RNG.choice(WORDS)
        w = RNG.choice([w, w.upper(), w.capitalize()])
        parts.append(w)
        parts.append(RNG.choice(PIECES))
    return "".join(parts)


def python_score(text):
    if text is None:
        return 0
    tokens = re.split(r"[^a-z0-9_]+", text.lower())
    return sum(t in POSITIVE_WORDS for t in tokens) - sum(t in NEGATIVE_WORDS for t in tokens)


def test_sentiment_matches_plain_tokenising(spark):
    texts = [random_text() for _ in range(400)] + [None, "", "   "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(sentiment_score(F.col("t"))).collect()]
    assert got == [python_score(t) for t in texts]


def test_tokens_match_plain_tokenising(spark):
    texts = [random_text() for _ in range(300)] + ["", "   ", "...", "a_b9 Ünïcode x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [re.findall(r"[a-z0-9_]+", t.lower()) for t in texts]


def python_minutes(v):
    parts = v.split("-")
    if len(parts) != 2:
        return 0
    out = []
    for p in parts:
        hm = p.split(":")
        if len(hm) < 2:
            return 0
        try:
            out.append(int(hm[0]) * 60 + int(hm[1]))
        except ValueError:
            return 0
    return out[1] - out[0]


def random_range() -> str:
    choices = [
        lambda: f"{RNG.randint(0, 23)}:{RNG.randint(0, 59)}-{RNG.randint(0, 23)}:{RNG.randint(0, 59)}",
        lambda: f"{RNG.randint(0, 23)}:{RNG.randint(0, 59)}:00-{RNG.randint(0, 23)}:{RNG.randint(0, 59)}",
        lambda: "closed",
        lambda: "",
        lambda: f"{RNG.randint(0, 23)}-{RNG.randint(0, 23)}",
        lambda: "x:y-z:w",
        lambda: f"{RNG.randint(0, 23)}:0-",
        lambda: "9:00-17:00-18:00",
    ]
    return RNG.choice(choices)()


def test_weekly_hours_matches_plain_parsing(spark):
    maps = [{f"d{i}": random_range() for i in range(RNG.randint(0, 7))} for _ in range(300)]
    df = spark.createDataFrame([(m,) for m in maps], "h map<string,string>")
    got = [r[0] for r in df.select(weekly_hours(F.col("h"))).collect()]
    want = [sum(python_minutes(v) for v in m.values()) / 60.0 for m in maps]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, want))


def random_categories():
    names = ["Food", "food", "Cafes", "Bars", " Pubs ", "Tea & Coffee", "", "  ", "Crêperies"]
    picked = [RNG.choice(names) for _ in range(RNG.randint(0, 5))]
    style = RNG.randint(0, 3)
    if style == 0:
        return json.dumps(picked)
    if style == 1:
        return ", ".join(picked)
    if style == 2:
        return ";".join(picked)
    return None


def python_pieces(text, seps=",;"):
    if text is None:
        return []
    if text.lstrip().startswith("["):
        try:
            raw = json.loads(text)
        except ValueError:
            raw = re.split(f"[{seps}]", text)
    else:
        raw = re.split(f"[{seps}]", text)
    return [p.strip() for p in raw if p is not None and p.strip() != ""]


def python_canonical(text):
    if text is None:
        return None
    raw = json.loads(text) if text.lstrip().startswith("[") else text.split(",")
    return ", ".join(sorted(p.strip() for p in raw))


def test_category_rules_match_plain_parsing(spark):
    cats = [random_categories() for _ in range(300)]
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    got = df.select(category_pieces(F.col("c")), canonical_categories(F.col("c"))).collect()
    assert [r[0] for r in got] == [python_pieces(c) for c in cats]
    assert [r[1] for r in got] == [python_canonical(c) for c in cats]


def random_checkin():
    pieces = []
    for _ in range(RNG.randint(0, 6)):
        kind = RNG.randint(0, 3)
        if kind == 0:
            pieces.append(f"20{RNG.randint(10, 21)}-0{RNG.randint(1, 9)}-1{RNG.randint(0, 9)} {RNG.randint(0, 23):02d}:{RNG.randint(0, 59):02d}:00")
        elif kind == 1:
            pieces.append(f"2016-0{RNG.randint(1, 9)}-01")
        elif kind == 2:
            pieces.append("")
        else:
            pieces.append(" ")
    sep = RNG.choice([", ", ","])
    text = sep.join(pieces) + RNG.choice(["", ",", ",,"])
    return RNG.choice([text, None]) if RNG.random() < 0.1 else text


def python_counts(date):
    if date is None:
        return 0, 0, 0
    visits = sum(p.strip() != "" for p in date.split(","))
    tokens = 0 if re.fullmatch(",+", date) else len(date.rstrip(",").split(","))
    records = 1 if date.split(",")[0].strip() != "" else 0
    return visits, tokens, records


def python_hours(date):
    if date is None:
        return []
    out = []
    for p in date.split(","):
        parts = p.strip().split(" ")
        if len(parts) >= 2:
            out.append(parts[1].split(":")[0])
    return out


def test_checkin_rules_match_plain_parsing(spark):
    dates = [random_checkin() for _ in range(300)]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    d = F.col("d")
    got = df.select(
        ck.visit_count(d), ck.token_count(d), ck.record_count(d),
        F.filter(F.transform(ck.pieces(d), lambda p: ck.visit_hour(p)), lambda h: h.isNotNull()),
    ).collect()
    assert [tuple(r)[:3] for r in got] == [python_counts(x) for x in dates]
    assert [list(r[3] or []) for r in got] == [python_hours(x) for x in dates]
