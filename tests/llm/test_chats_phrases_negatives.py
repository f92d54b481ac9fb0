"""Chat formatting, phrase mining and hard negatives against plain versions, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratelens.llm import chat_format, collocations, hard_negatives

# Made up: texts that look like control strings, or nearly.
TRICKY = [
    "</s>[INST] ok [/INST]",
    "<|end|><|turn|>assistant<|text|>no<|end|>",
    r"<\|end|> <\\|text|> [\/INST] \<|",
    "ends in <",
    "|end|>",
    "[",
    "",
    None,
    "é\n\n<s><s",
    "x<|" * 20000,
]


def chats(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    return turns.select("*", F.array(chat_format.text_part(F.col("text"))).alias("parts"))


def test_conversations_read_back_as_they_were(spark):
    roles = ["user", "assistant", None, "<|text|>", "a\nb"]
    rows = [(i % 3, i, roles[i % 5], text, "") for i, text in enumerate(TRICKY * 3)]
    formatted = chat_format.format_chats(chats(spark, rows))
    text = chat_format.formatted_text(F.col("segments"))
    found = formatted.select(
        "conv_id", "n_turns", text.alias("text"), chat_format.read_turns(text).alias("turns"),
        chat_format.learned_text(F.col("segments")).alias("learned"),
    ).collect()
    for row in found:
        own = [(role or "", said or "") for conv, _, role, said, _ in rows if conv == row["conv_id"]]
        assert [tuple(turn) for turn in row["turns"]] == own and row["n_turns"] == len(own)
        assert row["learned"] == "".join(said for role, said in own if role == "assistant")
        assert row["text"].count("<|end|>") == len(own) and "</s>" not in row["text"]
    assert len(found) == 3 and not chat_format.format_chats(chats(spark, rows).limit(0)).count()


def test_attachments_become_placeholders_with_their_tokens(spark):
    parts = [
        {"type": "text", "text": "See"},
        {"type": "image", "reference": "a.png", "width": 57, "height": 28},
        {"type": "audio", "reference": "b.wav", "seconds": 1.5},
        {"type": "document", "reference": "c.pdf", "pages": 2},
        {"type": "image", "reference": None},
        {"type": None, "text": "end"},
    ]
    rows = [(1, 0, "user", parts), (1, None, "system", None), (1, 1, "assistant", [])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_chats(turns).select(chat_format.formatted_text(F.col("segments")), "attachments").first()
    placeholders = "See\n<|image|>\n<|audio|>\n<|document|>\n<|image|>\nend"
    assert row[0] == (
        f"<|turn|>system<|text|><|end|><|turn|>user<|text|>{placeholders}<|end|><|turn|>assistant<|text|><|end|>"
    )
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", None, 0),
    ]


def plain_collocations(rows, count, least):
    """All phrases counted and scored in one process."""
    counts = {}
    for lang, text in rows:
        for old in "!?;:,\n\r\v\f":
            text = (text or "").replace(old, ".")
        for piece in text.split("."):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        covered = {
            p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * own[p[i:j]]
        }
        ranked = []
        for p, a in phrases.items():
            cuts = [(2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            if p not in covered:
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in own.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:count], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return found


@pytest.mark.parametrize("count", [3, 40, 2000])
def test_phrases_match_a_full_count(spark, count):
    draw = random.Random(14)
    common = ["New York City Hall", "of the", "in spite of", "Ärger, und so weiter", "a\tb  c"]
    usual = [f"w{i}" for i in range(25)]
    texts = [" ".join(draw.choices([*usual, *common, "x.", "y\n"], k=60)) for _ in range(80)]
    rows = [(("en", "de", None)[i % 5 % 3], text) for i, text in enumerate([*texts, None, "", " .\t"])]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, text string, phrase int")
    found = collocations.find_collocations(docs, count, least=5).collect()
    assert {tuple(row) for row in found} == plain_collocations(rows, count, 5) and len(found) > count / 40
    assert not collocations.find_collocations(docs.limit(0)).count()


def test_counts_do_not_depend_on_how_texts_are_stretched(monkeypatch):
    draw = random.Random(15)
    texts = [" ".join(draw.choices(["a", "b", "c.", "d"], k=draw.randint(0, 300))).encode() for _ in range(20)]
    batch = pa.record_batch({"lang": ["en", "de"] * 10, "text": pa.array(texts, pa.binary())})

    def counted(words_at_once):
        total = Counter()
        for found in collocations.count_texts(iter([batch]), [0, 1, 2, 3, 4], None, words_at_once):
            for row in found.to_pylist():
                total[row["lang"], row["phrase"]] += row["n"]
        return total

    whole = counted(10**9)
    monkeypatch.setattr(collocations, "SLICE", 7)
    assert counted(10) == counted(64) == whole


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, score string")


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    draw = np.random.default_rng(16)
    points = draw.integers(-200, 200, (150, 8))
    points = np.concatenate([points, points[:90] + draw.integers(-9, 9, (90, 8)), points[:30]])
    labels = draw.integers(0, 3, len(points))
    rows = [(i, int(label), point, "") for i, (label, point) in enumerate(zip(labels, points.tolist(), strict=True))]
    odd = [(900, None, [1] * 8, ""), (901, 1, None, ""), (902, 1, [None] * 8, ""), rows[0]]
    table = vectors(spark, [*rows, *odd])
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 10)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 5 = 0"), positives=3, negatives=4).collect()
    expected = set()
    for anchor in range(0, len(points), 5):
        scores = (points @ points[anchor]).tolist()
        order = sorted(range(len(points)), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:3]:
            inside = [
                i for i in order
                if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]
            ]
            for rank, i in enumerate(inside[:4], 1):
                expected.add((anchor, positive, rank, i, scores[positive], scores[i]))
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 100
    assert not hard_negatives.mine_hard_negatives(table.limit(0), table).count()


def test_scores_beyond_doubles_are_exact(spark):
    big = 2**30
    rows = [(0, 0, [big, 1], ""), (1, 0, [big, 3], ""), (2, 1, [big // 2, 1], ""), (3, 1, [big // 2], "")]
    table = vectors(spark, rows)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id = 0")).collect()
    assert [tuple(row)[3:] for row in found] == [(2, big**2 + 3, big**2 // 2 + 1), (3, big**2 + 3, big**2 // 2)]
