"""The training-data operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelens.llm import (
    html_text,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    packing,
    queries,
    repeated_passages,
    sharding,
    vector_dedup,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, word string"


def documents(spark, texts, langs=None):
    """Documents with extra columns whose names the operators also use inside."""
    rows = [
        (None if i == 3 else i, text, langs[i] if langs else None, "ab"[i % 2] if i % 7 else None, 0, "r", "w")
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def invented(seed: int, count: int, words: int = 60) -> list[str]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(1, words))) for _ in range(count)]


ODD = [None, "", " \t\n", "one", "one", "é À\n\nß", "x " * 30000]


def test_repeated_lines_stay_in_the_largest_document_only(spark):
    line = "The Same Licence Line In Very Many Documents"
    texts = [f"{text or ''}\n  {line.upper() if i % 2 else line} " for i, text in enumerate([*ODD, "end"])]
    got = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    kept = {row["doc_id"]: row for row in got}
    assert [i for i, row in kept.items() if line.lower() in row["text"].lower()] == [7]
    assert kept[0]["n_dropped"] == 1 and kept[0]["text"] == "" and kept[0]["row"] == "r"


def test_texts_without_repeated_lines_are_unchanged(spark):
    got = line_dedup.drop_repeated_lines(documents(spark, ODD)).select("text", "n_dropped").collect()
    assert Counter(r["text"] for r in got) == Counter(text or "" for text in ODD)
    assert not sum(r["n_dropped"] for r in got)


def test_similar_documents_form_the_groups_that_all_pairs_give(spark):
    texts = [*ODD, *invented(1, 60)]
    draw = random.Random(2)
    for text in invented(1, 60)[:40]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts += [" ".join(words), text.upper()]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    found = jaccard_join.near_duplicate_groups(documents(spark, texts), words=4, percent=85).collect()
    ids = [-(2**63) if i == 3 else i for i in range(len(texts))]
    expected = {ids[i]: min(ids[j] for j, h in enumerate(group) if h == g) for i, g in enumerate(group)}
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in found} == dict(zip(ids, map(len, sets), strict=True))


def test_segments_always_meet_for_similar_sets():
    draw = np.random.default_rng(3)
    for size in (6, 7, 12, 20, 50, 300, 2000):
        for _ in range(30):
            a = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
            lost = (100 - 85) * len(a) // 100
            b = draw.permutation(a)[lost:]
            assert np.intersect1d(jaccard_join.signatures(a, 85), jaccard_join.signatures(np.sort(b), 85)).size
            changed = np.unique(np.concatenate([b[len(b) // 15 :], draw.integers(0, 2**64, len(b) // 15, dtype=np.uint64)]))
            if 100 * np.intersect1d(b, changed).size >= 85 * np.union1d(b, changed).size:
                assert np.intersect1d(jaccard_join.signatures(np.sort(b), 85), jaccard_join.signatures(changed, 85)).size


def test_long_texts_that_share_a_passage_link_only_when_similar(spark):
    # Long texts are compared region by region: some here differ by just under the limit, some by just over it.
    passage, *own = (" ".join(invented(20 + k, 80)) for k in range(9))
    texts = [f"{passage} {text}" for text in own]
    for text in own[:4]:
        words = f"{passage} {text}".split()
        for share in (0.78, 0.83, 0.88):
            texts.append(" ".join(words[: int(share * len(words))]))
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in map(str.split, texts)]
    assert min(map(len, sets)) > 1024
    linked = {(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    group = list(range(len(texts)))
    for i, j in sorted(linked):
        group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group)) and 1 < len(set(group)) < len(texts)


def test_removed_passages_are_those_that_start_twice(spark):
    shared = invented(5, 1, 90)[0] * 3
    texts = [*ODD[:6], shared[:450], "é" + shared[20:400] + "ü", *invented(6, 8, 90), "ab" * 300]
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    expected = []
    for d in data:
        gone = {k + j for k in range(len(d) - 199) if seen[d[k : k + 200]] > 1 for j in range(200)}
        expected.append((len(d), len([k for k in gone if k - 1 not in gone]), bytes(b for k, b in enumerate(d) if k not in gone)))
    got = repeated_passages.drop_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r["n_bytes"], r["n_spans"], bytes(r["kept"])) for r in got) == sorted(expected)


def test_mixing_follows_target_weights_and_repeats_itself(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("abcde").alias("text"), F.expr("if(id % 10 = 0, 'rare', 'usual')").alias("source")
    )
    mixed = mixing.mix_sources(docs, {"rare": 1, "usual": 1})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["rare"] - 2000) < 300 and abs(sizes["usual"] - 2000) < 300
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, {"rare": 1, "usual": 1}).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(documents(spark, ODD)).columns == [*documents(spark, ODD).columns, "copy"]


def test_packing_restores_every_document(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    texts = [*ODD, "a  b \n c", "a\n \nb <|endoftext|> c", *invented(4, 40)]
    with open(path) as file:
        pieces = packing.pack_documents(documents(spark, texts), file.read(), capacity=128).collect()
    whole, sequences = {}, {}
    for piece in sorted(pieces, key=lambda p: (p["doc_id"] is not None, p["doc_id"], p["piece"])):
        assert piece["start"] == len(whole.get(piece["doc_id"], b"")) // 4
        whole[piece["doc_id"]] = whole.get(piece["doc_id"], b"") + piece["ids"]
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(whole[None if i == 3 else i], dtype="<u4").tolist() == ids
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128


def test_tokenizer_keeps_nothing_of_the_words_it_has_seen():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json")) as file:
        tokenizer = packing.tokenizer_of(file.read())
    tracemalloc.start()
    for start in range(0, 50_000, 100):
        tokenizer.encode(" ".join(f"word{i}" for i in range(start, start + 100)))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1_000_000


def test_pieces_of_one_length_that_a_task_sorts_fit_in_memory():
    assert packing.RANKED_TOGETHER * 2048 * 4 <= 64 << 20


def test_packing_plans_use_every_piece_and_few_sequences():
    draw = random.Random(8)
    for _ in range(50):
        lengths = Counter(draw.randint(1, 50) for _ in range(draw.randint(0, 200)))
        plan, used = packing.combine(lengths, 50), Counter()
        for combination, times in plan:
            assert sum(combination) <= 50
            for length in combination:
                used[length] += times
        total = sum(n * length for length, n in lengths.items())
        assert used == lengths and sum(times for _, times in plan) <= 1.25 * total / 50 + 1


def test_languages_of_unseen_texts(spark):
    english, german = "the of and that with this from".split(), "der und das nicht eine sich auch".split()
    draw = random.Random(9)
    texts = [" ".join(draw.choices((english, german)[i % 2], k=12)) for i in range(120)]
    teach = documents(spark, texts[:60], ["en", "de"] * 30)
    prototypes = language_id.language_prototypes(teach)
    asked = documents(spark, [*texts[60:], None, "", "12 34"])
    found = [r["lang_pred"] for r in language_id.identify_languages(asked, prototypes).collect()]
    assert found == ["en", "de"] * 30 + ["und"] * 3
    nothing = language_id.identify_languages(asked, prototypes.limit(0)).select("lang_pred").distinct()
    assert [r[0] for r in nothing.collect()] == ["und"]


def test_copies_neither_hide_nor_outweigh_a_language(spark):
    texts = ["the of and that", "with this from", "der und das nicht", "eine sich auch"]
    once = documents(spark, texts, ["en", "en", "de", "de"]).select("text", "lang")
    copied = once.join(spark.range(400), (F.col("id") == 0) | (F.col("text") != texts[1]))
    expected, found = (
        {r["lang"]: r["prototype"] for r in language_id.language_prototypes(rows, 5).collect()} for rows in (once, copied)
    )
    assert found.keys() == {"en", "de"} and all(np.allclose(found[lang], expected[lang]) for lang in found)


def vector_rows(spark):
    draw = np.random.default_rng(10)
    rows = draw.standard_normal((150, 16))
    rows = np.concatenate([rows, rows[:50] + draw.standard_normal((50, 16)) * 0.3, rows[:20] * 2])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    table = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])]
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return spark.createDataFrame(table, "vec_id long, embedding array<double>"), units @ units.T


def test_close_vectors_link_as_in_all_pairs(spark):
    vectors, cosines = vector_rows(spark)
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    links = (cosines >= 0.9).sum(axis=1) - 1
    assert [found[i]["n_links"] for i in range(len(found))] == [*links, 0, 0, 0, 0]
    assert all(found[i]["kept"] for i in range(len(links), len(found)))


def test_no_link_at_the_threshold_is_lost_among_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 20)
    draw = np.random.default_rng(12)
    first, other = draw.standard_normal((2, 1500, 16))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    rows = np.concatenate([first, 0.901 * first + (1 - 0.901**2) ** 0.5 * other])
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert [found[i] for i in range(3000)] == ((rows @ rows.T >= 0.9).sum(axis=1) - 1).tolist()


def test_nearest_vectors_match_a_full_search(spark):
    vectors, cosines = vector_rows(spark)
    found = vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), share=1.0).collect()
    np.fill_diagonal(cosines, -2)
    for query in range(0, len(cosines), 10):
        best = np.lexsort((np.arange(len(cosines)), -cosines[query].round(12)))[:5].tolist()
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def test_small_and_repetitive_tables_give_all_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(13)
    for size in (4, 5, 6):
        few = spark.createDataFrame(list(enumerate(draw.standard_normal((size, 16)).tolist())), "vec_id long, embedding array<double>")
        assert vector_search.nearest_neighbours(few, few).count() == size * min(5, size - 1)
    monkeypatch.setattr(vector_search, "SAMPLED_VECTORS", 10)
    copies = spark.range(1000).selectExpr("id vec_id", "array(1D, id % 2, 0D, 1D) embedding")
    assert vector_search.nearest_neighbours(copies, copies.where("vec_id < 10")).count() == 50


def test_shards_hold_every_document_within_the_limit(spark, scratch):
    docs = documents(spark, [*ODD, *invented(11, 200)])
    rows = sharding.shard_documents(docs, 5000).collect()
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["n_bytes"]
    assert len(rows) == docs.count() and all(sizes[r["shard"]] == r["shard_bytes"] for r in rows)
    assert [s for s in sizes.values() if s > 5000] == [60000]
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    sharding.write_shards(docs, 5000, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == docs.count()


def test_sharding_job_writes_every_document(spark, odd_dir, monkeypatch, scratch):
    monkeypatch.setattr(queries, "new_output_dir", lambda _spark, name: f"{scratch}/{name}", raising=False)
    rows = queries.document_shards(spark, odd_dir).collect()
    written = spark.read.parquet(f"{scratch}/shards")
    assert len(rows) == written.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert sum(r["n_bytes"] for r in rows) == written.agg(F.sum(F.octet_length("text"))).first()[0]


def test_article_text_without_the_rest_of_the_page():
    page = """<html><body class="has-sidebar"><nav><a href=/>Home</a></nav><div class="cookie-notice">We use it</div>
    <article><h1>A &amp; B</h1><p>One,  two
    <b>three</b><br>four<p>Five</article><div id="comments"><p>Nice, very, very nice</p></div><footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\nOne, two three four\nFive"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain", "<script>x")] == ["", "", "", "plain", ""]
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_headings_and_short_text_beside_the_longest_part_stay():
    long = "<p>" + "Many words, and more of them. " * 9
    links = "<div><a href=/a>One</a> | <a href=/b>Two</a></div>"
    page = f"<div><h1>Title</h1><p>Lead</p>{links}Loose<div>{long * 10}</div><section><h2>Next</h2><p>Short</section></div>"
    text = ["Many words, and more of them. " * 9] * 10
    expected = "\n".join(["Title", "Lead", "Loose", *(t.strip() for t in text), "Next", "Short"])
    assert html_text.main_text(page) == expected
    assert html_text.main_text(f"<body><div>{links}</div><div>{page}</div></body>") == expected
    for holder in ("article", "div"):
        page = f'<div class="header">Site</div><{holder}><div class="post-header"><h1>Title</h1></div><div>{long}</div></{holder}>'
        assert html_text.main_text(page) == f"Title\n{text[0].strip()}"
    assert html_text.main_text(f"<main><h1>Title</h1><article>{long}</article></main>") == f"Title\n{text[0].strip()}"
    assert html_text.main_text(f"<body><div>Buy</div><article>{long}</article></body>") == text[0].strip()


def test_large_rates_repeat_a_document_as_often_as_the_mean_says(spark):
    rates = spark.createDataFrame([("a", 1e6), ("b", 0.5), ("c", 0.0)], "rate_source string, rate double")
    rows = {r["rate_source"]: r for r in mixing.poisson_steps(rates).collect()}
    middle = rows["a"]["first"] + sum(total <= 0.5 for total in rows["a"]["steps"])
    assert rows.keys() == {"a", "b"} and abs(middle - 1e6) < 2 and len(rows["a"]["steps"]) < 30000
    assert rows["b"]["first"] == 0 and np.allclose(rows["b"]["steps"][:2], [np.exp(-0.5), 1.5 * np.exp(-0.5)])


def test_shards_replace_a_column_of_their_name(spark, scratch):
    docs = documents(spark, invented(15, 50)).withColumn("shard", F.lit("old"))
    sharding.write_shards(docs, 2000, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.count() == 50 and not written.where("shard = 'old'").count()
    assert written.select("shard").distinct().count() > 1


def test_repeated_lines_match_a_plain_count(spark):
    draw = random.Random(17)
    lines = [f"  Line number {i} of those That may repeat, or not \t"[: draw.choice([30, 60])] for i in range(40)]
    texts = ["\n".join(draw.choices([*lines, "", "short", lines[0].upper()], k=draw.randint(0, 9))) for _ in range(60)]
    texts = [*ODD, *texts]
    ids = [-1 if i == 3 else i for i in range(len(texts))]  # a null id ranks below all others

    def key(line):
        return line.strip(" \t\n\v\f\r").lower()

    holders = {}
    for i, text in zip(ids, texts, strict=True):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    expected = []
    for i, text in zip(ids, texts, strict=True):
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        expected.append((len(own), len(own) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_repeated_lines(documents(spark, texts)).select("n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, found)) == sorted(expected) and sum(n for _, n, _ in expected) > 20
