"""Similar texts and vectors, archives, pages and mixes against brute force and by hand."""

from __future__ import annotations

import gzip
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import jaccard, mixing, vectors, warc
from tidewater.llm.components import components


def least_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (1, 0)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three four", "é a b c d e"]
    for _ in range(6):
        base = [word() for _ in range(rng.randrange(30, 90))] + passage
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("mark", F.lit("x")).repartition(4)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = least_reachable(range(len(sets)), pairs)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root.values())) < len(texts) - 20
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_pages_of_one_template_equal_brute_force(spark):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(120)]
    texts = []
    for i in range(90):
        own = [f"o{i if i % 3 else 0}x{k}" for k in range(rng.choice((8, 16, 17, 18, 30)))]
        at = rng.choice((0, 60, 120))
        texts.append(" ".join(template[:at] + own + template[at:]))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    links = [(i, j) for i in range(90) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    found = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert links and {r.doc_id: r.component_id for r in found} == least_reachable(range(90), links)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(25, 16))
    rows = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.1, 0.3, 0.4)]).astype("f4")
    data = [(i, r.tolist(), "x") for i, r in enumerate(rows)] + [(100, rows[3].tolist(), "x"), (101, None, "x"), (102, [0.0] * 16, "x"),
                                                              (103, [float("nan")] * 16, "x"), (104, [1.0], "x"), (105, [None] * 16, "x")]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, mark string")
    sound = np.concatenate([rows, rows[3:4]]).astype(float)
    sound /= np.linalg.norm(sound, axis=1, keepdims=True)
    links = np.argwhere(np.triu(sound @ sound.T >= 0.9, 1))
    root = least_reachable(range(106), [tuple(map(int, p)) for p in links])
    count = np.bincount(links.ravel(), minlength=106)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
             vectors.near_duplicates(table, cell_size=10, spread=float("inf")).collect()}
    assert found == {i: (int(count[i]), root[i], root[i] == i) for i in range(106)}
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_no_link_along_strong_directions_is_missed(spark):
    rng = np.random.default_rng(5)
    strength = np.array([4, 3, 2, 2] + [0.3] * 44)
    groups = [(rng.normal(size=(n, k)) * strength[:k]).astype("f4") for n, k in ((3500, 48), (1500, 40), (30, 8))]
    data = [(i, row.tolist()) for i, row in enumerate(row for rows in groups for row in rows)]
    count = []
    for rows in groups:
        sound = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
        count += ((sound @ sound.T >= 0.9).sum(axis=1) - 1).tolist()
    found = vectors.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(count))


def test_vectors_are_copied_once_for_each_region_they_visit(spark, monkeypatch):
    for name, n in (("FEWEST", 60), ("NUMBERS", 1), ("BLOCK", 16)):
        monkeypatch.setattr(vectors, name, n)
    rng = np.random.default_rng(8)
    # 150 near copies of one vector fill a cell that is larger than a region
    rows = np.concatenate([rng.normal(size=(400, 24)), rng.normal(size=24) + rng.normal(size=(150, 24)) * 0.1]).astype("f4")
    table = spark.createDataFrame([(i, 1, row.tolist()) for i, row in enumerate(rows)], "mark long, copies long, embedding array<float>")
    centres = {24: vectors.spherical_kmeans(rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True), 30)}
    placed = vectors.into_cells(table, centres, 0.9, float("inf")).select("mark", "region", "cells").collect()
    assert len({(r.mark, r.region) for r in placed}) == len(placed) < sum(len(r.cells) for r in placed)
    sound = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    found = vectors.near_duplicates(table, cell_size=20, id_col="mark").collect()
    assert {r.mark: r.n_links for r in found} == dict(enumerate(((sound @ sound.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_archives_return_what_was_written(spark):
    long = "<p>é" + "x" * 300_000
    pages = [(5, "http://a/\r\nX: 1", long), (2, None, long), (9, "u", "short"), (8, "u", "short"), (7, "u", None), (2, "u", long), (None, "u", "y" * 200)]
    found = warc.round_trip(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 200, "response", None), (2, 300_005, "response", None), (2, 300_005, "response", None), (5, 300_005, "revisit", 2),
        (7, 0, "response", None), (8, 5, "response", None), (9, 5, "response", None)]
    assert warc.round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_changed_payload_is_noticed():
    good = warc.record(1, "u", b"hello", warc.hashlib.sha256(b"hello").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert next(warc.read_records(io.BytesIO(good + good), payloads=True))[2] == b"hello"
    bad = gzip.compress(gzip.decompress(good).replace(b"hello", b"hullo"))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(bad)))
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-20])))


def test_shortages_go_to_siblings_before_ancestors(spark):
    # Of 1000 tokens, domain a should get half. Its small source has 100, so its sibling takes the rest.
    docs = [(i, d, s, 10) for i, (d, s) in enumerate([("a", "small")] * 10 + [("a", "big")] * 90 + [("b", None)] * 100)]
    table = spark.createDataFrame(docs, "doc_id long, domain string, source string, words int").repartition(4)
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    weights = {"domain": {"a": 1, "b": 1}, "source": {"small": 3, "big": 1}}
    take = lambda **o: mixing.mix(table, levels, F.col("words").cast("long"), weights, **o)
    sums = {(r.leaf.domain, r.leaf.source): r.n for r in take(budget_share=0.5, max_epochs=1).groupBy("leaf").agg(F.sum("tokens").alias("n")).collect()}
    assert sums == {("a", "small"): 100, ("a", "big"): 400, ("b", None): 500}
    first, again = (sorted((r.doc_id, r.epoch) for r in take(budget_share=1.5, max_epochs=2).collect()) for _ in range(2))
    assert first == again and max(e for _, e in first) == 2 and len({i for i, _ in first}) == 200
    assert take().limit(0).count() == 0 and mixing.mix(table.limit(0), levels, F.col("words").cast("long"), weights).count() == 0


def test_unnamed_languages_do_not_displace_named_ones(spark):
    sizes = {"en": 330, "de": 90, "fr": 90, "es": 90, None: 200, "it": 100}
    docs = spark.createDataFrame([(lang,) for lang, n in sizes.items() for _ in range(n)], "lang string").coalesce(1).withColumn(
        "doc_id", F.monotonically_increasing_id())
    levels = {"domain": F.lit("short-form"), "lang": F.col("lang")}
    taken = mixing.mix(docs, levels, F.lit(10).cast("long"), mixing.TARGETS)
    assert {r.lang: r.n for r in taken.groupBy("lang").agg(F.count("*").alias("n")).collect()} == sizes
    assert taken.select("doc_id").distinct().count() == 900
