"""Ranked search, hard negatives and learned quality against plain Python."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import hyperplane_tree, max_sketches, pair_ranking
from fleetscope.llm.hyperplane_tree import mine_hard_negatives
from fleetscope.llm.jobs import document_quality, search_benchmark_items
from fleetscope.llm.max_sketches import rank_documents
from fleetscope.llm.pair_ranking import fit_quality, score_quality
from fleetscope.llm.search_sql import BENCHMARK_SEARCH_SQL
from fleetscope.sources.tables import read_table
from tests.frames import duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, total = len(counts), sum(n for _, _, n in counts)
    found = []
    for item, text in items:
        query = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, c, n in counts:
            m = 25 + 75 * n * n_docs // total
            score = 0
            for term, times in query.items():
                if term in c:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in o for _, o, _ in counts) + 1)))
                    score += times * w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoin", k=rng.randint(1, 4))) for _ in range(60)]
    words += ["Über", "ÜBER", "漢字", "x1", "X1", "É,é"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n)]
    return [*texts, None, "", " .,;\n", "x1" * 3, texts[0], texts[0], "etaoin " * 60_000]


@pytest.mark.parametrize("width", [4, 4096])
def test_ranked_search_equals_scoring_everything(spark, monkeypatch, width):
    # A narrow sketch makes loose bounds; the result must not depend on that.
    monkeypatch.setattr(max_sketches, "SKETCH_WIDTH", width)
    monkeypatch.setattr(max_sketches, "BLOCK_QUERIES", 5)
    texts = made_up_texts(200)
    docs = [*enumerate(texts), (None, texts[1])]
    items = [(i, t) for i, t in enumerate(texts[:12])] + [(50, None), (51, "qqqq"), (52, "x1 x1 Über"), (3, texts[3])]
    columns = "doc_id long, text string, score string"
    table = spark.createDataFrame([(*d, "own") for d in docs], columns).repartition(5)
    found = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_ranking(docs, items[:-1], 10))


def test_ranked_search_of_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank_documents(nothing, items).collect() == []
    assert rank_documents(nothing, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_search_equals_sql(spark, tiny_dir):
    expected = duck(tiny_dir).execute(BENCHMARK_SEARCH_SQL).fetchall()
    assert sorted(tuple(r) for r in search_benchmark_items(spark, tiny_dir).collect()) == sorted(expected)


def brute_negatives(rows: list[tuple], every: int, lowest: int = 50, highest: int = 95) -> list[tuple]:
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = [(-int(np.dot(vector, v)), i, own) for i, own, v in rows if i != anchor]
        positives = sorted((s, i) for s, i, own in scored if own == label)[:5]
        for score, positive in positives:
            fits = [
                (s, i) for s, i, own in scored if own != label and lowest * -score <= 100 * -s <= highest * -score
            ]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(sorted(fits)[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("large", [1, 10**7])
def test_hard_negatives_equal_comparing_everything(spark, monkeypatch, large):
    # Small limits make several regions, blocks and levels.
    monkeypatch.setattr(hyperplane_tree, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hyperplane_tree, "LEAF_ROWS", 10)
    monkeypatch.setattr(hyperplane_tree, "SAMPLE_VALUES", 640)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) * 40
    vectors = (centres[rng.integers(6, size=700)] + rng.normal(size=(700, 8)) * 12).astype(int) * large
    # A third of all rows is one vector, some are zero.
    vectors[::3] = vectors[0]
    vectors[5:9] = 0
    rows = [(i, int(rng.integers(4)), [int(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None, [1] * 8), (901, 1, None), (902, 1, [1, None]), (None, 1, [1] * 8), rows[20]]
    table = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, label int, vector array<long>, key string")
    found = mine_hard_negatives(table.repartition(4), "vec_id % 10 = 0", steps=1)
    assert sorted(tuple(r) for r in found.collect()) == brute_negatives(rows, 10)


def test_components_count_in_steps(spark):
    rows = [(0, 1, [1.0, -0.3]), (1, 1, [1.9, 0.0]), (2, 2, [1.3, 0.5]), (3, 2, [float("nan"), 1.0]), (4, 2, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    found = mine_hard_negatives(table, "vec_id = 0", steps=10)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 190, 115)]


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label int, vector array<long>"
    assert mine_hard_negatives(spark.createDataFrame([], schema), "true", steps=1).collect() == []
    rows = [(0, 1, [5, 5]), (1, 1, [4, 4]), (2, 2, [3, 3]), (3, 2, [4, 4]), (4, 2, [1])]
    found = mine_hard_negatives(spark.createDataFrame(rows, schema), "vec_id = 0", steps=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 40, 30)]


def test_quality_on_held_out_labels(spark, small_dir):
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, small_dir, "labels").collect()}
    scored = document_quality(spark, small_dir).collect()
    assert len(scored) == read_table(spark, small_dir, "documents").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in scored)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored)
    held = [(r["predicted"], labels[r["doc_id"]]) for r in scored if r["held_out"] and r["doc_id"] in labels]
    for quality in (0, 1):
        assert np.mean([p == quality for p, q in held if q == quality]) > 0.9


def test_quality_of_odd_tables(spark):
    # Made up for the test: shouted text is the poor kind here.
    good = ["The river rose over night.", "We met at the old mill, and talked."] * 10
    poor = ["BUY!! NOW!! BEST!!", "WIN!! $$$ CASH!! CALL!!"] * 10
    texts = [*good, *poor, None, "", "Rain fell. " * 200_000, "SALE!! " * 200_000]
    docs = spark.createDataFrame([(i, t, "own", "x") for i, t in enumerate(texts)], "doc_id long, text string, Score string, kept string")
    marks = [(i, int(i < 20)) for i in range(40)] + [(None, 1), (41, None), (7, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    model = fit_quality(docs, labels)
    found = {r["doc_id"]: r for r in score_quality(docs, model).collect()}
    assert [found[i]["predicted"] for i in (0, 19, 20, 39, 42, 43)] == [1, 1, 0, 0, 1, 0]
    assert found[40]["score"] == found[41]["score"] and found[0]["kept"] == "x"
    assert np.array_equal(model.weights, fit_quality(docs.repartition(7), labels.repartition(3)).weights)
    undecided = score_quality(docs, fit_quality(docs, labels.where("quality = 1")))
    assert undecided.select("score").distinct().collect()[0][0] == 0.5
    assert score_quality(docs.where("false"), model).collect() == []


@pytest.mark.parametrize("n_poor", [3, 40])
def test_quality_is_learned_from_every_label(spark, monkeypatch, n_poor):
    # Made up for the test: each poor text has a sign of its own that no other text has.
    monkeypatch.setattr(pair_ranking, "GROUP_PER_LABEL", 10)
    monkeypatch.setattr(pair_ranking, "PAIRS", 25_600)
    signs = ["#", "$", "|", "/", "?", "1", "(", "é"]
    poor = [f"we met {signs[i % 8] * (i // 8 + 2)} here" for i in range(n_poor)]
    texts = [*poor, *[f"we met {'so ' * i}here" for i in range(60)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= n_poor).cast("int").alias("quality"))
    model = fit_quality(docs, labels)
    found = score_quality(docs, model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in found] == [0] * n_poor + [1] * 60
    assert np.array_equal(model.weights, fit_quality(docs.repartition(5), labels).weights)
