"""Packing, archives, page text and neighbour search on small made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm.host_runs import extract_main_text, page_text
from fleetscope.llm.packing import packed_sequences, place_pieces, tokenized_pieces
from fleetscope.llm.prefix_forest import nearest_neighbours
from fleetscope.llm.warc_index import LoserTree, merge_runs, read_runs, write_archives


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_token(spark, tokenizer):
    rng = random.Random(2)
    letters = "abc XYZ'll 12 \n\t\x85 　é漢😀́<|endoftext|>"
    texts = [None, "", *["".join(rng.choices(letters, k=rng.randint(1, 3000))) for _ in range(150)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = place_pieces(tokenized_pieces(docs, tokenizer)).toPandas()
    own = Tokenizer.from_file(tokenizer)
    for key, pieces in placed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(map(bytes, pieces["ids"])), "<u4").tolist()
        assert ids == [*own.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
        assert (pieces["length"].iloc[1:] == 1024).all()
    for _, inside in placed.sort_values("offset").groupby("sequence_id"):
        assert inside["offset"].tolist() == [0, *inside["length"].cumsum().tolist()[:-1]]
        assert inside["length"].sum() <= 1024
    assert placed["sequence_id"].nunique() <= placed["length"].sum() / 1024 * 1.05 + 1
    sequences = packed_sequences(place_pieces(tokenized_pieces(docs, tokenizer))).collect()
    assert sum(len(r["ids"]) for r in sequences) == 4 * placed["length"].sum()
    inside = {(p["doc_id"], p["piece"]): bytes(p["ids"]) for _, p in placed.iterrows()}
    for r in sequences:
        assert bytes(r["ids"]) == b"".join(inside[d["doc_id"], d["piece"]] for d in r["documents"])
    assert place_pieces(tokenized_pieces(docs.limit(0), tokenizer)).count() == 0


def test_packing_takes_very_long_white_space(spark, tokenizer):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 600_000, " \t\r\n" * 150_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = place_pieces(tokenized_pieces(docs, tokenizer)).toPandas()
    own = Tokenizer.from_file(tokenizer)
    for key, pieces in placed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(map(bytes, pieces["ids"])), "<u4").tolist()
        assert ids == [*own.encode(texts[key], add_special_tokens=False).ids, 2]


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(3)
    for k in range(12):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(9))) for _ in range(k)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_archives_round_trip(spark, tmp_path):
    payloads = ["<p>a</p>", "", None, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n", "é" * 9, "<p>a</p>"]
    urls = ["http://b.example.com/z", None, "not a url", "http://a.example.com/", "http://[bad/", "http://a.example.com/\r\nX: y", "u"]
    pages = spark.createDataFrame(list(zip(range(7), urls, payloads)), "page_id long, url string, html string")
    write_archives(pages.repartition(3), str(tmp_path / "warc"), F.lit("2026-01-01T00:00:00Z"))
    merged = merge_runs(read_runs(spark, str(tmp_path / "warc"))).collect()
    assert [r["url_key"] for r in merged] == sorted(r["url_key"] for r in merged)
    found = {int(r["record_id"]): r for r in merged}
    assert len(merged) == len(found) == 7
    for i, payload in enumerate(payloads):
        raw = (payload or "").encode()
        first = next(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        assert found[i]["payload_bytes"] == len(raw)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[i]["record_type"] == ("response" if first == i else "revisit")
        assert found[i]["refers_to"] == (None if first == i else str(first))


def test_main_text(spark):
    shared = "shop now for the best deals on all our garden tools today"
    pages = [
        ("http://h.com/1", "<title>t</title><nav>menu</nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<p>four"
         "<div class='comments'>nice</div></article><footer>f</footer>", "A & B one two three four"),
        ("http://h.com/2", f"<div>{shared}</div><div>only here are these words found</div>", "only here are these words found"),
        ("http://h.com/3", f"<p>{shared}</p><script>var a='</p>';</script><p>another tale</p>", "another tale"),
        ("http://other.com/", f"<p>{shared}</p>", shared),
        ("http://h.com/4", None, ""),
        (None, "", ""),
    ]
    df = spark.createDataFrame([(i, u, h, "old") for i, (u, h, _) in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert found == {i: text for i, (_, _, text) in enumerate(pages)}
    assert extract_main_text(df.limit(0)).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [1.0, None]), (5004, [float("nan")] * 16), (5005, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id % 50 = 0"), table).toPandas()
    hits = 0
    for i in range(0, 3000, 50):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(3000), -np.round(scores, 9))) if j != i][:20]
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and i not in set(own["vec_id"])
        np.testing.assert_allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
        hits += len(set(order) & set(own["vec_id"]))
    assert hits >= 0.9 * 20 * 60
    few = table.where("vec_id < 5")
    assert nearest_neighbours(few, few).count() == 20
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_names_of_whole_pages_and_articles_do_not_hide_the_text():
    for html in (
        "<body class='single has-sidebar'><article class='post no-comments'>the text</article></body>",
        "<div class='layout has-sidebar'><article>the text</article><div class='sidebar'>links</div></div>",
        "<main id='no-ads'>the text<div class='comments'><article>a reply</article></div></main>",
    ):
        assert page_text(html)[0] == "the text"


def test_copies_of_a_page_keep_their_text(spark):
    text = " ".join(f"word{i}" for i in range(30))
    pages = [("http://a.example/1", f"<p>{text}</p>"), ("http://a.example/1?print", f"<nav>print</nav><p>{text}</p>")]
    found = extract_main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert [r["text"] for r in found] == [text, text]
