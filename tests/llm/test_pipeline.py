"""All stages of the corpus pipeline on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetscope.session import materialize

NAMES = ["ratio", "keeper_hash", "secrets", "size", "copies", "copy", "row", "kept", "fingerprint"]
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    # Few letters and many words make text that compresses like language.
    words = ["".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randint(2, 9))) for _ in range(900)]
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 150) for i in range(40)]
    # The credential is made up for the test.
    texts[5] += " password: hunter2hunter2"
    texts += [texts[0], texts[1], None, "", "short", "same " * 200]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)]
    rows += [rows[7], (None, prose(99, 120), "s1", *[None] * len(NAMES))]
    return spark.createDataFrame(rows, SCHEMA)


def test_columns_survive_every_stage(spark, docs):
    given = {r["doc_id"]: r.asDict() for r in docs.collect()}
    kept, counts = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, kept, ""), "test_stage")
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        for row in kept.collect():
            expected = given[row["doc_id"]]
            assert all(row[c] == expected[c] for c in docs.columns if c != "text"), name
            if row["doc_id"] != 5 or name in ("quality rules", "near-duplicates"):
                assert row["text"] == expected["text"], name
        counts.append(kept.select("doc_id").distinct().count())
    # The repeated row and the copies go in the second stage, poor texts in the first.
    assert counts[0] == 43 and counts[1] == counts[2] == 41
    assert "hunter2" not in (kept.where("doc_id = 5").select("text").first() or [""])[0]
    sequences = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert 0 < sequences.agg(F.max("n_tokens")).first()[0] <= 1024
    assert sequences.select(F.explode("documents")).count() >= kept.count()


def test_empty_table_passes_through(spark, docs, tmp_path):
    docs.where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
