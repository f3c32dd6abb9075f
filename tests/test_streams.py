"""Streaming jobs: final tables against DuckDB statements, and restarts.

Restart tests feed a table in several files, stop, add files and resume from the
same checkpoint; a replay test drops the last batch's commit so Spark runs it
again. Results must equal the batch answer in every case.
"""

import os
import tempfile

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetscope.plans import streams_sql as sql
from fleetscope.sources import counters, score_table
from fleetscope.sources.places import folders
from fleetscope.streaming import alert_snapshot, alert_state
from tests.conftest import data_root
from tests.frames import assert_same_rows, rows_of_pandas, spark_rows


def _split_table(src_dir: str, name: str, parts: int, order: str) -> list:
    """Row groups of the table sorted by ``order``, as ``parts`` arrow tables."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _feed(folder: str, name: str, pieces, start: int) -> None:
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(folder, f"{name}-{start + i:04d}.parquet"))


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


@pytest.mark.parametrize("seed", [1, 2])
def test_exports_in_any_order_give_the_same_alerts(spark, seed):
    """Exports arrive shuffled, one micro-batch for each file, with stops and a replay, and
    those of the first half are dated 100 days back."""
    table = pq.read_table(os.path.join(data_root(), "sf0.001", "score_log.parquet")).to_pandas()
    early = table["exported_at"] < table["exported_at"].median()
    for column in ("exported_at", "t15"):
        table.loc[early, column] -= pd.Timedelta(days=100)
    source, work = tempfile.mkdtemp(prefix="any-order-"), tempfile.mkdtemp(prefix="any-order-out-")
    shuffled = pa.Table.from_pandas(table.sample(frac=1, random_state=seed), preserve_index=False)
    pieces = [shuffled.slice(i * len(table) // 5, (i + 1) * len(table) // 5 - i * len(table) // 5) for i in range(5)]
    totals = pq.read_table(os.path.join(data_root(), "sf0.001", "event_totals.parquet"))
    prior = spark.read.parquet(os.path.join(data_root(), "sf0.001", "event_totals.parquet"))

    def run():
        alert_snapshot.alert_snapshot_stream(spark, source, prior, f"{work}/snapshot", f"{work}/check1", max_bytes_per_trigger=1)
        alert_state.alert_state_stream(spark, source, f"{work}/state", f"{work}/check2", max_bytes_per_trigger=1)

    _feed(source, "score_log", pieces[:2], 0)
    run()
    _feed(source, "score_log", pieces[2:], 2)
    run()
    for name in ("check1", "check2"):
        _drop_last_commit(f"{work}/{name}")
    run()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("score_log", pa.Table.from_pandas(table, preserve_index=False))
    con.register("event_totals", totals)
    for found, statement in (
        (alert_snapshot.current_snapshot(spark, f"{work}/snapshot"), sql.ALERT_SNAPSHOT_STREAM_SQL),
        (alert_state.current_alert_state(spark, f"{work}/state"), sql.ALERT_STREAM_STATE_SQL),
    ):
        expected = con.execute(statement).fetchdf()
        assert_same_rows(spark_rows(found.select(*expected.columns)), rows_of_pandas(expected), [0])


def test_an_export_rewrites_only_its_weeks(spark, tmp_path):
    scores = spark.read.parquet(os.path.join(data_root(), "sf0.001", "score_log.parquet"))
    root = str(tmp_path / "scores")
    score_table.merge_into(scores, root)
    version, before = folders(spark, root)
    last_week = scores.where("t15 >= timestamp'2026-02-27'")
    before_rows = spark_rows(score_table.current_scores(spark, root))
    touched = score_table.merge_into(last_week, root)
    after = folders(spark, root)
    assert after[0] == version + 1 and 0 < len(touched) < len(before)
    assert {place for place in before if before[place] != after[1][place]} == set(touched)
    assert_same_rows(spark_rows(score_table.current_scores(spark, root)), before_rows, [0, 1])


def test_two_writers_of_one_version(spark, tmp_path):
    counts = spark.createDataFrame([("a:1", 1)], "server string, event_start_total long")
    counters.save_counts(spark, counts, str(tmp_path), 1)
    with pytest.raises(Exception, match="version=1"):
        counters.save_counts(spark, counts, str(tmp_path), 1)
    assert counters.load_counts(spark, str(tmp_path))[0] == 1
