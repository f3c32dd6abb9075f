"""The alert history against SQL, the live snapshot's law and the files to load."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import alerting as al
from fleetscope.plans.alerting_sql import BACKFILL_ALERT_HISTORY_SQL
from fleetscope.plans.streams_sql import ALERT_SNAPSHOT_STREAM_SQL
from fleetscope.session import run_dir
from tests.conftest import data_root
from tests.frames import assert_matches_sql

SAMPLE = re.compile(r'(\w+)\{exported_instance="((?:[^"\\]|\\.)*)"(?:,(\w+)="((?:[^"\\]|\\.)*)")?\} (\S+) (\d+)')


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql_and_ends_in_the_snapshot(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    history = al.backfill_alert_history(spark, data_dir)
    assert_matches_sql(history, data_dir, BACKFILL_ALERT_HISTORY_SQL, ["server", "t15"])
    rest = [c for c in history.columns if c not in ("server", "t15")]
    newest = history.groupBy("server").agg(F.max_by(F.struct(*rest), "t15").alias("r")).select("server", "r.*")
    assert_matches_sql(newest, data_dir, ALERT_SNAPSHOT_STREAM_SQL, ["server"])


def test_files_hold_every_sample_in_families(spark, tiny_dir):
    target = run_dir(spark, "openmetrics")
    history = al.backfill_alert_history(spark, tiny_dir, target=target, rows_per_file=200)
    files = glob.glob(f"{target.removeprefix('file:')}/counters=*/day=*/slice=*/part-*")
    many, scores = 0, {}
    for path in files:
        lines = open(path).read().splitlines()
        assert lines[-1] == "# EOF" and lines.count("# EOF") == 1
        family, seen, last = None, set(), None
        for line in lines[:-1]:
            if line.startswith("# TYPE"):
                family = line.split()[2]
                assert family not in seen
                seen.add(family)
            elif not line.startswith("#"):
                name, server, _, label, value, at = SAMPLE.fullmatch(line).groups()
                assert name.removesuffix("_total") == family or name == family
                # Samples of one series are together, in order of time.
                assert last is None or last[:3] != (name, server, label) or last[3] < int(at)
                last = (name, server, label, int(at))
                many += 1
                if name == "ia_anomaly_score":
                    scores[server, int(at)] = float(value)
    rows = history.select("server", F.unix_seconds("t15").alias("at"), "score").collect()
    assert many == 7 * len(rows) and len(files) > 56
    assert scores == {(r.server, r["at"]): r.score for r in rows}
