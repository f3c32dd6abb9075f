"""Scoring, then alerting on its results twice with a counter that lasts."""

from fleetscope.plans.alerting import alert_on_results
from fleetscope.plans.model import score
from fleetscope.sources.tables import read_table


def test_second_run_continues_totals_and_replaces_the_file(spark, tiny_dir, tmp_path):
    results = f"{tmp_path}/results"
    written = score(spark, tiny_dir, tiny_dir, results)
    totals = read_table(spark, tiny_dir, "event_totals")
    target = tmp_path / "alerts.prom"
    runs = []
    for _ in range(2):
        rows = alert_on_results(spark, results, f"{tmp_path}/counter", str(target), totals).collect()
        runs.append({r["server"]: r for r in rows})
        lines = target.read_text().splitlines()
        assert len(lines) == 7 * (2 + len(rows))
        samples = [line for line in lines if line.startswith("ia_event_start_total{")]
        assert samples == [
            f'ia_event_start_total{{exported_instance="{server}"}} {row["event_start_total"]}'
            for server, row in sorted(runs[-1].items())
        ]
    prior = {r["server"]: r["event_start_total"] for r in totals.collect()}
    assert set(runs[0]) == {r["server"] for r in written["last_state"].collect()}
    for server, row in runs[0].items():
        assert row["event_start_total"] == prior.get(server, 0) + row["event_start"]
        assert runs[1][server]["event_start_total"] == row["event_start_total"] + row["event_start"]
    counter = spark.read.parquet(f"{tmp_path}/counter/version=3")
    assert set(prior) <= {r["server"] for r in counter.collect()}
