"""Profiling and evaluation jobs against DuckDB statements of the same results."""

import os

import pytest

from fleetscope.plans import evaluation as ev
from fleetscope.plans import profiles as pf
from fleetscope.plans import profiles_sql as sql
from tests.conftest import data_root
from tests.frames import assert_matches_sql, duck, spark_rows

EXACT = [
    (pf, "describe_values", sql.DESCRIBE_VALUES_SQL, ["metric"]),
    (pf, "column_profile", sql.COLUMN_PROFILE_SQL, ["column"]),
    (pf, "distinct_metrics", sql.DISTINCT_METRICS_SQL, ["metric"]),
    (pf, "distinct_servers", sql.DISTINCT_SERVERS_SQL, ["instance"]),
    (pf, "late_sample_report", sql.LATE_SAMPLE_REPORT_SQL, ["instance"]),
    (pf, "quarantine_summary", sql.QUARANTINE_SUMMARY_SQL, ["reason"]),
    (ev, "roc_auc", sql.ROC_AUC_SQL, []),
    (ev, "ks_statistic", sql.KS_STATISTIC_SQL, []),
]


@pytest.mark.parametrize("module,name,statement,key", EXACT, ids=[c[1] for c in EXACT])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_job_matches_sql(spark, module, name, statement, key, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(module, name)(spark, data_dir)
    assert_matches_sql(df, data_dir, statement, key, rel=1e-9, abs_=1e-12)


def _sorted_scores(con):
    rows = con.execute(
        "WITH " + sql.CURRENT_CTE + " SELECT anomaly_score FROM current WHERE anomaly_score IS NOT NULL ORDER BY 1"
    ).fetchall()
    return [r[0] for r in rows]


def test_approx_threshold_within_rank_bound(spark, small_dir):
    row = pf.approx_score_threshold(spark, small_dir).first()
    scores = _sorted_scores(duck(small_dir))
    n = len(scores)
    assert row.n_scores == n
    target = 0.97 * (n - 1)
    ranks = [i for i, v in enumerate(scores) if v == row.threshold]
    assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n


def test_approx_medians_within_rank_bound(spark, small_dir):
    con = duck(small_dir)
    got = {r.metric: r for r in pf.approx_value_medians(spark, small_dir).collect()}
    values = {}
    for metric, value in con.execute("WITH " + sql.CHECKED_CTE + " SELECT metric, value FROM valid ORDER BY metric, value").fetchall():
        values.setdefault(metric, []).append(value)
    assert set(got) == set(values)
    for metric, vals in values.items():
        n = len(vals)
        assert got[metric].n_samples == n
        ranks = [i for i, v in enumerate(vals) if v == got[metric].median]
        assert ranks and min(abs(r - (n - 1) / 2) for r in ranks) <= 0.01 * n


def test_approx_distinct_servers_within_five_percent(spark, small_dir):
    exact = duck(small_dir).execute(sql.APPROX_DISTINCT_SERVERS_SQL).fetchall()[0][0]
    est = pf.approx_distinct_servers(spark, small_dir).first().n_servers
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_auc_within_bound(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = duck(data_dir).execute(sql.ROC_AUC_SQL).fetchall()[0]
    got = spark_rows(ev.approx_roc_auc(spark, data_dir))[0]
    assert got[0] == exact[0] and got[1] == exact[1]
    assert abs(got[2] - exact[2]) <= 0.005
