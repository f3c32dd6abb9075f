"""Reading delimited metric exports: quoted fields, headers in any order, failures."""

import datetime as dt

import pytest

from fleetscope.plans.preprocessing import host_of_instance, import_delimited, ingest_delimited
from fleetscope.sources.delimited import read_delimited_samples, read_records
from fleetscope.sources.samples import read_quarantine

# Made-up exports: fields with the delimiter, quotes, line breaks and backslashes.
FILES = {
    "a.csv": (
        "timestamp_utc;instance;metric;value\n"
        '2026-02-02 00:00:00;10.0.0.1:9182;"cpu;pct";1.5\n'
        '2026-02-02 00:00:00;10.0.0.1:9182;"cpu;pct";1.5\n'
        '2026-02-02T00:15:00Z;" 10.0.0.1:9182\n";"say ""hi""\r\nto\\";2\n'
        ";10.0.0.1:9182;cpu_pct;3\n"
    ),
    "deep/b.csv": (
        "\ufeffextra;value; metric ;instance;timestamp_utc\n"
        '"value;metric";4;C:\\;10.0.0.2:9182;2026-02-02 01:00:00\n'
        "x;12,5;mem_pct;10.0.0.2:9182;2026-02-02 01:00:00\n"
        "timestamp_utc;instance;metric;value;timestamp_utc\n"
    ),
    "only_header.csv": "value;timestamp_utc;metric;instance\n",
    "empty.csv": "",
}


@pytest.fixture
def exports(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "exports"


def test_fields_are_found_by_header(spark, exports, tmp_path):
    clean = ingest_delimited(spark, str(exports), str(tmp_path / "out"))
    assert clean.columns == ["timestamp_utc", "instance", "metric", "value"]
    at = dt.datetime(2026, 2, 2)
    assert sorted(tuple(r) for r in clean.collect()) == sorted(
        [
            (at, "10.0.0.1:9182", "cpu;pct", 1.5),
            (at, "10.0.0.1:9182", "cpu;pct", 1.5),
            (at + dt.timedelta(minutes=15), "10.0.0.1:9182", 'say "hi"\r\nto\\', 2.0),
            (at + dt.timedelta(hours=1), "10.0.0.2:9182", "C:\\", 4.0),
        ]
    )
    bad = read_quarantine(spark, str(tmp_path / "out")).collect()
    assert sorted((r["reason"], r["value"]) for r in bad) == [
        ("timestamp_utc", "3"), ("timestamp_utc", "instance"), ("value", "12,5"),
    ]


@pytest.mark.parametrize("per_batch", [1, 2, 10_000])
def test_batches_may_end_anywhere(spark, exports, per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", per_batch)
    try:
        # One task reads all files one after the other.
        assert read_delimited_samples(spark, str(exports)).coalesce(1).count() == 7
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("header", ["timestamp_utc;instance;metric", "timestamp_utc;instance;metric;value;value"])
def test_wrong_header_fails(spark, exports, header):
    (exports / "bad.csv").write_text(header + "\n1;2;3\n")
    with pytest.raises(Exception, match="bad.csv must have each of the columns"):
        read_delimited_samples(spark, str(exports)).collect()


def test_jobs_run_on_imported_exports(spark, exports, tmp_path):
    import_delimited(spark, str(exports), str(tmp_path / "data"))
    hosts = {r["ip"] for r in host_of_instance(spark, str(tmp_path / "data")).collect()}
    assert {"10.0.0.1", "10.0.0.2"} <= hosts


def test_short_records_are_not_malformed(spark, exports):
    records = read_records(spark, str(exports), ";", mode="FAILFAST").collect()
    assert len(records) == 5 + 4 + 1
    assert sum(r["c4"] is not None for r in records) == 4 and all(r["c5"] is None for r in records)
