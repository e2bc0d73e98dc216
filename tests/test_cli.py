"""End-to-end CLI tests, from the landing directory to published reports."""

import json

import pytest

from tests.building import (
    cpe,
    header,
    match,
    page,
    make_rating,
    record,
    make_impact_row,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from vulnspark import cli

A, B = "CVE-2020-0001", "CVE-2020-0002"


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a command, checks its exit code and parses its JSON output."""

    def run_command(*args, code=cli.OK):
        assert cli.main([str(arg) for arg in args], spark) == code
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def write_landing_page(landing_dir, feed_page):
    run_dir = landing_dir / f"run_id={feed_page['run_id']}"
    run_dir.mkdir(parents=True, exist_ok=True)
    (run_dir / f"page-{feed_page['start_index']}.json").write_text(feed_page["body"])


def test_end_to_end_from_feed_to_reports_and_queries(run, tmp_path):
    landing_dir, store_dir, output_dir = (
        tmp_path / name for name in ("landing", "store", "out")
    )
    write_landing_page(
        landing_dir,
        page(
            1, 0, record(A, ratings=[make_rating("3.1", "HIGH", impact=5.9)]), record(B)
        ),
    )
    run("run", landing_dir, store_dir, output_dir, "--shards", 2)

    published_report = json.loads(
        (output_dir / "severity_distribution.json").read_text()
    )
    assert published_report == {"data": [{"severity": "HIGH", "count": 1}]}
    assert run("report", store_dir, "severity_distribution") == published_report
    impact_report_args = ("report", store_dir, "highest_impact", "--min-published-at")
    assert run(*impact_report_args, "2021-01-01") == {"data": []}
    run(*impact_report_args, "soon", code=cli.MISUSE)
    assert run("lookup", store_dir, A)["published_at"] == "2020-01-01T00:00:00.000"

    (tmp_path / "ids.txt").write_text(f"{A}\n")
    run("delete", tmp_path / "ids.txt", store_dir)
    assert run("lookup", store_dir, A, code=cli.NEGATIVE) == {"error": "CVE not found"}
    run("export", store_dir, output_dir, "documents")
    run("query", store_dir, "completeness_by_source", "--output", output_dir)
    assert (output_dir / "documents").is_dir() and (
        output_dir / "completeness_by_source.parquet"
    ).is_dir()


def test_fail_fast_load_reports_stopped_runs_and_prune_deletes_stale_rows(
    run, tmp_path
):
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    write_landing_page(
        landing_dir, page(1, 0, record(A, matches=[match("m1", cpe("acme:kernel"))]))
    )
    write_landing_page(landing_dir, page(2, 0, record(A)))
    write_landing_page(landing_dir, page(2, 2, record(B, vulnStatus=None)))
    run("create", store_dir, "--shards", 1)
    run("create", store_dir, code=cli.MISUSE)
    assert (
        run("load", landing_dir, store_dir, "--stop-on-failure", code=cli.NEGATIVE)[
            "stopped_runs"
        ]
        == 1
    )
    assert run("prune", landing_dir, store_dir) == {"deleted_rows": 1}


def test_stream_ingests_late_pages_without_overwriting_newer_data(run, tmp_path):
    landing_dir = tmp_path / "landing"
    store_dir = tmp_path / "store"
    run("create", store_dir, "--shards", 1)
    for feed_page in (
        page(2, 0, record(A, vulnStatus="Modified")),
        page(1, 0, record(A), record(B)),
    ):
        write_landing_page(landing_dir, feed_page)
        run("stream", landing_dir, store_dir, "--checkpoint", tmp_path / "checkpoint")
    assert [run("lookup", store_dir, i)["vuln_status"] for i in (A, B)] == [
        "Modified",
        "Analyzed",
    ]


def test_watch_reports_latest_severity_across_runs(run, spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    initial_tables = {
        "cves": [header(A)],
        "cve_impact": [make_impact_row(A, "3.1", "LOW")],
    }
    tables_dir = write_tables(tmp_path, initial_tables)
    for run_id, severity, expected in (
        (2, "HIGH", "HIGH"),
        (1, "MEDIUM", "HIGH"),
        (3, "NONE", "NONE"),
    ):
        write_landing_page(
            landing_dir,
            page(run_id, 0, record(A, ratings=[make_rating("3.1", severity)])),
        )
        run(
            "watch",
            landing_dir,
            tables_dir,
            output_dir,
            "severity",
            "--checkpoint",
            tmp_path / "checkpoint",
        )
        assert collect_sorted_rows(spark.read.parquet(str(output_dir / "current"))) == [
            (1, expected, 1)
        ]
