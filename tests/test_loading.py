"""Test the metadata that loads write: audit timestamps, row IDs, quarantine and checkpoints."""

import json
from datetime import datetime

import pytest

from tests.building import cpe, make_df, match, page, record
from tests.comparing import collect_sorted_rows
from vulnspark.operators.segments import PageKey, compute_segment_boundaries
from vulnspark.plans import feed_audit, load, normalize, quality
from vulnspark.sources.landing import land_pages, read_landed_pages
from vulnspark.sources.store import Store
from vulnspark.tables import ALL_TABLES, CPE, CVES, REFERENCES

A = "CVE-2020-0001"
B = "CVE-2020-0002"
C = "CVE-2020-0003"
FIRST, SECOND, THIRD = (datetime(2025, month, 1) for month in (1, 2, 3))
CPE_NAME = cpe("acme:kernel")


def feed(spark, *pages):
    return make_df(spark, "feed_pages", pages)


def collect_store_rows(store):
    return [collect_sorted_rows(store.table(table)) for table in ALL_TABLES]


def test_resent_cve_is_upserted_and_keeps_existing_rows_and_ids(spark, store):
    references = [{"url": "u", "source": "s"}]
    first_page = page(
        1,
        0,
        record(
            A,
            matches=[match("m1", CPE_NAME), match("m2", CPE_NAME)],
            references=references,
        ),
    )
    resent_record = record(
        A,
        matches=[match("m2", CPE_NAME), match("m3", CPE_NAME)],
        references=[{"url": "u"}],
    )
    load.load_with_quarantine(store, feed(spark, first_page), FIRST)
    original_ids = collect_sorted_rows(store.table(CPE), "match_criteria_id", "id")
    load.load_with_quarantine(store, feed(spark, page(2, 0, resent_record)), SECOND)

    timestamps = collect_sorted_rows(
        store.table(CPE), "match_criteria_id", "_created_at", "_modified_at"
    )
    assert timestamps == [
        ("m1", FIRST, FIRST),
        ("m2", FIRST, SECOND),
        ("m3", SECOND, SECOND),
    ]
    assert (
        collect_sorted_rows(store.table(CPE), "match_criteria_id", "id")[:2]
        == original_ids
    )
    assert collect_sorted_rows(store.table(REFERENCES), "url", "source") == [
        ("u", None)
    ]

    rows_before = collect_store_rows(store)
    load.load_with_quarantine(
        store, feed(spark, first_page, page(2, 0, resent_record)), THIRD
    )
    assert collect_store_rows(store) == rows_before


def test_load_rewrites_only_affected_shards(spark, store, tmp_path):
    records = [record(f"CVE-{n}") for n in range(30)]
    load.load_with_quarantine(store, feed(spark, page(1, 0, *records)))
    files_before = set(tmp_path.glob("store/cves/shard=[0-9]/*.parquet"))
    load.load_with_quarantine(store, feed(spark, page(2, 0, record(A))))
    changed_files = files_before ^ set(
        tmp_path.glob("store/cves/shard=[0-9]/*.parquet")
    )
    assert len({path.parent for path in files_before}) == 3
    assert len({path.parent for path in changed_files}) == 1


def test_quarantine_stores_each_reject_once_with_its_reason(spark, store):
    # The JSON body is deliberately truncated.
    malformed_page = page(1, 0, body='{"vulnerabilities": [')
    pages_df = feed(
        spark,
        malformed_page,
        malformed_page,
        page(1, 2, record(A), record(B, vulnStatus="Unknown")),
    )
    for _ in range(2):
        load.load_with_quarantine(store, pages_df)

    assert collect_sorted_rows(store.table(CVES), "id") == [(A,)]
    assert collect_sorted_rows(store.quarantined("pages"), "reason", "body") == [
        ("bad_json", malformed_page["body"])
    ]
    (rejected_row,) = store.quarantined("records").collect()
    assert (rejected_row.record_pos, rejected_row.broken_rules) == (
        1,
        [("cves", "vuln_status", "domain")],
    )
    assert json.loads(rejected_row.record)["id"] == B


def test_fail_fast_load_skips_failing_page_and_rest_of_its_run(spark, store):
    failing_page = page(1, 2, record(B), record(None))
    pages = [
        page(1, 0, record(A)),
        failing_page,
        page(1, 4, record(B)),
        page(2, 0, record(C)),
    ]
    outcomes_df = load.load_until_failure(store, feed(spark, *pages))
    assert collect_sorted_rows(store.table(CVES), "id") == [(A,), (C,)]
    assert collect_sorted_rows(outcomes_df) == [
        (1, "invalid_record", 2, 1, 1, 1, 2),
        (2, "finished", None, None, 1, 1, 0),
    ]


def test_load_resumes_after_last_commit(spark, store):
    pages = [
        page(1, 2 * n, record(f"CVE-{n}", matches=[match("m", CPE_NAME)]))
        for n in range(4)
    ]
    written_tables = []

    def fail_in_second_commit(table):
        written_tables.append(table)
        if written_tables.count(CVES) == 2:
            raise OSError("stopped for the test")

    with pytest.raises(OSError):
        load.load_in_batches(
            store, feed(spark, *pages), 2, on_written=fail_in_second_commit
        )
    assert (store.table(CVES).count(), store.table(CPE).count()) == (4, 2)
    assert load.get_resume_page(store) == PageKey(1, 3)

    # Replace a committed page so that reprocessing it would show up as an extra CVE.
    pages[0] = page(1, 0, record("CVE-not-again"))
    load.load_in_batches(Store.open(spark, store.location), feed(spark, *pages), 1)
    assert (store.table(CVES).count(), store.table(CPE).count()) == (4, 4)
    assert quality.audit_tables(store.table).filter("n_broken > 0").isEmpty()
    assert (
        load.get_resume_page(Store.create(spark, store.location, 1, replace=True))
        is None
    )


def test_load_starts_at_given_page(spark, store):
    pages_df = feed(
        spark, page(1, 4, record(A)), page(2, 0, record(B)), page(2, 2, record(C))
    )
    load.load_in_batches(store, pages_df, 5, start=PageKey(2, 2))
    assert collect_sorted_rows(store.table(CVES), "id") == [(C,)]


def test_segment_boundaries_split_skewed_run(spark):
    keys_df = spark.range(9000).selectExpr(
        "if(id < 6000, 0, id) as run_id", "id as start_index"
    )
    starts = [start.start_index for start in compute_segment_boundaries(keys_df, 6)]
    sizes = [end - start for start, end in zip([0, *starts], [*starts, 9000])]
    assert len(sizes) == 6 and all(750 < size < 3000 for size in sizes)


def test_type_mismatch_does_not_affect_other_values(spark):
    pages_df = feed(
        spark, page(1, 0, 7, record(A, descriptions="text"), record(B), size="many")
    )
    assert collect_sorted_rows(normalize.headers(pages_df), "record_pos", "id") == [
        (0, None),
        (1, A),
        (2, B),
    ]
    assert collect_sorted_rows(normalize.descriptions(pages_df), "cve_id") == [(B,)]


def test_coverage_lists_every_expected_page_of_large_run(spark):
    coverage_df = feed_audit.compute_page_coverage(
        feed(spark, page(1, 1, size=2, total=50_002))
    )
    assert collect_sorted_rows(coverage_df.groupBy("state", "n_expected").count()) == [
        ("missing", 25_001, 25_000),
        ("present", 25_001, 1),
    ]


def test_landed_pages_preserve_bytes_and_take_keys_from_path(spark, tmp_path):
    body = '\r\n{"startIndex": 99,\r\n "vulnerabilities": [], "note": "é😀"}'
    landing_dir = tmp_path / "landing é"
    pages = [page(7, 4, body=body)] * 2 + [
        page(7, 6, status_code=503),
        page(7, 8, body=None),
    ]
    land_pages(feed(spark, *pages), str(landing_dir))

    assert [path.name for path in (landing_dir / "run_id=7").iterdir()] == [
        "page-4.json"
    ]
    assert (landing_dir / "run_id=7" / "page-4.json").read_bytes() == body.encode()
    landed_df = read_landed_pages(spark, str(landing_dir))
    assert collect_sorted_rows(landed_df, "run_id", "start_index", "body") == [
        (7, 4, body)
    ]


def test_zero_byte_landed_file_is_read_as_empty_page_and_stops_its_run(
    spark, store, tmp_path
):
    landing_dir = str(tmp_path / "landing é")
    pages = [page(1, 0, record(A)), page(1, 2, body=""), page(1, 4, record(B))]
    land_pages(feed(spark, *pages), landing_dir)
    landed_df = read_landed_pages(spark, landing_dir)

    assert collect_sorted_rows(
        feed_audit.find_bad_pages(landed_df), "start_index", "reason"
    ) == [(2, "empty_body")]
    outcomes_df = load.load_until_failure(store, landed_df)
    assert collect_sorted_rows(outcomes_df, "outcome", "stop_index") == [
        ("bad_page", 2)
    ]
    assert collect_sorted_rows(store.table(CVES), "id") == [(A,)]
