"""Test the reports end to end on eight hand-written records with hand-computed expected values."""

import json

import pytest

from tests.building import cpe, make_df, match, page, make_rating, record
from tests.comparing import collect_sorted_rows
from vulnspark.plans import exports, lookups, reports
from vulnspark.plans.load import load_with_quarantine
from vulnspark.queries import analyses
from vulnspark.sources.store import Store
from vulnspark.tables import ALL_TABLES, CVES, REFERENCES

A, B, C, D, E, F, G, H = (f"CVE-201{number}-0001" for number in range(1, 9))
KERNEL_CPE = cpe("acme:kernel")

RECORDS = [
    record(
        A,
        "1999-12-30T05:00:00",
        [make_rating("2.0", "HIGH", "NETWORK", 10.0, 10.0)],
        [
            match("m1", KERNEL_CPE),
            match("m2", KERNEL_CPE),
            match("m1", KERNEL_CPE, False),
        ],
    ),
    record(
        B,
        "2020-01-01",
        [
            make_rating("2.0", "HIGH", "NETWORK", 10.0, 8.6),
            make_rating("3.0", "MEDIUM", "NETWORK", 3.6, 2.8),
            make_rating("3.1", "CRITICAL", "NETWORK", 5.9, 3.9),
            make_rating("3.1", "HIGH", "LOCAL", 5.2, 1.8),
        ],
        [match("m3", cpe("acme:phone")), match("m4", cpe("other:phone"), False)],
    ),
    record(
        C,
        "2021-06-01",
        [make_rating("2.0", "LOW", "LOCAL", 2.9, 3.9), make_rating("3.1")],
    ),
    record(
        D,
        "2022-12-31",
        [make_rating("3.0", "NONE", "PHYSICAL", 0.0, 0.9)],
        [match("m5", "cpe:2.3:a")],
    ),
    record(
        E,
        "2022-12-31T12:00:00",
        [make_rating("3.1", "MEDIUM", "ADJACENT_NETWORK", 5.2, 2.8)],
        [match("m6", r"cpe:2.3:a:v:x\:y:1")],
        vulnStatus="Rejected",
    ),
    record(
        F,
        "2023-03-01",
        [make_rating("3.1", "CRITICAL", "NETWORK", 6.0, 3.9)],
        [match("m1", KERNEL_CPE)],
        descriptions=[{"lang": "es", "value": "Sin inglés"}],
    ),
    record(
        G,
        "2024-04-30T23:59:59.9996",
        metrics={"cvssMetricV40": [make_rating("4.0", "HIGH")]},
    ),
    record(
        H,
        "2024-05-01",
        [make_rating("3.1", "CRITICAL", "NETWORK", 6.0, 3.9)],
        [match("m1", KERNEL_CPE)],
    ),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = Store.create(
        spark, str(tmp_path_factory.mktemp("reports") / "store"), shards=3
    )
    load_with_quarantine(store, make_df(spark, "feed_pages", [page(1, 0, *RECORDS)]))
    return store


def collect_report_rows(store, name, **options):
    rows = reports.build_all_reports(store.table, **options)[name].collect()
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    return [(row[1], float(row[-1])) for row in rows]


def test_load_deduplicates_rows_by_key(loaded):
    assert [loaded.table(table).count() for table in ALL_TABLES] == [8, 10, 8, 8, 0]


def test_severity_falls_back_to_older_cvss_version_and_keeps_declared_order(loaded):
    expected = [("NONE", 1), ("LOW", 1), ("MEDIUM", 1), ("HIGH", 2), ("CRITICAL", 1)]
    assert collect_report_rows(loaded, "severity_distribution") == expected


def test_worst_products_counts_cpe_matches_and_groups_unmatched_cves_as_null(loaded):
    expected = [("kernel", 3), ("phone", 2), (None, 2), ("", 1), ("x\\", 1)]
    assert collect_report_rows(loaded, "worst_products") == expected


def test_score_reports_never_fall_back_and_require_english_description(loaded):
    assert collect_report_rows(loaded, "highest_impact") == [
        (A, 10),
        (B, 5.2),
        (E, 5.2),
        (D, 0),
    ]
    assert collect_report_rows(loaded, "highest_exploitability") == [
        (A, 10),
        (E, 2.8),
        (B, 1.8),
        (D, 0.9),
    ]


def test_date_only_upper_bound_means_start_of_day(loaded):
    bounds = {"min_published_at": "2020-01-01", "max_published_at": "2022-12-31"}
    assert collect_report_rows(loaded, "highest_impact", **bounds) == [(B, 5.2), (D, 0)]


def test_attack_vectors_are_ranked_by_count(loaded):
    expected = [("LOCAL", 2), ("NETWORK", 2), ("ADJACENT_NETWORK", 1), ("PHYSICAL", 1)]
    assert collect_report_rows(loaded, "top_attack_vectors") == expected


def test_cutoff_and_row_limit_are_configurable(loaded):
    assert collect_report_rows(
        loaded, "top_attack_vectors", cutoff="2030-01-01", k=1
    ) == [("NETWORK", 3)]


def test_lookup_is_case_sensitive_ignores_cutoff_and_reads_one_shard(loaded):
    result_df = lookups.lookup_cve(loaded.shard_with(CVES, H), H)
    assert collect_sorted_rows(result_df, "cve_id") == [(H,)]
    assert lookups.lookup_cve(loaded.table(CVES), H.lower()).isEmpty()

    def count_shards_read(df):
        return len(
            {path.rpartition("/")[0] for path in df.inputFiles() if "=-1/" not in path}
        )

    assert (count_shards_read(result_df), count_shards_read(loaded.table(CVES))) == (
        1,
        3,
    )


def test_export_writes_nulls_and_overwrites_previous_export(loaded, spark, tmp_path):
    exports.export_reports(
        spark, reports.build_all_reports(loaded.table, k=3), str(tmp_path)
    )
    products = json.loads((tmp_path / "worst_products.json").read_text())["data"]
    assert products[2] == {"product": None, "number_of_known_vulnerabilities": 2}
    impact = json.loads((tmp_path / "highest_impact.json").read_text())["data"]
    assert impact[0] == {"cve": A, "Description": f"About {A}", "Impact_score": "10.0"}

    empty_reports = reports.build_all_reports(loaded.table, cutoff="1980-01-01")
    exports.export_reports(spark, empty_reports, str(tmp_path))
    assert [json.loads(path.read_text()) for path in tmp_path.glob("*.json")] == [
        {"data": []}
    ] * 5


def test_details_export_is_idempotent_and_truncates_timestamps(loaded, spark, tmp_path):
    for _ in range(2):
        exports.export_details(loaded.table(CVES), str(tmp_path))
    details = collect_sorted_rows(
        exports.read_details(spark, str(tmp_path)), "cve_id", "published_at"
    )
    assert len(details) == 8 and (G, "2024-04-30T23:59:59.999") in details


def test_cve_with_over_a_million_child_rows_builds_one_sorted_document(loaded, spark):
    references_df = spark.sql(
        f"SELECT '{B}' AS cve_id, string(id) AS url, '' AS source FROM range(1000001)"
    )
    documents_df = exports.build_cve_documents(
        lambda t: references_df if t is REFERENCES else loaded.table(t)
    )
    select_exprs = (
        "size(metrics)",
        "size(links)",
        "links[2].url",
        "links[1000000].url",
    )
    assert documents_df.filter(f"id = '{B}'").selectExpr(*select_exprs).collect() == [
        (3, 1_000_001, "10", "999999")
    ]


def test_queries_accept_store_location(loaded, spark):
    assert analyses.latest_scores(spark, loaded.location).count() == 8
