"""Test store repair, release exposure and weakness ranking against hand-computed results."""

import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests import oddities
from tests.building import AUDIT_TIMESTAMP, make_df, match, page, make_rating, record
from tests.comparing import collect_sorted_rows
from vulnspark.operators import intervals
from vulnspark.plans import exposure, weaknesses
from vulnspark.plans.repair import repair_store
from vulnspark.session import session_settings
from vulnspark.sources.inputs import read_damaged_tables
from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import Store
from vulnspark.tables import ALL_TABLES, CPE

REPAIRED_AT = datetime(2025, 6, 1)


def test_repair_reports_an_outcome_per_row_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    corrupt_tables = read_damaged_tables(spark, odd_tables)
    outcomes_df = repair_store(corrupt_tables, str(tmp_path / "first"), 2, REPAIRED_AT)
    assert collect_sorted_rows(
        outcomes_df, "table_name", "row_no", "outcome", "_modified_at"
    ) == [
        ("cve_cpe", 0, "superseded", None),
        ("cve_cpe", 1, "kept", AUDIT_TIMESTAMP),
        ("cve_cpe", 2, "renumbered", REPAIRED_AT),
        ("cve_cpe", 3, "orphan", None),
        ("cve_cpe", 4, "invalid", None),
        ("cve_impact", 0, "kept", AUDIT_TIMESTAMP),
        ("cve_impact", 1, "invalid", None),
        ("cves", 0, "kept", AUDIT_TIMESTAMP),
        ("cves", 1, "superseded", None),
        ("cves", 2, "invalid", None),
    ]
    store = Store.open(spark, str(tmp_path / "first"))
    renumbered_row, kept_row = collect_sorted_rows(
        store.table(CPE), "match_criteria_id", "id", "cpe23_uri"
    )
    assert kept_row == ("m", "7", "later") and renumbered_row[1] != "7"
    assert collect_sorted_rows(store.quarantined("cve_cpe"), "cve_id", "outcome")[
        -1
    ] == (oddities.B, "orphan")

    row_no = F.monotonically_increasing_id()
    repaired_tables = {
        t: materialize(store.table(t).withColumn("row_no", row_no)) for t in ALL_TABLES
    }
    assert (
        collect_sorted_rows(
            repair_store(repaired_tables, str(tmp_path / "second"), 1), "outcome"
        )
        == [("kept",)] * 4
    )


def test_release_exposure_matches_exact_versions_and_ranges(spark):
    def make_match(version, vulnerable=True, **bounds):
        base_match = match("m", f"cpe:2.3:a:x:one:{version}", vulnerable)
        return base_match | {f"version{name}": value for name, value in bounds.items()}

    overlapping_matches = [
        make_match("*", StartIncluding="1.2", EndExcluding="1.10"),
        make_match("*", StartExcluding="1.2", EndIncluding="1.9.0"),
    ]
    ratings = [
        make_rating("3.1", score=9.0),
        make_rating("3.1", score=4.0),
        make_rating("2.0", score=10.0),
    ]
    ignored_matches = [
        make_match("*", False),
        make_match("*", EndExcluding="2a"),
        make_match("-"),
    ]
    records = [
        record("A", matches=[make_match("*")]),
        record("A", ratings=ratings, matches=overlapping_matches),
        record(
            "B",
            matches=[make_match("01.10.0"), make_match("*", StartExcluding="9" * 30)],
        ),
        record("B", matches=[make_match("*")], vulnStatus="invalid"),
        record(
            "C",
            ratings=ratings[:1],
            matches=[*ignored_matches, make_match("1.9", EndExcluding="1")],
        ),
    ]
    expected = {
        "0": (0, None),
        "1.2.0": (1, Decimal("4.0")),
        "1.9": (2, Decimal("9.0")),
        "1.10": (1, None),
        "9" * 30: (0, None),
        "1" + "0" * 30: (1, None),
        "1.5beta": (0, None),
        None: (0, None),
    }
    releases = [
        ("x", product, version)
        for product in ("one", "one", "two")
        for version in expected
    ]
    pages_df = make_df(spark, "feed_pages", [page(1, 0, *records)] * 2)
    rows = exposure.compute_release_exposure(
        spark.createDataFrame(releases, exposure.RELEASE_KEY), pages_df
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert {row.version: row[3:] for row in rows if row.product == "one"} == expected
    assert {row[3:] for row in rows if row.product == "two"} == {(0, None)}


def test_covering_intervals_match_brute_force(spark):
    rng = random.Random(2)
    ranges = [(n % 25, *sorted(rng.choices(range(301), k=2))) for n in range(60)]
    ranges_df = spark.createDataFrame(ranges, "owner int, low bigint, high bigint")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        points_df = intervals.with_sorted_index(
            spark.range(600).selectExpr("id % 300 AS value")
        )
    coverage_df = intervals.aggregate_covering_intervals(
        points_df, intervals.trim_overlaps(ranges_df, "owner"), "owner"
    )
    owners_by_point = [
        {owner for owner, low, high in ranges if low <= point < high}
        for point in range(300)
    ]
    assert collect_sorted_rows(coverage_df) == [
        (point, point, len(owners), max(owners, default=None))
        for point, owners in enumerate(owners_by_point)
    ]


def test_ranks_weakness_codes_by_total_score(spark, tmp_path):
    def make_weakness_record(cve_id, codes, score=None, published="2020-06-01"):
        entries = [None, *({"description": [{"value": code}, {}]} for code in codes)]
        ratings = [make_rating("3.1", score=score)] if score else []
        return record(cve_id, published, ratings, weaknesses=entries)

    records = [
        make_weakness_record("A", "z", 9.9),
        make_weakness_record("A", "xxy", 4.0),
        make_weakness_record("B", "y"),
        make_weakness_record("C", "w", published="2021-01-01T00:30:00+01:00"),
        make_weakness_record("D", "v", 7.0),
        make_weakness_record("E", "", 9.0),
    ]
    pages_df = make_df(spark, "feed_pages", [page(1, 0, *records)] * 2)
    assert collect_sorted_rows(
        weaknesses.rank_weakness_codes(
            weaknesses.backfill_weaknesses(pages_df, str(tmp_path))
        )
    ) == [
        (2020, "v", 1, 0.25, Decimal("7.0"), 7.0, 1),
        (2020, "w", 1, 0.25, Decimal("0.0"), None, 4),
        (2020, "x", 1, 0.25, Decimal("4.0"), 4.0, 2),
        (2020, "y", 2, 0.5, Decimal("4.0"), 4.0, 3),
    ]
