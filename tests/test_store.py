"""Test store creation, staged upserts and appends, and deletes."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import (
    make_df,
    header,
    make_staged_row,
    make_cpe_row,
    make_impact_row,
    text,
)
from tests.comparing import collect_sorted_rows
from vulnspark.plans.deletes import delete_cves
from vulnspark.plans.quality import audit_tables
from vulnspark.plans.staged import append_staged, upsert_staged
from vulnspark.queries import loads, quality
from vulnspark.session import session_settings
from vulnspark.sources import portion
from vulnspark.sources.inputs import make_table_reader
from vulnspark.sources.scratch import materialize
from vulnspark.sources.store import Store
from vulnspark.tables import ALL_TABLES, CPE, CVES, DESCRIPTIONS, IMPACT

A, B = "CVE-2020-0001", "CVE-2021-0002"


@pytest.fixture(params=["one shard", "three shards", "batches too large to broadcast"])
def filled(spark, tmp_path, request, monkeypatch):
    if request.param == "batches too large to broadcast":
        monkeypatch.setattr(portion, "BROADCAST_ROWS", 0)
    n_shards = 1 if request.param == "one shard" else 3
    rows_by_table = {
        CVES: [header(A), header(B)],
        IMPACT: [make_impact_row(A, "3.1", "HIGH")],
        DESCRIPTIONS: [text(A, "one"), text(B, "two")],
        CPE: [make_cpe_row(A, "m1", "old")],
    }
    table_dfs = {
        table: make_df(spark, table.name, rows_by_table[table])
        for table in rows_by_table
    }
    return Store.create(spark, str(tmp_path / "store"), n_shards, table_dfs)


def test_create_tables_registers_five_empty_tables(spark, odd_tables):
    columns = loads.create_tables(spark, odd_tables).collect()
    assert spark.catalog.tableExists("cve_scratch.cves")
    assert len(columns) == 47 and {column.n_rows for column in columns} == {0}
    assert sorted(c[1:6] for c in columns if c.table_name == "cve_references") == [
        ("_created_at", 5, "timestamp_ntz", True, False),
        ("_modified_at", 6, "timestamp_ntz", True, False),
        ("cve_id", 2, "string", True, True),
        ("id", 1, "string", True, False),
        ("source", 4, "string", False, False),
        ("url", 3, "string", True, True),
    ]


def test_empty_table_is_readable_as_plain_parquet(spark, store):
    for table in ALL_TABLES:
        expected_dtypes = [
            (field.name, field.data_type) for field in table.stored_fields
        ]
        assert (
            spark.read.parquet(store.path(table.name)).dtypes[: len(expected_dtypes)]
            == expected_dtypes
        )


def test_create_does_not_replace_existing_store_by_default(spark, filled):
    with pytest.raises(FileExistsError):
        Store.create(spark, filled.location, 1)
    assert filled.table(CVES).count() == 2


def test_create_never_overwrites_non_store_directory(spark, tmp_path):
    (tmp_path / "cves").mkdir()
    (tmp_path / "cves" / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException):
        Store.create(spark, str(tmp_path), 1, replace=True)
    assert (tmp_path / "cves" / "notes.txt").exists()


def test_open_rejects_mismatched_or_missing_layout(spark, store, tmp_path):
    layout = json.loads((tmp_path / "store" / "layout.json").read_text())
    layout["tables"][0]["columns"][0]["max_chars"] = 30
    (tmp_path / "layout.json").write_text(json.dumps(layout))
    with pytest.raises(ValueError):
        Store.open(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path / "nowhere"))


def test_registered_tables_are_queryable_and_reflect_new_writes(spark, store):
    store.register("cve_test")
    assert spark.table("cve_test.cves").isEmpty()
    upsert_staged(
        store,
        CVES,
        make_df(spark, "staged_cves", [make_staged_row(1, header(A, "2020-01-01"))]),
    )
    assert (
        collect_sorted_rows(spark.table("cve_test.cves"))
        == collect_sorted_rows(store.table(CVES))
        != []
    )
    for table in ALL_TABLES:
        expected_dtypes = [
            (field.name, field.data_type) for field in table.stored_fields
        ]
        assert spark.table(f"cve_test.{table.name}").dtypes == expected_dtypes


def test_upsert_preserves_ids_quarantines_rejects_and_is_idempotent(spark, filled):
    rows = [
        (A, "m1", "new"),
        (A, "m2", "x"),
        (A, "m2", None),
        ("CVE-unknown", "m1", "x"),
    ]
    staged_rows = [
        make_staged_row(seq, make_cpe_row(*row)) for seq, row in enumerate(rows)
    ]
    batch_df = make_df(spark, "staged_cpe", staged_rows)
    assert upsert_staged(filled, CPE, batch_df) == 0
    rows_after_first_upsert = collect_sorted_rows(filled.table(CPE))
    assert upsert_staged(filled, CPE, batch_df) == 2

    assert collect_sorted_rows(filled.table(CPE)) == rows_after_first_upsert
    updated, inserted = collect_sorted_rows(
        filled.table(CPE), "match_criteria_id", "cpe23_uri", "id"
    )
    assert (
        updated == ("m1", "new", "1")
        and inserted[:2] == ("m2", "x")
        and inserted[2] != "1"
    )
    assert collect_sorted_rows(
        filled.quarantined("cve_cpe"), "seq", "outcome", "broken_rules"
    ) == [
        (2, "invalid", [("cve_cpe", "cpe23_uri", "required")]),
        (3, "orphan", []),
    ]


def test_upsert_rejects_batch_missing_required_columns(spark, store):
    with pytest.raises(ValueError, match="cpe23_uri"):
        upsert_staged(store, CPE, make_df(spark, "staged_cpe", []).drop("cpe23_uri"))


def test_append_deduplicates_on_converted_keys_and_preserves_existing_rows(
    spark, filled
):
    base_row = {"cve_id": A, "base_score": 1.0, "vector_string": "v"}
    rows = [
        make_staged_row(n, base_row, version=version)
        for n, version in enumerate(["3.10", "2", "2.0", "x"])
    ]
    outcomes_df = append_staged(filled, IMPACT, make_df(spark, "staged_impact", rows))

    expected = ["duplicate", "appended", "duplicate", "invalid"]
    assert collect_sorted_rows(outcomes_df, "seq", "outcome") == list(
        enumerate(expected)
    )
    assert collect_sorted_rows(filled.table(IMPACT), "version", "base_score") == [
        (Decimal("2.0"), Decimal("1.0")),
        (Decimal("3.1"), Decimal("9.8")),
    ]
    assert collect_sorted_rows(filled.quarantined("cve_impact"), "seq") == [
        (0,),
        (2,),
        (3,),
    ]


def test_delete_can_empty_shards_and_is_idempotent(spark, filled):
    ids_df = spark.createDataFrame([(A,), (A,), ("CVE-unknown",), (None,)], "id string")
    for _ in range(2):
        delete_cves(filled, ids_df)
        assert [filled.table(table).count() for table in ALL_TABLES] == [1, 0, 1, 0, 0]


def test_failed_write_leaves_table_unchanged(filled):
    rows_before = collect_sorted_rows(filled.table(CVES))
    failing_expr = F.when(
        F.col("id") == B, F.raise_error("failed for the test")
    ).otherwise("Modified")
    with pytest.raises(SparkRuntimeException):
        filled.rewrite(CVES, filled.rows(CVES).withColumn("vuln_status", failing_expr))
    assert collect_sorted_rows(filled.table(CVES)) == rows_before


def test_shard_stays_readable_and_is_recovered_after_interrupted_overwrite(
    spark, store, tmp_path
):
    def upsert_cve(seq, cve_id):
        staged_row = make_staged_row(seq, header(cve_id, "2020-01-01"))
        upsert_staged(store, CVES, make_df(spark, "staged_cves", [staged_row]))

    upsert_cve(1, A)
    (shard_dir,) = tmp_path.glob("store/cves/shard=[0-9]")
    staging_dir = shard_dir.parent / ".spark-staging-killed"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    shard_dir.rename(staging_dir / shard_dir.name)
    # Simulate a crash after the old shard's files were deleted but before its directory was.
    shard_dir.mkdir()
    assert (
        collect_sorted_rows(store.table(CVES), "id")
        == collect_sorted_rows(store.shard_with(CVES, A), "id")
        == [(A,)]
    )
    for seq in (2, 3):
        upsert_cve(seq, f"CVE-2020-000{seq}")
    assert collect_sorted_rows(store.table(CVES), "id") == [
        (A,),
        ("CVE-2020-0002",),
        ("CVE-2020-0003",),
    ]


def test_cve_years_map_to_disjoint_shards(spark, tmp_path):
    store = Store.create(spark, str(tmp_path / "store"), shards=320)
    ids_df = spark.range(20_000).selectExpr("1999 + id % 27 as year", "id")
    cves_df = ids_df.withColumn("cve_id", F.expr("concat('CVE-', year, '-', id)"))
    year_shard_pairs = (
        cves_df.select("year", store.shard_of("cve_id")).distinct().collect()
    )
    assert (
        len(year_shard_pairs)
        == len({shard for _, shard in year_shard_pairs})
        == 27 * 10
    )


def test_audit_counts_constraint_violations(spark):
    rows_by_table = {
        CVES: [
            header(A),
            header(A),
            header(B * 2, status="Unknown", source_identifier=None),
        ],
        CPE: [make_cpe_row(cve_id, "m", "x") | {"id": 1} for cve_id in (A, B, B)],
    }
    audit_df = audit_tables(
        lambda table: make_df(spark, table.name, rows_by_table.get(table, []))
    )
    assert collect_sorted_rows(audit_df.filter("n_broken > 0")) == [
        ("cve_cpe", "cve_id", "parent", 2),
        ("cve_cpe", "cve_id,match_criteria_id", "unique", 1),
        ("cve_cpe", "id", "unique", 2),
        ("cves", "id", "length", 1),
        ("cves", "id", "unique", 1),
        ("cves", "source_identifier", "required", 1),
        ("cves", "vuln_status", "domain", 1),
    ]


def test_sample_tables_pass_audit(spark, samples):
    audit_rows = quality.check_stored_tables(spark, f"{samples}/sf0.001").collect()
    assert {row.table_name for row in audit_rows} == {
        table.name for table in ALL_TABLES
    }
    assert {row.n_broken for row in audit_rows} == {0}


def test_materialize_writes_to_checkpoint_directory(spark, tmp_path):
    allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with session_settings(spark, allow_core_conf), session_settings(
        spark, checkpoint_conf
    ):
        materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
