"""Test I/O and shuffle costs: work scales with batch size, and large tables are shuffled once."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.building import (
    cpe,
    make_df,
    header,
    match,
    page,
    make_rating,
    record,
    make_staged_row,
    make_cpe_row,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from vulnspark.operators import group_graph
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.plans import load
from vulnspark.plans.deletes import delete_cves, prune_stale_children
from vulnspark.plans.staged import upsert_as_deltas
from vulnspark.queries import reports
from vulnspark.session import session_settings
from vulnspark.sources import portion
from vulnspark.sources import store as stores
from vulnspark.sources.store import Store
from vulnspark.streaming import state
from vulnspark.streaming.live_reports import LiveReport
from vulnspark.streaming.orphans import OrphanBuffer
from vulnspark.tables import ALL_TABLES, CPE, CVES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_cves_df(spark, count):
    return make_df(
        spark, "cves", [header(f"CVE-{1990 + n % 32}-{n}") for n in range(count)]
    )


def count_rows_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows
        for path in directory.rglob("part-*.parquet")
    }


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that counts the rows in the input files of all writes since its last call."""
    df_class, row_counts = type(spark.range(0)), {}
    original_write = df_class.write.fget

    def write_spy(df):
        row_counts.update(
            {uri: pq.read_metadata(uri).num_rows for uri in df.inputFiles()}
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    monkeypatch.setattr(df_class, "persist", lambda df: df)
    return lambda: sum(row_counts.pop(uri) for uri in list(row_counts))


def test_small_batches_write_only_deltas_until_compaction(spark, tmp_path, monkeypatch):
    store = Store.create(spark, str(tmp_path), 32, {CVES: make_cves_df(spark, 3200)})
    base_row_counts = count_rows_by_file(tmp_path / "cves")
    assert len({path.parent for path in base_row_counts}) == 32

    def upsert_batch(batch_id):
        headers = [
            header(f"CVE-{1990 + n}-{n}", f"20{batch_id:02}-01-01") for n in range(32)
        ]
        rows = [
            make_staged_row(seq, row)
            for seq, row in enumerate(headers, start=32 * batch_id)
        ]
        upsert_as_deltas(store, CVES, make_df(spark, "staged_cves", rows).coalesce(1))

    for num_batches, batch_id in enumerate([*range(10, 20), *range(10)], start=1):
        upsert_batch(batch_id)
        assert sum(count_rows_by_file(tmp_path).values()) == 3200 + 32 * num_batches
    assert count_rows_by_file(tmp_path / "cves") == base_row_counts
    rows_before_compaction = collect_sorted_rows(store.table(CVES))
    assert (
        len(rows_before_compaction) == 3200
        and sum(row[1].year == 2019 for row in rows_before_compaction) == 32
    )
    assert (
        store.shard_with(CVES, "CVE-1990-0").filter("year(published_at) = 2019").count()
        == 1
    )

    monkeypatch.setattr(stores, "COMPACTION_BYTES", 0)
    upsert_batch(0)
    assert sum(count_rows_by_file(tmp_path).values()) == 3200
    assert collect_sorted_rows(store.table(CVES)) == rows_before_compaction


def test_delta_load_matches_ids_and_timestamps_of_direct_load(
    spark, tmp_path, monkeypatch
):
    direct_store, delta_store = (
        Store.create(spark, f"{tmp_path}/{n}", 2) for n in ("plain", "deferred")
    )
    newer_page = page(
        2, 0, record("A", ratings=[make_rating("3.1", "HIGH")]), record("B")
    )
    older_page = page(
        1, 0, record("A", ratings=[make_rating("3.1", "LOW"), make_rating("2.0")])
    )
    for day, batch in enumerate(
        [[newer_page], [older_page, newer_page, page(3, 0, record("B"))]], start=1
    ):
        pages_df = make_df(spark, "feed_pages", batch)
        loaded_at = datetime(2025, 1, day)
        load.load_with_quarantine(direct_store, pages_df, loaded_at)
        load.load_as_deltas(delta_store, pages_df, loaded_at)
    assert not list(tmp_path.glob("deferred/*/shard=[0-9]"))
    for table in ALL_TABLES:
        assert collect_sorted_rows(delta_store.rows(table)) == collect_sorted_rows(
            direct_store.rows(table)
        )

    monkeypatch.setattr(stores, "BROADCAST_ROWS", 0)
    correction = make_staged_row(1, header("B", "2001-01-01"))
    upsert_as_deltas(delta_store, CVES, make_df(spark, "staged_cves", [correction]))
    delete_cves(delta_store, spark.createDataFrame([("A",)]))
    assert collect_sorted_rows(delta_store.table(CVES), "id", "published_at") == [
        ("B", datetime(2001, 1, 1))
    ]


def test_few_shards_are_written_and_pruned_without_shuffle(
    spark, tmp_path, written_plans
):
    ids = [f"CVE-{2000 + n % 4}-{n}" for n in range(40)]
    rows = [make_cpe_row(cve_id, key, "x") for cve_id in ids for key in ("kept", "old")]
    store = Store.create(
        spark, str(tmp_path), 4, {CPE: make_df(spark, "cve_cpe", rows)}
    )
    feed_page = page(1, 0, record(ids[0], matches=[match("kept", "x")]))
    deleted_df = prune_stale_children(store, make_df(spark, "feed_pages", [feed_page]))

    assert collect_sorted_rows(deleted_df, "cve_id", "item_key") == [(ids[0], "old")]
    assert store.table(CPE).count() == 79
    assert written_plans and not any(
        "hashpartitioning(shard" in plan for plan in written_plans
    )
    for path in count_rows_by_file(tmp_path / "cve_cpe"):
        file_cve_ids = pq.read_table(path)["cve_id"].to_pylist()
        assert file_cve_ids == sorted(file_cve_ids)
        assert {f"shard={int(cve_id[4:8]) % 4}" for cve_id in file_cve_ids} == {
            path.parent.name
        }


def test_batch_too_large_to_broadcast_excludes_unaffected_cves_from_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(portion, "BROADCAST_ROWS", 0)
    store = Store.create(spark, str(tmp_path), 2, {CVES: make_cves_df(spark, 2000)})
    ids = sorted((f"CVE-{1990 + n % 32}-{n}",) for n in range(200))

    def get_merge_candidate_ids():
        store_slice = portion.StoreSlice.touched_by(
            store, spark.createDataFrame(ids, "id string"), "id"
        )
        return collect_sorted_rows(store_slice.rows(CVES), "id")

    assert get_merge_candidate_ids() == ids

    # A saturated bitmap yields false positives, which the merge must leave unchanged.
    monkeypatch.setattr(portion, "_BITMAP_WORDS", 4)
    assert set(ids) < set(get_merge_candidate_ids())
    rows_before = set(collect_sorted_rows(store.table(CVES)))
    feed_page = page(1, 0, *(record(cve_id) for (cve_id,) in ids))
    load.load_with_quarantine(store, make_df(spark, "feed_pages", [feed_page]))
    rows_after = collect_sorted_rows(store.table(CVES))
    assert (
        len(rows_after) == 2000
        and [row[:1] for row in rows_after if row not in rows_before] == ids
    )


def test_merged_table_size_stays_bounded_on_repeated_keys(spark, tmp_path):
    table = state.MergedTable(
        spark,
        str(tmp_path),
        "id bigint, sent int",
        lambda df: get_latest_per_key(df, ["id"], "sent"),
    )
    for batch_id in range(20):
        batch_df = spark.range(0, 10 if batch_id else 100, 1, 1).selectExpr(
            "id", f"{batch_id} AS sent"
        )
        for _ in range(2 if batch_id == 5 else 1):
            table.add(batch_df, batch_id)
        assert sum(count_rows_by_file(tmp_path / f"upto={batch_id}").values()) == (
            10 if batch_id else 100
        )
    assert collect_sorted_rows(table.read().groupBy("sent").count()) == [
        (0, 100),
        (19, 10),
    ]


def test_snapshot_lookup_uses_partition_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "ROWS_PER_PART", 100)
    snapshot = state.Snapshot(
        make_cves_df(spark, 800).select("id"), "id", str(tmp_path / "copy")
    )
    matched_df = snapshot.concerning(
        spark.createDataFrame([("CVE-1990-0",)], "cve_id string")
    )
    assert re.search(
        r"PartitionFilters: \[.*part#\d+L = \d", get_physical_plan(matched_df)
    )
    assert collect_sorted_rows(matched_df) == [("CVE-1990-0",)]


def test_live_report_does_not_rescan_history(spark, tmp_path, rows_read):
    report = LiveReport.severity_distribution(
        make_cves_df(spark, 4), make_df(spark, "cve_impact", []), str(tmp_path)
    )
    read_counts = []
    for batch_id, severity in enumerate(["LOW", "HIGH", "LOW", "MEDIUM"]):
        records = [
            record(f"CVE-{n}", ratings=[make_rating("3.1", severity)]) for n in range(9)
        ]
        report._update(
            make_df(spark, "feed_pages", [page(batch_id, 0, *records)]), batch_id
        )
        read_counts.append(rows_read())
    assert read_counts[1] == read_counts[2] == read_counts[3] > 0
    assert collect_sorted_rows(report.result()) == [(1, "MEDIUM", 9)]


def test_orphan_buffer_does_not_rescan_history(spark, tmp_path, rows_read):
    orphan_buffer = OrphanBuffer(make_cves_df(spark, 4), str(tmp_path))
    headers_df = spark.sql(
        "SELECT 'late' AS cve_id, timestamp_ntz '2025-01-01' AS header_staged_at"
    )
    read_counts = []
    for batch_id in range(5):
        rows = [
            make_staged_row(9 * batch_id + n, make_cpe_row("late", str(n), cpe("x:y")))
            for n in range(9)
        ]
        batch_df = make_df(spark, "staged_cpe", rows).unionByName(
            headers_df.limit(batch_id), True
        )
        orphan_buffer._route(batch_df, batch_id)
        read_counts.append(rows_read())
    assert read_counts[1] > read_counts[2] == read_counts[3] == read_counts[4] > 0
    assert collect_sorted_rows(orphan_buffer.result().groupBy("state").count()) == [
        ("staged_parent", 45)
    ]


def test_matches_are_scanned_once_and_pre_aggregated_before_shuffle(spark, odd_tables):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(reports.worst_products(spark, odd_tables))
    plan_above_scan, _ = re.split(r"FileScan parquet \[cve_id", plan)
    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]


def test_page_rank_shuffles_only_contributions_and_salts_hot_keys(spark, monkeypatch):
    plans, original_pass_on = [], group_graph._pass_on

    def pass_on_spy(contributions_df, edges_df, *args):
        if len(plans) < 2:
            assert (
                edges_df.groupBy(edges_df[0], "lane")
                .count()
                .groupBy()
                .max("count")
                .first()[0]
                < 99
            )
        placeholder_df = spark.createDataFrame([], contributions_df.schema)
        plans.append(
            get_physical_plan(original_pass_on(placeholder_df, edges_df, *args))
        )
        return original_pass_on(contributions_df, edges_df, *args)

    monkeypatch.setattr(group_graph, "_pass_on", pass_on_spy)
    monkeypatch.setattr(group_graph, "_ROWS_PER_LANE", 50)
    star_graph_df = spark.range(1200).selectExpr(
        "string(id div 2) AS group",
        "if(id % 2 = 0, 'hub', string(id)) AS node",
        "id % 2 = 0 AS is_source",
        "id % 2 = 1 AS is_target",
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        scores = dict(
            group_graph.page_rank(
                group_graph.filter_linked_members(star_graph_df), 1, 0.85
            ).collect()
        )
    assert scores["hub"] == pytest.approx(600.15 / 601**2)
    assert sum(scores.values()) == pytest.approx(1)
    for plan in plans:
        assert (
            "Exchange"
            not in plan.partition("ShuffledHashJoin")[2].partition("InMemoryTable")[0]
        )
        assert "ShuffledHashJoin" in plan and "InMemoryTable" in plan
