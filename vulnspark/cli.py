"""Command-line interface. Results go to stdout as JSON and progress logs go to stderr."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import vulnspark
from vulnspark.operators.segments import PageKey, filter_page_range
from vulnspark.operators.views import DEFAULT_CUTOFF
from vulnspark.plans import (
    deletes,
    end_to_end,
    exports,
    load,
    lookups,
    repair,
    reports,
    staged,
)
from vulnspark.queries import get_all_queries
from vulnspark.session import build_session
from vulnspark.sources import database, files, inputs, landing
from vulnspark.sources.outputs import write_table
from vulnspark.sources.store import Store
from vulnspark.streaming import runner
from vulnspark.streaming.feed_events import CriticalAlerts, FeedHealth, NewRevisions
from vulnspark.streaming.ingest import ingest
from vulnspark.streaming.live_reports import LiveReport
from vulnspark.tables import ALL_TABLES, CPE, CVES, IMPACT, TABLES_BY_NAME

DEFAULT_SHARDS = 8

# Exit codes: success, invalid usage, negative result (CVE not found or load stopped).
# An unhandled exception exits with 1.
OK, MISUSE, NEGATIVE = 0, 2, 3

_WATCHERS = {
    "health": lambda spark, _, output_dir: FeedHealth(spark, output_dir),
    "revisions": lambda _, read_table, output_dir: NewRevisions(
        read_table(CVES), output_dir
    ),
    "alerts": lambda _, read_table, output_dir: CriticalAlerts(
        read_table(IMPACT), output_dir
    ),
    "severity": lambda _, read_table, output_dir: LiveReport.severity_distribution(
        read_table(CVES), read_table(IMPACT), output_dir
    ),
    "products": lambda _, read_table, output_dir: LiveReport.worst_products(
        read_table(CVES), read_table(CPE), output_dir
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vulnspark").setLevel(logging.INFO)
    try:
        return options.handler(spark or build_session(), options) or OK
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        print(json.dumps({"error": str(error)}), file=sys.stderr)
        return MISUSE


def _cmd_create(spark: SparkSession, options: Namespace) -> None:
    """Create a store, either empty or from a directory of Parquet tables."""
    table_dfs = None
    if options.from_tables:
        read_table = inputs.make_table_reader(spark, options.from_tables)
        table_dfs = {table: read_table(table) for table in ALL_TABLES}
    store = Store.create(
        spark, options.store, options.shards, table_dfs, options.replace
    )
    if options.namespace:
        store.register(options.namespace)


def _cmd_load(spark: SparkSession, options: Namespace) -> int:
    """Load feed pages into a store."""
    store = Store.open(spark, options.store)
    pages = _read_feed_pages(spark, options.feed)
    start_page = PageKey(*options.start_page) if options.start_page else None
    if options.commits:
        load.load_in_batches(store, pages, options.commits, start_page)
        return OK
    pages = filter_page_range(pages, start_page, None)
    if not options.stop_on_failure:
        load.load_with_quarantine(store, pages)
        return OK
    stopped_count = (
        load.load_until_failure(store, pages).filter("outcome != 'finished'").count()
    )
    print(json.dumps({"stopped_runs": stopped_count, "outcomes_in": store.load_log}))
    return NEGATIVE if stopped_count else OK


def _cmd_stream(spark: SparkSession, options: Namespace) -> None:
    """Stream feed pages from a landing directory into a store."""
    pages = landing.stream_landed_pages(spark, options.landing, options.pages_per_batch)
    job = ingest(pages, Store.open(spark, options.store))
    runner.start(spark, job, options.checkpoint, options.every).awaitTermination()


def _cmd_watch(spark: SparkSession, options: Namespace) -> None:
    """Monitor a landing directory and publish events or live reports against static tables."""
    read_table = inputs.make_table_reader(spark, options.data)
    watcher = _WATCHERS[options.what](spark, read_table, options.folder)
    pages = landing.stream_landed_pages(spark, options.landing, options.pages_per_batch)
    runner.start(
        spark, watcher.job(pages), options.checkpoint, options.every
    ).awaitTermination()


def _cmd_write(spark: SparkSession, options: Namespace) -> None:
    """Write a Parquet batch of staged rows to one table of a store."""
    store = Store.open(spark, options.store)
    table = TABLES_BY_NAME[options.table]
    staged_df = spark.read.parquet(options.batch)
    if options.mode == "upsert":
        print(
            json.dumps(
                {"superseded_keys": staged.upsert_staged(store, table, staged_df)}
            )
        )
    elif options.mode == "append":
        staged.append_staged(store, table, staged_df)
    elif table is CVES:
        staged.upsert_newer_headers(store, staged_df)
    else:
        raise ValueError("only cves has a modification time to compare")


def _cmd_delete(spark: SparkSession, options: Namespace) -> None:
    """Delete the CVEs listed in text files, one id per line, with all their child rows."""
    deletes.delete_cves(Store.open(spark, options.store), spark.read.text(options.ids))


def _cmd_prune(spark: SparkSession, options: Namespace) -> None:
    """Delete the child rows that a CVE's latest feed record no longer lists."""
    store = Store.open(spark, options.store)
    pages = _read_feed_pages(spark, options.feed)
    print(
        json.dumps({"deleted_rows": deletes.prune_stale_children(store, pages).count()})
    )


def _cmd_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact streamed writes into the shards so that SQL views and other tools can read them."""
    store = Store.open(spark, options.store)
    for table in ALL_TABLES:
        store.compact(table)


def _cmd_repair(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a valid store from a damaged copy of the five tables."""
    damaged_tables = inputs.read_damaged_tables(spark, options.damaged)
    outcomes = repair.repair_store(
        damaged_tables, options.store, options.shards, options.repaired_at
    )
    print(json.dumps(dict(sorted(outcomes.groupBy("outcome").count().collect()))))


def _cmd_report(spark: SparkSession, options: Namespace) -> None:
    """Print one of the five reports."""
    bounds = (options.min_published_at, options.max_published_at)
    read_table = inputs.make_table_reader(spark, options.data)
    report = reports.build_all_reports(
        read_table, *bounds, options.cutoff, options.limit
    )[options.name]
    print(exports.report_json(options.name, report))


def _cmd_lookup(spark: SparkSession, options: Namespace) -> int:
    """Print the header of one CVE."""
    if Store.exists(spark, options.data):
        cves = Store.open(spark, options.data).shard_with(CVES, options.cve_id)
    else:
        cves = inputs.read_table(spark, options.data, CVES.name)
    row = (
        lookups.lookup_cve(cves, options.cve_id)
        .select(exports.build_details_json())
        .first()
    )
    print(row[0] if row else json.dumps({"error": "CVE not found"}))
    return OK if row else NEGATIVE


def _cmd_run(spark: SparkSession, options: Namespace) -> None:
    """Create a store, load a feed and publish the five reports."""
    report_dfs = end_to_end.run_pipeline(
        _read_feed_pages(spark, options.feed), options.store, options.shards
    )
    exports.export_reports(spark, report_dfs, options.folder)


def _cmd_export(spark: SparkSession, options: Namespace) -> None:
    """Export the reports, all CVE details or all nested CVE documents as JSON."""
    read_table = inputs.make_table_reader(spark, options.data)
    if options.what == "reports":
        exports.export_reports(
            spark, reports.build_all_reports(read_table), options.folder
        )
    elif options.what == "details":
        exports.export_details(read_table(CVES), options.folder)
    else:
        exports.export_documents(
            exports.build_cve_documents(read_table), options.folder
        )


def _cmd_to_database(spark: SparkSession, options: Namespace) -> None:
    """Copy the tables of a store to a relational database."""
    store = Store.open(spark, options.store)
    database.export_tables(
        {table: store.table(table) for table in ALL_TABLES}, _build_database(options)
    )


def _cmd_from_database(spark: SparkSession, options: Namespace) -> None:
    """Create a store from the five tables of a relational database."""
    source_db = _build_database(options)
    table_dfs = {
        table: database.import_table(spark, table, source_db) for table in ALL_TABLES
    }
    Store.create(spark, options.store, options.shards, table_dfs)


def _cmd_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    result = get_all_queries()[options.name](spark, options.data)
    if options.output:
        write_table(result, options.output, options.name)
    else:
        result.show(truncate=60)


def _read_feed_pages(spark: SparkSession, feed_path: str) -> DataFrame:
    if not files.exists(spark, feed_path):
        raise FileNotFoundError(f"there is no feed at {feed_path}")
    if feed_path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(inputs.SCHEMAS[inputs.PAGES_TABLE]).parquet(feed_path)
    return landing.read_landed_pages(spark, feed_path)


def _build_database(options: Namespace) -> database.Database:
    jdbc_options = (
        json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}
    )
    return database.Database(options.url, jdbc_options, options.connections)


_ARGUMENT_HELP = {
    "feed": "a landing folder of JSON pages, or a table of pages whose path ends in .parquet",
    "landing": "a landing folder of JSON pages",
    "store": "the folder of the store",
    "folder": "the folder to publish in",
    "batch": "Parquet rows with seq, staged_at and the table's data columns",
    "ids": "a text file, or a folder of them",
    "damaged": "a folder with damaged_cves.parquet, damaged_impact.parquet and so on",
    "url": "the JDBC URL of the database",
    "data": "a folder of <name>.parquet tables, or a store",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vulnspark", description=vulnspark.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_ARGUMENT_HELP[path_arg])
        return subparser

    create_parser = add_command("create", _cmd_create, "store")
    create_parser.add_argument(
        "--from-tables", metavar="FOLDER", help="start from these five tables"
    )
    create_parser.add_argument(
        "--replace", action="store_true", help="discard the rows of an old store"
    )
    create_parser.add_argument(
        "--namespace", help="also offer the tables to SQL in this namespace"
    )

    load_parser = add_command("load", _cmd_load, "feed", "store")
    load_mode_group = load_parser.add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--stop-on-failure", action="store_true", help="end a run at a failure"
    )
    load_mode_group.add_argument(
        "--commits", type=int, help="load in steps, after the last one committed"
    )
    load_parser.add_argument(
        "--start-page", type=int, nargs=2, metavar=("RUN_ID", "START_INDEX")
    )

    stream_parser = add_command("stream", _cmd_stream, "landing", "store")
    watch_parser = add_command("watch", _cmd_watch, "landing", "data", "folder")
    watch_parser.add_argument("what", choices=_WATCHERS)
    for subparser in (stream_parser, watch_parser):
        subparser.add_argument(
            "--checkpoint", required=True, help="a shared folder for the progress"
        )
        subparser.add_argument(
            "--every", help="keep running, such as '5 minutes'; else only catch up"
        )
        subparser.add_argument("--pages-per-batch", type=int, default=10_000)

    write_parser = add_command("write", _cmd_write, "batch", "store")
    write_parser.add_argument("table", choices=TABLES_BY_NAME)
    write_parser.add_argument(
        "--mode", choices=("upsert", "append", "if-newer"), default="upsert"
    )

    add_command("delete", _cmd_delete, "ids", "store")
    add_command("prune", _cmd_prune, "feed", "store")
    add_command("compact", _cmd_compact, "store")
    repair_parser = add_command("repair", _cmd_repair, "damaged", "store")
    repair_parser.add_argument(
        "--repaired-at", metavar="TIME", help="fills missing stamps; by default now"
    )

    report_parser = add_command("report", _cmd_report, "data")
    report_parser.add_argument("name", choices=reports.REPORT_NAMES)
    report_parser.add_argument(
        "--min-published-at", metavar="TIME", help="for the two score reports"
    )
    report_parser.add_argument(
        "--max-published-at", metavar="TIME", help="for the two score reports"
    )
    report_parser.add_argument(
        "--cutoff", default=DEFAULT_CUTOFF, help="cover CVEs published before this time"
    )
    report_parser.add_argument("--limit", type=int, default=reports.DEFAULT_TOP_K)

    add_command("lookup", _cmd_lookup, "data").add_argument("cve_id")
    run_parser = add_command("run", _cmd_run, "feed", "store", "folder")
    export_parser = add_command("export", _cmd_export, "data", "folder")
    export_parser.add_argument("what", choices=("reports", "details", "documents"))

    to_db_parser = add_command("to-database", _cmd_to_database, "store", "url")
    from_db_parser = add_command("from-database", _cmd_from_database, "url", "store")
    for subparser in (to_db_parser, from_db_parser):
        subparser.add_argument(
            "--jdbc-options", type=Path, help="a JSON file with the login and more"
        )
        subparser.add_argument(
            "--connections", type=int, default=database.Database.connections
        )
    for subparser in (create_parser, repair_parser, run_parser, from_db_parser):
        subparser.add_argument(
            "--shards", type=int, default=DEFAULT_SHARDS, help="about two per GB"
        )

    query_parser = add_command("query", _cmd_query, "data")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in get_all_queries().items()
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result instead of a preview"
    )
    return parser
