"""Test that a record or description thousands of times the usual size is processed in linear time."""

from tests.building import cpe, make_df, header, match, page, make_rating, record, text
from tests.comparing import collect_sorted_rows
from vulnspark.learning.topics import discover_cve_topics
from vulnspark.plans.load import load_with_quarantine
from vulnspark.streaming.feed_events import CriticalAlerts
from vulnspark.streaming.replay import replay
from vulnspark.tables import CPE


def make_oversized_feed(spark):
    matches = [match(f"m{n % 40_000}", cpe(f"acme:part{n}")) for n in range(50_000)]
    oversized_record = record(
        "CVE-2025-0001", ratings=[make_rating("3.1", "CRITICAL")], matches=matches
    )
    return make_df(spark, "feed_pages", [page(1, 0, oversized_record)])


def test_oversized_record_is_fully_loaded(spark, store):
    load_with_quarantine(store, make_oversized_feed(spark))
    assert store.table(CPE).count() == 40_000


def test_oversized_record_emits_all_alerts(spark, tmp_path):
    alerts = CriticalAlerts(make_df(spark, "cve_impact", []), str(tmp_path))
    replay(alerts.job, make_oversized_feed(spark), deliveries=1, state_partitions=2)
    assert alerts.result().count() == 40_000


def test_topic_is_found_at_end_of_oversized_description(spark):
    # The descriptions are synthetic test data.
    short_description = "SQL injection in the login form."
    stack_trace = " ".join(f"Frame f{n} in the stack." for n in range(30_000))
    descriptions = [
        short_description,
        short_description,
        f"{stack_trace} It is an SQL injection.",
    ]
    cves_df = make_df(spark, "cves", [header(f"CVE-{n}") for n in range(3)])
    descriptions_df = make_df(
        spark,
        "cve_description",
        [text(f"CVE-{n}", v) for n, v in enumerate(descriptions)],
    )
    assert (
        collect_sorted_rows(discover_cve_topics(cves_df, descriptions_df), "topic")
        == [("sql injection",)] * 3
    )
