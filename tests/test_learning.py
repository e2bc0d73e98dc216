"""Test the models for held-out accuracy, label leakage, and edge-case or empty input."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    cpe,
    make_df,
    header,
    make_cpe_row,
    make_impact_row,
    text,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from vulnspark.learning import (
    product_clusters,
    product_suggestions,
    severity,
    topics,
    v3_score,
)
from vulnspark.queries import get_all_queries, models
from vulnspark.sources.inputs import read_table, read_tables

MODEL_QUERIES = [
    name
    for name, query in get_all_queries().items()
    if query.__module__ == models.__name__
]


@pytest.fixture(scope="module")
def data_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic tables where description, CVSS v2 rating and product predict severity exactly."""
    profiles = [
        ("LOW", "LOCAL", "leaks a version number", "2.0", "3.0"),
        ("MEDIUM", "NETWORK", "slows replies down", "5.0", "5.5"),
        ("CRITICAL", "NETWORK", "runs any code", "9.0", "9.8"),
    ]
    tables = {"cve_description": [], "cve_impact": [], "cve_cpe": []}
    for i in range(270):
        cve_id, product = f"CVE-2020-{i:04}", i % 9
        level, vector, effect, score_v2, score_v3 = profiles[i % 3]
        description = f"Acme Tool{product} Server {effect}.\n" + "é😀" * (i % 2)
        tables["cve_description"] += [
            text(cve_id, description),
            text(cve_id, "nada", "es"),
        ]
        tables["cve_impact"] += [
            make_impact_row(
                cve_id, "2.0", level, base_score=Decimal(score_v2), access_vector=vector
            ),
            make_impact_row(cve_id, "3.1", base_score=Decimal(score_v3)),
        ]
        tables["cve_cpe"] += [
            make_cpe_row(cve_id, "own", cpe(f"acme:tool{product}_server")),
            make_cpe_row(cve_id, "platform", cpe("acme:os"), vulnerable=False),
            make_cpe_row(cve_id, "nameless", "cpe:2.3:a"),
        ]
    tables["cve_description"].append(text("CVE-blank", ""))
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def held_out():
    return F.col("cve_id").rlike("[37]$")


def split_train_test(result_df):
    pdf = result_df.toPandas()
    return pdf[pdf.fold == "train"], pdf[pdf.fold == "test"]


def test_predicts_synthetic_severities_on_held_out_rows(spark, planted):
    _, test = split_train_test(models.predict_severity(spark, planted))
    assert len(test) == 54 and (test.predicted == test.severity).all()


def test_predicts_synthetic_scores_on_held_out_rows(spark, planted):
    _, test = split_train_test(models.predict_v3_score(spark, planted))
    assert len(test) == 54 and np.allclose(
        test.predicted, test.v3_score.astype(float), atol=0.05
    )


def test_suggests_synthetic_products_and_none_for_empty_description(spark, planted):
    result_df = models.suggest_products(spark, planted)
    assert (
        collect_sorted_rows(result_df.where("fold = 'test'"), "hit") == [(True,)] * 54
    )
    assert collect_sorted_rows(result_df.where("fold = 'unplaced'")) == [
        ("CVE-blank", "unplaced", None, None)
    ]


def test_three_synthetic_profiles_form_three_tight_clusters(spark, planted):
    products = collect_sorted_rows(models.cluster_products(spark, planted))
    clusters = [cluster for _, _, cluster, _ in products]
    assert len(set(clusters)) == 3 and clusters == clusters[:3] * 3
    assert {(n_cves, distance) for _, n_cves, _, distance in products} == {(30, 0)}


def test_severity_beats_majority_baseline_and_ignores_case_and_test_labels(
    spark, data_dir, tmp_path
):
    result_df = models.predict_severity(spark, data_dir)
    train, test = split_train_test(result_df)
    baseline_accuracy = (test.severity == train.severity.mode()[0]).mean()
    assert (test.predicted == test.severity).mean() >= baseline_accuracy + 0.05

    descriptions_df, impact_df = read_tables(
        spark, data_dir, "cve_description", "cve_impact"
    )
    altered_label = F.when(held_out(), "LOW").otherwise(F.col("base_severity"))
    relabelled_df = impact_df.withColumn("base_severity", altered_label)
    mixed_case_df = descriptions_df.withColumn(
        "value", F.translate("value", "aeinst", "AEINST")
    )
    rerun_df = severity.train_and_predict(mixed_case_df, relabelled_df, str(tmp_path))
    assert collect_sorted_rows(rerun_df, "cve_id", "predicted") == collect_sorted_rows(
        result_df, "cve_id", "predicted"
    )


def test_predicts_only_severities_seen_in_training(spark, tmp_path):
    rows = [text("CVE-1", "a b"), text("CVE-2", ""), text("CVE-3", "c")]
    descriptions_df = make_df(spark, "cve_description", rows)
    ratings = [
        make_impact_row("CVE-1", "3.1", "HIGH"),
        make_impact_row("CVE-3", "3.1", "LOW"),
    ]
    result_df = severity.train_and_predict(
        descriptions_df, make_df(spark, "cve_impact", ratings), str(tmp_path)
    )
    assert collect_sorted_rows(result_df) == [
        ("CVE-1", "train", "HIGH", "HIGH"),
        ("CVE-2", "unrated", None, "HIGH"),
        ("CVE-3", "test", "LOW", "HIGH"),
    ]


def test_v3_score_beats_mean_baseline_and_ignores_test_labels(
    spark, data_dir, tmp_path
):
    result_df = models.predict_v3_score(spark, data_dir)
    train, test = split_train_test(result_df)
    y_true = test.v3_score.astype(float)
    train_mean = train.v3_score.astype(float).mean()
    assert np.linalg.norm(test.predicted - y_true) <= 0.7 * np.linalg.norm(
        train_mean - y_true
    )
    assert result_df.where("predicted between 0 and 10").count() == result_df.count()

    is_test_label = held_out() & (F.col("version") >= 3)
    altered_label = F.when(is_test_label, F.expr("0.1")).otherwise(F.col("base_score"))
    relabelled_df = read_table(spark, data_dir, "cve_impact").withColumn(
        "base_score", altered_label
    )
    rerun_df = v3_score.train_and_predict(relabelled_df, str(tmp_path))
    assert collect_sorted_rows(rerun_df, "cve_id", "predicted") == collect_sorted_rows(
        result_df, "cve_id", "predicted"
    )


def test_product_suggestions_meet_minimum_hit_rate_and_ignore_test_labels(
    spark, data_dir
):
    result_df = models.suggest_products(spark, data_dir)
    assert split_train_test(result_df)[1].hit.mean() >= 0.6
    assert result_df.where("(fold = 'unplaced') != (hit is null)").isEmpty()

    descriptions_df, cpe_df = read_tables(spark, data_dir, "cve_description", "cve_cpe")
    altered_label = F.when(held_out(), "cpe:2.3:a:v:the").otherwise(F.col("cpe23_uri"))
    relabelled_df = cpe_df.withColumn("cpe23_uri", altered_label)
    rerun_df = product_suggestions.train_and_suggest(descriptions_df, relabelled_df)
    assert collect_sorted_rows(rerun_df, "cve_id", "suggested") == collect_sorted_rows(
        result_df, "cve_id", "suggested"
    )


def test_clusters_explain_most_variance_and_report_distance_to_centroid(
    spark, data_dir
):
    profiles_df = product_clusters.build_product_profiles(
        *read_tables(spark, data_dir, "cve_cpe", "cve_impact")
    )
    features = profiles_df.drop("n_cves").toPandas().set_index("product")
    result = models.cluster_products(spark, data_dir).toPandas().set_index("product")
    assert sorted(result.index) == sorted(features.index)
    features = features.loc[result.index]

    residuals = features - features.groupby(result.cluster).transform("mean")
    assert np.allclose(np.linalg.norm(residuals, axis=1), result.distance)
    assert set(result.cluster) == set(range(8))
    assert (result.distance**2).sum() <= 0.4 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_topics_capture_weakness_types_and_ignore_boilerplate(spark):
    # The descriptions are synthetic test data.
    cases = [
        (
            "SQL injection in the login form allows remote attackers to read data.",
            "sql injection",
        ),
        (
            "Acme 1.2: Blind SQL injection was found in the search page.",
            "sql injection",
        ),
        (
            "The report builder is open to SQL injection by remote attackers.",
            "sql injection",
        ),
        (
            "A buffer overflow in the parser allows remote attackers to run code.",
            "buffer overflow",
        ),
        ("Buffer overflow in the SQL injection filter of Acme.", "buffer overflow"),
        ("Remote attackers can do harm.", topics.OTHER_TOPIC),
        ("", topics.OTHER_TOPIC),
    ]
    cves_df = make_df(spark, "cves", [header(f"CVE-{n}") for n in range(len(cases))])
    rows = [text(f"CVE-{n}", description) for n, (description, _) in enumerate(cases)]
    descriptions_df = make_df(spark, "cve_description", rows)
    assignments = collect_sorted_rows(
        topics.discover_cve_topics(cves_df, descriptions_df), "cve_id", "topic"
    )
    assert [topic for _, topic in assignments] == [topic for _, topic in cases]


def test_topics_are_found_regardless_of_phrasing(spark):
    # The descriptions are synthetic test data.
    templates = [
        "Acme Shop {n} allows {kind} via the {place} parameter.",
        "Version {n} of the Acme portal is vulnerable to {kind} through the {place} field.",
        "Remote attackers who can reach port {n} of the device and who know one valid account name "
        "can run code because of a {kind} when the {place} is parsed.",
        "{kind} in the {place} module of Acme {n} lets remote attackers read data.",
    ]
    weaknesses = [
        "SQL injection",
        "cross-site scripting",
        "use after free",
        "race condition",
        "XXE",
    ]
    components = ["id", "title", "search", "upload", "font", "login", "export"]
    rows = [
        text(
            str(n),
            templates[n % 4].format(
                n=n, kind=weaknesses[n % 5], place=components[n % 7]
            ),
        )
        for n in range(200)
    ]
    cves_df = make_df(spark, "cves", [header(row["cve_id"]) for row in rows])
    assignments_df = topics.discover_cve_topics(
        cves_df, make_df(spark, "cve_description", rows)
    )
    expected = {str(n): weaknesses[n % 5].lower() for n in range(200)}
    assert dict(collect_sorted_rows(assignments_df, "cve_id", "topic")) == expected


def test_each_described_cve_has_one_topic_and_yearly_shares_sum_to_one(spark, data_dir):
    result = models.description_topics(spark, data_dir).toPandas()
    n_described = (
        read_table(spark, data_dir, "cve_description").where("lang = 'en'").count()
    )
    assert result.cve_id.nunique() == len(result) == n_described
    assert result.topic.str.startswith(topics.OTHER_TOPIC).mean() < 0.2
    assert "other (withdrawn)" in set(result.topic)
    assert result.topic.value_counts().idxmax() != topics.OTHER_TOPIC
    yearly_totals = (
        result.drop_duplicates(["published_year", "topic"])
        .groupby("published_year")
        .share.sum()
    )
    assert np.allclose(yearly_totals, 1)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_returns_unique_keys_for_edge_cases_and_no_rows_for_empty_input(
    spark, odd_tables, tmp_path, name
):
    keys = [row[0] for row in get_all_queries()[name](spark, odd_tables).collect()]
    assert len(keys) == len(set(keys)) > 0
    assert get_all_queries()[name](spark, write_tables(tmp_path, {})).isEmpty()
