"""Test column expressions against hand-computed expected values."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vulnspark.functions import conversions, cpe, cvss, text
from vulnspark.functions.keys import row_id
from vulnspark.tables import REFERENCES


def assert_function_outputs(spark, function, cases, data_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(cases)), f"n int, value {data_type}"
    )
    results = input_df.select("n", function(F.col("value"))).collect()
    assert [result for _, result in sorted(results)] == list(cases.values())


def test_to_utc_time_converts_valid_timestamps_and_nulls_invalid_ones(spark):
    cases = {
        "2021-03-14": datetime(2021, 3, 14),
        "2021-03-14T02:30:00.5Z": datetime(2021, 3, 14, 2, 30, 0, 500_000),
        "2021-03-14 02:30:00+05:30": datetime(2021, 3, 13, 21),
        "2021-03-14T02:30:00-00:30": datetime(2021, 3, 14, 3),
        **dict.fromkeys(
            ["2021-02-30", "2021", "2021-03-14T02:30", "2021-03-14\n", "", None]
        ),
    }
    assert_function_outputs(spark, conversions.to_utc_time, cases)


def test_to_version_ignores_only_trailing_zeros(spark):
    cases = {
        "3": Decimal("3.0"),
        "3.10": Decimal("3.1"),
        "3.11": None,
        "3.": None,
        "10": None,
    }
    assert_function_outputs(spark, conversions.to_version, cases)


def test_to_score_rounds_decimal_representation_half_up(spark):
    cases = {
        5.25: Decimal("5.3"),
        5.85: Decimal("5.9"),
        -0.05: Decimal("-0.1"),
        99.94: Decimal("99.9"),
        **dict.fromkeys([99.95, float("inf"), float("nan"), None]),
    }
    assert_function_outputs(spark, conversions.to_score, cases, "double")


@pytest.mark.parametrize(
    "bound", ["", "yesterday", "2021", "2021-02-30", "2021-03-14T02:30"]
)
def test_parse_time_rejects_invalid_timestamps(bound):
    with pytest.raises(ValueError):
        conversions.parse_time(bound)


def test_time_literal_converts_timezone_aware_values_to_utc(spark):
    aware_time = datetime(2021, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    literals = map(conversions.time_literal, (aware_time, aware_time.isoformat()))
    assert set(spark.range(1).select(*literals).first()) == {datetime(2020, 12, 31, 22)}


def test_product_of_also_splits_on_escaped_colons(spark):
    cases = {
        r"cpe:2.3:a:v:x\:y:1": "x\\",
        "a:b:c:d:e": "e",
        "a:b:c:d": "",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, cpe.product_of, cases)


def test_name_fields_handles_escapes_at_any_length(spark):
    wildcard_suffix = ":*" * 8
    cases = {
        rf"cpe:2.3:a:v\\:x\:y{wildcard_suffix}": ["a", "v\\", "x:y", *"*" * 8],
        "cpe:2.3:a:v:"
        + r"x\+" * 50_000
        + wildcard_suffix: ["a", "v", "x+" * 50_000, *"*" * 8],
        f"cpe:2.3:a:v:x{wildcard_suffix}\\": None,
        f"cpe:2.3:a:v:x{wildcard_suffix}:": None,
        f"cpe:2.2:a:v:x{wildcard_suffix}": None,
    }
    assert_function_outputs(spark, cpe.name_fields, cases)


def test_base_score_matches_known_cvss_vectors(spark):
    def compute_score(vector):
        metrics = {
            metric: cvss.extract_metric_value(vector, metric)
            for metric in cvss.BASE_METRICS
        }
        return cvss.base_score(**cvss.base_score_terms(metrics))

    cases = {
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": Decimal("9.8"),
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:C/C:H/I:H/A:H": Decimal("10.0"),
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N": Decimal("6.1"),
        "A:H/I:H/C:H/S:U/UI:N/PR:L/AC:L/AV:L/MAV:N": Decimal("7.8"),
        "AV:N/AC:L/PR:N/UI:N/S:C/C:N/I:N/A:N": Decimal("0.0"),
        "AV:X/AC:L/PR:N/UI:N/S:C/C:N/I:N/A:N": None,
        "AV:N/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": None,
    }
    assert_function_outputs(spark, compute_score, cases)


def test_host_of_extracts_hostname(spark):
    # The URLs, and the credentials in the first one, are synthetic test data.
    cases = {
        "HTTPS://me:a@b@WWW.Example.org:8080/a b": "www.example.org",
        "http://É.example:?q": "É.example",
        **dict.fromkeys([" http://example.org", "example.org", "http://:80/"]),
    }
    assert_function_outputs(spark, text.host_of, cases)


def test_words_are_tokenized_as_ascii_alphanumeric_runs(spark):
    assert_function_outputs(
        spark, text.words_of, {" SQL_mode2,\nKéb ": ["sql", "mode2", "b"], "": []}
    )
    cases = {"SQL-Injection sql_mode sql": 3, "NoSQL sqlsql sql2": 0}
    assert_function_outputs(spark, lambda value: text.count_word(value, "sql"), cases)


def test_row_ids_do_not_collide_when_keys_contain_delimiters(spark):
    rows = [("a", "b:c"), ("a:b", "c"), ("", "a:b:c")]
    keys_df = spark.createDataFrame(rows, "cve_id string, url string")
    assert keys_df.select(row_id(REFERENCES)).distinct().count() == 3
