"""A small dataset covering all input tables, in which nearly every row is an edge case.

All data, including the deliberately corrupted page bodies, is synthetic.
"""

import json
from datetime import datetime
from decimal import Decimal
from math import inf, nan

from tests.building import (
    CVSS_VECTOR,
    cpe,
    header,
    match,
    page,
    make_rating,
    record,
    make_staged_row,
    make_cpe_row,
    make_impact_row,
    text,
)

A, B, C, D, E, F, G, H = (f"CVE-2020-{number:04}" for number in range(1, 9))
NEW, OTHER_NEW = "CVE-2025-0001", "CVE-2025-0002"
SPECIAL_CHARS_TEXT = 'line\r\nbreak "quote" \\ tab\t é 😀 \u2028 trailing '

TIMES = (
    "2021-03-14",
    "2021-03-14T02:30:00",
    "2021-03-14 02:30:00.5Z",
    "2021-03-14T02:30:00.123456+05:30",
    "2021-03-14T02:30:00-00:30",
    "2021-03-14T02:30:00+23:59",
    "2020-02-29T23:59:59.999999",
    "1582-10-10",
    "2021-02-30",
    "2021-3-14",
    "2021",
    " 2021-03-14",
    "2021-03-14\n",
    "2021-03-14Z",
    "2021-03-14T02:30",
    "2021-03-14T24:00:00",
    "2021-03-14T02:30:60",
    "2021-03-14T02:30:00.1234567",
    "2021-03-14T02:30:00+0530",
    "２０２１-03-14",
    "0000-01-01",
    "",
    None,
)
VERSIONS = (*"2.0 2 2.00 3 3.10 3.1 3.11 3. 3,1 10".split(), " 3.1", "3.1\n", "", None)
SCORES = (5.25, 5.85, 0.05, -0.05, 1e-9, 99.94, 99.95, -99.95, 1e300, inf, nan, None)


def _make_feed_pages():
    critical_rating = make_rating("3.1", "CRITICAL", "NETWORK", 5.9, 3.9, 9.8)
    mixed_version_rating = make_rating("3.0", "LOW", "LOCAL") | {
        "baseSeverity": "HIGH",
        "acInsufInfo": True,
    }
    low_rating = make_rating("3.10", "LOW", score=2)
    record_with_duplicates = record(
        A,
        ratings=[
            make_rating("2.0", "HIGH", "NETWORK", 10, 10),
            critical_rating,
            low_rating,
        ],
        matches=[
            match("m1", cpe("x:one")),
            match("m2", "cpe:2.3:a"),
            match("m1", cpe("x:two"), False),
        ],
        references=[
            {"url": "https://example.org", "source": "s"},
            {"url": "https://example.org"},
        ],
        descriptions=[
            {"lang": "en", "value": ""},
            {"lang": "en", "value": SPECIAL_CHARS_TEXT},
        ],
        lastModified="2019-01-01",
    )
    record_with_nulls = record(
        B,
        descriptions=None,
        metrics={
            "cvssMetricV40": [],
            "cvssMetricV2": [mixed_version_rating],
            "cvssMetricV31": None,
        },
        configurations=[
            None,
            {"nodes": None},
            {"nodes": [None, {"cpeMatch": [match("m", "")]}]},
        ],
        Id="shouting",
        note=None,
        weaknesses=[None, {}, {"description": [None, {"value": "W-1"}, {"value": ""}]}],
    )
    critical_record = record(
        NEW,
        ratings=[make_rating("3.0", "CRITICAL"), critical_rating, make_rating("3.1")],
        matches=[
            match("m1", cpe("x:gone")),
            match("m1", cpe("x:kept")),
            match("m2", cpe("y:os"), False),
        ],
    )
    invalid_records = [
        None,
        {},
        {"cve": None},
        record(
            "CVE-2020-" + "9" * 12,
            matches=[match("m" * 51, None, None), match("m", "x")],
        ),
        record(C, vulnStatus="analyzed", descriptions=[None], references=[{}]),
        record(C, ratings=[make_rating("3.1", "high"), make_rating("3.1", "HIGH")]),
        record(C, metrics={"cvssMetricV30": [None]}),
    ]
    valid_body = page(0, 0, record(D))["body"]
    malformed_bodies = (
        None,
        "",
        " \r\n\t",
        "null",
        "{}",
        "<html>",
        valid_body[:-1],
        valid_body[:-2],
        valid_body[: len(valid_body) // 2],
        valid_body + " x",
        valid_body + "}",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"vulnerabilities": null}',
        '{"vulnerabilities": {}}',
        '{"vulnerabilities": "[]"}',
        '{"Vulnerabilities": []}',
        json.dumps({"inner": json.loads(valid_body)}),
    )
    statuses = "Received Received Analyzed Received Modified Modified Modified Analyzed".split()
    rerated_record = record(NEW, ratings=[make_rating("3.0", "LOW")])
    scored_records = [
        record(f"CVE-2-{n}", ratings=[make_rating("2.0", impact=s)])
        for n, s in enumerate(SCORES)
    ]
    pages = [
        page(1, 0, record_with_duplicates, record_with_nulls, total=9),
        page(1, 2),
        page(1, 5, critical_record, record(""), record("😀" * 20), total=100),
        page(1, 6, record(OTHER_NEW), *invalid_records),
        page(1, 8, record(E, "2024-05-01T02:00:00+02:00", [critical_rating])),
        page(2, 0, record(A), status_code=502),
        page(
            2,
            2,
            record(
                A, ratings=[make_rating("3.1")], matches=[match("m3", cpe("z:one"))]
            ),
        ),
        page(2, 4, rerated_record, fetched_at=datetime(2024, 12, 31, 23)),
        page(
            3, 0, *(record(f"CVE-1-{n}", time) for n, time in enumerate(TIMES)), size=0
        ),
        page(
            3,
            1,
            *(record(F, ratings=[make_rating(version, "LOW")]) for version in VERSIONS),
        ),
        page(3, 2, *scored_records[:-3], scored_records[-1]),
        page(3, 4, *scored_records[-3:-1]),
        page(
            3,
            3,
            record(
                H, ratings=[critical_rating, low_rating, make_rating("3.1", score=5.04)]
            ),
        ),
        page(4, 10, body=f" \n{valid_body}\r\n"),
        page(5, 0, total=None),
        *(page(6, n, body=body) for n, body in enumerate(malformed_bodies)),
        *(
            page(
                9,
                n,
                *[record(G, vulnStatus=status, lastModified=f"202{n % 3}-01-01")] * 2,
            )
            for n, status in enumerate(statuses * 2)
        ),
    ]
    return pages + pages[::3]


_REJECTED_TEXTS = {
    "CVE-2019-0001": f"CVE-2019-0001 repeats CVE-2019-0002, not {B}",
    "CVE-2019-0002": f"see cve-2019-0001, CVE-2019-001 and X{A}.",
    "CVE-2019-0003": "see CVE-2019-0004",
    "CVE-2019-0004": "see CVE-2019-0005",
    "CVE-2019-0005": "see CVE-2019-0004",
    "CVE-2019-0006": "see CVE-2019-00061",
    "CVE-2019-0007": "see CVE-2019-0008",
    "CVE-2019-0008": "only CVE-2019-0008",
}
_CPE_NAMES = (
    "",
    "cpe:2.3:a",
    "cpe:/a:old:style:1",
    cpe(r"v:x\:y"),
    cpe(r"v\\:back"),
    cpe(r"v:c\+\+"),
    cpe("v:line\nbreak"),
    cpe("V:One "),
    cpe("v:\uffff"),
    cpe("v:😀"),
    cpe("v:one") + "\\",
    cpe("v:one") + ":\\",
    cpe("v:one") + "\n",
    "cpe:2.3" + ":" * 11,
)
_VECTORS = (
    "",
    "AV:N/AC:L/Au:S/C:P/I:P/A:C",
    "A:H/I:H/C:H/S:C/UI:N/PR:L/AC:L/AV:N/E:X/MAV:L",
    "AV:P/AC:H/PR:H/UI:R/S:C/C:N/I:N/A:N",
    CVSS_VECTOR + "/AV:N",
    CVSS_VECTOR + " ",
    CVSS_VECTOR.replace("S:U", "S:X"),
    CVSS_VECTOR.replace("AV:N", "AV:NETWORK"),
    CVSS_VECTOR.lower(),
)
_URLS = (
    "https://example.org/shared",
    "HTTPS://user:a@b@WWW.Example.ORG:8080/a b?q=@#x",
    "http://ÉXAMPLE.org:",
    "http://example.org:80x?",
    "http://[::1]:80/",
    "http://example.org\n",
    " http://example.org",
    "svn+ssh://example.org",
    "http://@:1/",
    "example.org",
    "",
)


def _stored():
    scores = {"impact_score": Decimal("6.0"), "exploitability_score": Decimal("10.0")}
    return {
        "cves": [
            header(A, datetime(2020, 1, 1)),
            header(
                B,
                datetime(2022, 12, 31),
                last_modified_at=datetime(2022, 12, 30, 23, 59, 59, 500),
            ),
            header(
                C,
                datetime(2022, 12, 31, 0, 0, 0, 1),
                source_identifier=SPECIAL_CHARS_TEXT,
            ),
            header(D, datetime(2024, 4, 30, 23, 59, 59, 999999)),
            header(E, datetime(2021, 3, 14, 2, 30)),
            header(F, datetime(2024, 5, 1)),
            header(
                G,
                datetime(1969, 12, 31, 23, 59, 59, 999999),
                last_modified_at=datetime(2021, 1, 1),
            ),
            header(H, source_identifier=""),
            header("CVE-2019-0009", status="Rejected"),
            *(header(cve_id, status="Rejected") for cve_id in _REJECTED_TEXTS),
        ],
        "cve_impact": [
            *(
                make_impact_row(cve_id, "3.1", "HIGH", access_vector="LOCAL", **scores)
                for cve_id in (A, B, C, D, E, F, G)
            ),
            make_impact_row(
                A, "2.0", "LOW", access_vector="NETWORK", authentication="SINGLE"
            ),
            make_impact_row(H, "3.0", "CRITICAL", access_vector="PHYSICAL", **scores),
            make_impact_row(H, "3.1"),
            *(
                make_impact_row(cve_id, version, "NONE", vector)
                for cve_id, vector in zip([*_REJECTED_TEXTS, "CVE-2019-0009"], _VECTORS)
                for version in ("2.0", "3.0")
            ),
        ],
        "cve_description": [
            text(A, "SQL-Injection in sql_mode; NoSQL, SQLi, ſql"),
            text(A, "inyección SQL", "es"),
            text(B, SPECIAL_CHARS_TEXT),
            text(C, ""),
            text(D, "sql injection", "EN"),
            text(E, "NoSQL injection"),
            *(text(cve_id, "injectionésql") for cve_id in (F, G, H)),
            *(text(*entry) for entry in _REJECTED_TEXTS.items()),
        ],
        "cve_cpe": [
            *(
                make_cpe_row(i, f"n{n}", name)
                for n, name in enumerate(_CPE_NAMES)
                for i in (A, E)
            ),
            *(make_cpe_row(i, "m1", cpe("x:one")) for i in (A, B, C, F)),
            *(make_cpe_row(i, "os", cpe("y:os"), False) for i in (A, B)),
            make_cpe_row(B, "self", cpe("y:one"), False),
            make_cpe_row(C, "\uffff", cpe("y:os")),
            make_cpe_row(C, "😀", cpe("y:chip"), False),
            make_cpe_row(H, "m1", cpe("y:alone")),
            make_cpe_row(H, "m2", cpe("y:alone"), False),
        ],
        "cve_references": [
            *({"cve_id": A, "url": url, "source": None} for url in _URLS),
            {"cve_id": C, "url": _URLS[0], "source": ""},
            {"cve_id": C, "url": "chain", "source": "s "},
            {"cve_id": "CVE-2019-0001", "url": "chain", "source": "s"},
            {"cve_id": D, "url": "chain ", "source": "s"},
        ],
    }


def _make_staged_tables():
    def make_raw_header(cve_id, modified_at="2021-01-01", **columns):
        return header(cve_id, "2020-01-01", last_modified_at=modified_at, **columns)

    def make_raw_rating(cve_id, version="3.1", **columns):
        defaults = {
            "cve_id": cve_id,
            "version": version,
            "base_score": 1.0,
            "vector_string": "",
        }
        return defaults | columns

    rows_by_table = {
        "staged_cves": [
            *(make_raw_header(A, time) for time in TIMES),
            make_raw_header(B, "2001-01-01", status="Modified"),
            make_raw_header(G, "2021-01-01T01:00:00+01:00", status="Modified"),
            *(
                make_raw_header(NEW, status=status)
                for status in ("Received", "Modified", "Unknown", "")
            ),
            make_raw_header(OTHER_NEW, source_identifier=None),
            *(
                make_raw_header(cve_id)
                for cve_id in (None, "", A.lower(), "😀" * 20, A + " " * 8)
            ),
        ],
        "staged_impact": [
            *(make_raw_rating(A, version) for version in VERSIONS),
            *(make_raw_rating(B, base_score=score) for score in SCORES),
            *(
                make_raw_rating(C, f"4.{n % 10}", impact_score=score)
                for n, score in enumerate(SCORES)
            ),
            make_raw_rating(D, access_vector="HIGH ", authentication="none"),
            *(make_raw_rating(cve_id) for cve_id in (None, NEW, OTHER_NEW, A + " ")),
        ],
        "staged_cpe": [
            make_cpe_row(A, "m1", cpe("x:changed"), False),
            *(
                make_cpe_row(A, "fresh", name)
                for name in (None, "first", "second", None)
            ),
            *(
                make_cpe_row(A, key, "x")
                for key in (None, "", "M1", "k" * 50, "k" * 51)
            ),
            *(
                make_cpe_row(i, "m", "x")
                for i in (NEW, OTHER_NEW, None, "", NEW, "never")
            ),
        ],
    }
    staged_tables = {}
    for name, batch in rows_by_table.items():
        staged_rows = [
            make_staged_row(seq, row, staged_at=datetime(2025, 1, 1 + seq * 7 % 23))
            for seq, row in enumerate(batch)
        ]
        staged_tables[name] = staged_rows + staged_rows[::2]
    return staged_tables


def _make_requests():
    bounds = [
        *((time, None) for time in TIMES),
        *((None, time) for time in TIMES),
        ("2022-12-31", "2022-12-31"),
        ("2022-12-31T00:00:00.000001", "2024-04-30T23:59:59.999998"),
        ("0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59.999999"),
        ("2023-01-01", "2020-01-01"),
    ]
    request_params = [
        *(
            {"endpoint": "cve", "cve_id": i}
            for i in (A, A, F, A.lower(), A + " ", "%", "", None)
        ),
        {"endpoint": "CVE", "cve_id": A},
        {"endpoint": "worst_products"},
        *(
            {"endpoint": endpoint, "min_published_at": lower, "max_published_at": upper}
            for endpoint in ("highest_impact", "highest_exploitability")
            for lower, upper in bounds
        ),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 1, 1 + request_id % 2, 1),
            **params,
        }
        for request_id, params in enumerate(request_params)
    ]
    return requests + requests[::2]


def _make_corrupt_tables():
    rows = {
        "damaged_cves": [
            header(A),
            header(A, _modified_at=None),
            header(B, status="analyzed"),
        ],
        "damaged_impact": [
            make_impact_row(A, "3.1"),
            make_impact_row(A, "3.1", "high"),
        ],
        "damaged_cpe": [
            make_cpe_row(A, "m", "earlier") | {"id": 7},
            make_cpe_row(A, "m", "later") | {"id": 7},
            make_cpe_row(A, "M", "x")
            | {"id": 7, "_created_at": None, "_modified_at": None},
            make_cpe_row(B, "m", "x"),
            make_cpe_row(B, "m", None),
        ],
    }
    return {
        name: [row | {"row_no": n} for n, row in enumerate(rows[name])] for name in rows
    }


def tables():
    """Return the rows of every input table, keyed by table name."""
    raw_tables = {"feed_pages": _make_feed_pages(), "api_requests": _make_requests()}
    return raw_tables | _stored() | _make_staged_tables() | _make_corrupt_tables()
