"""Tests for parsing raw log lines into requests. The malformed lines are synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwake.functions import clf
from logwake.operators import ingest, quality
from logwake.operators.full_record import parse_full_record
from tests.builders import START, line, make_lines, make_requests
from tests.compare import assert_rows

HOST = "a.example"
CASES = {
    line(): (HOST, "/", 200, 100, START),
    line(status=404, size="-"): (HOST, "/", 404, 0, START),
    line(path='/S?q="a%20b"'): (HOST, '/S?q="a%20b"', 200, 100, START),
    line(path="/a b"): (HOST, "", 200, 100, START),
    line().replace(" HTTP/1.1", ""): (HOST, "", 200, 100, START),
    line(offset="+0200"): (HOST, "/", 200, 100, START),
    line(status="abc"): (HOST, "/", None, 100, START),
    line(size=3_000_000_000): (HOST, "/", 200, 3_000_000_000, START),
    line(status=2**31, size=2**63): (HOST, "/", None, 0, START),
    line().removesuffix(" 100"): (HOST, "/", 200, 0, START),
    line() + "    ": (HOST, "/", 200, 100, START),
    line() + ' "-" "agent/1.0"': (HOST, "/", None, 0, START),
    line().replace("Mar", "mar"): (HOST, "/", 200, 100, None),
    line().replace("04/Mar", "31/Feb"): (HOST, "/", 200, 100, None),
    line().replace(":00 ", ":60 "): (HOST, "/", 200, 100, None),
    "garbage": (None, "", None, 0, None),
    "": (None, "", None, 0, None),
    None: (None, "", None, 0, None),
}

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)
WORDS = st.text(
    st.characters(min_codepoint=33, exclude_categories=["Cs"]), min_size=1, max_size=9
)
FRAGMENTS = st.sampled_from(
    [*line().split(" "), *' \t\n"][-7é', "  ", '" ', " 404", line()]
)


def test_extracts_valid_fields_from_each_line(spark):
    expected = [(line_id, *fields) for line_id, fields in enumerate(CASES.values())]
    assert_rows(make_requests(spark, list(CASES)), expected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamps_are_independent_of_time_zone_and_ansi_mode(
    spark, configure, zone, ansi
):
    configure("spark.sql.session.timeZone", zone)
    configure("spark.sql.ansi.enabled", ansi)
    nonexistent_local_times = [datetime(2024, 3, 10, 2, 30), datetime(2011, 12, 30, 12)]
    values = [*(line(time=time) for time in nonexistent_local_times), *CASES]
    times = [*nonexistent_local_times, *(fields[-1] for fields in CASES.values())]
    assert_rows(
        make_requests(spark, values).select("line_id", "time"), enumerate(times)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            WORDS, WORDS, st.integers(0, 999), st.integers(0, 2**63 - 1), st.datetimes()
        ),
        min_size=20,
        max_size=40,
    )
)
def test_format_and_parse_round_trip(spark, records):
    records = [
        (*fields, time.replace(microsecond=0, fold=0)) for *fields, time in records
    ]
    values = [
        line(host, time, path, status, size)
        for host, path, status, size, time in records
    ]
    assert_rows(make_requests(spark, values).drop("line_id"), records)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=100, max_size=150)
)
def test_parser_matches_python_regex_on_arbitrary_text(spark, values):
    def extract_field(pattern, value):
        match = re.search(pattern.replace(r"\z", r"\Z"), value, re.ASCII)
        return match and match[1]

    def extract_int(pattern, value, bits):
        text = extract_field(pattern, value)
        return int(text) if text and int(text) < 2**bits else None

    expected = [
        (
            line_id,
            extract_field(clf.HOST_PATTERN, value),
            extract_field(clf.TIMESTAMP, value),
            extract_field(clf.PATH_PATTERN, value) or "",
            extract_int(clf.STATUS_PATTERN, value, 31),
            extract_int(clf.CONTENT_SIZE_PATTERN, value, 63),
        )
        for line_id, value in enumerate(values)
    ]
    assert_rows(ingest.parse_access_log(make_lines(spark, values)), expected)


def test_fills_missing_sizes_with_given_default(spark):
    parsed = ingest.parse_access_log(make_lines(spark, [line(size="-"), line(size=7)]))
    assert_rows(
        ingest.fill_missing_size(parsed, default=-1).select("content_size"),
        [(-1,), (7,)],
    )


def test_prepare_requests_supports_caching(spark):
    requests = ingest.prepare_requests(make_lines(spark, [line()]), cache=True)
    assert requests.is_cached
    requests.unpersist()


def test_null_counts_cover_every_column_by_default(spark):
    counts = quality.null_counts(
        make_requests(spark, [line(), line(size="-"), None])
    ).first()
    assert counts.asDict() == dict(
        line_id=0, host=1, path=0, status=1, content_size=0, time=1
    )


def test_full_record_parses_all_fields_and_converts_time_to_utc(spark):
    combined = (
        line(offset="+0530").replace("- -", "- kim") + ' "http://b.example/" "Agent 1"'
    )
    records = parse_full_record(make_lines(spark, [combined, " " + line()])).drop(
        "line_id"
    )
    request_fields = ("GET", "/", "HTTP/1.1", 200, 100, "http://b.example/", "Agent 1")
    valid_row = (True, HOST, None, "kim", datetime(2024, 3, 4, 3, 30), *request_fields)
    assert_rows(records, [valid_row, (False, *[None] * 11)])
