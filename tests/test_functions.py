"""Tests for column expressions. All edge-case strings are synthetic test data."""

import csv
import io
import itertools
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import transform

from qavault.functions.csv_fields import split_record, unquote
from qavault.functions.dates import micros_between, parse_timestamp, week_of
from qavault.functions.keys import as_hex, hash_key
from qavault.functions.numbers import parse_integer, rounded_mean, truncate_float
from qavault.functions.tags import tag_mentions, tag_names
from qavault.functions.text import WHITE_SPACE, clean_text, words
from tests.support.compare import sha256


def assert_expression_results(spark, expression, schema, cases):
    """Check ``expression`` against (input, expected) pairs; an input is a value or a tuple."""
    inputs, expected = zip(*cases)
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(expression).collect()
    assert [row[0] for row in results] == list(expected)


def test_hash_key_is_sha256_of_decimal_string(spark):
    cases = [(key, sha256(key)) for key in (1, 0, -1, 2**63 - 1)] + [(None, None)]
    assert_expression_results(spark, hash_key("a"), "a bigint", cases)


def test_composite_key_is_order_sensitive_and_propagates_nulls(spark):
    cases = [
        ((10, 1), sha256("10_1").hex()),
        ((1, 10), sha256("1_10").hex()),
        ((1, None), None),
    ]
    assert_expression_results(
        spark, as_hex(hash_key("a", "b")), "a bigint, b bigint", cases
    )


def test_whitespace_constant_covers_all_unicode_whitespace():
    assert WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(0x110000))))
    assert len(WHITE_SPACE) == 29


def test_clean_text_fills_nulls_then_trims_then_truncates_by_code_point(spark):
    cases = {
        None: "0",
        "": "0",
        "NA": "0",
        " NA ": "NA",
        "none": "non",
        WHITE_SPACE: "",
        "\t\xa0ab cd": "ab ",
        "ab\U0001f600\U0001f600": "ab\U0001f600",
        "\u200bx": "\u200bx",
    }
    assert_expression_results(
        spark, clean_text("a", 3, fill="0"), "a string", cases.items()
    )


def test_null_markers_can_be_disabled(spark):
    assert_expression_results(
        spark, clean_text("a", markers=()), "a string", [("null", "null"), (None, "")]
    )


def test_words_are_distinct_and_lowercase(spark):
    cases = [(("Ünï, ünï 2", "<p>b"), ["ünï", "2", "p", "b"]), ((None, None), [])]
    assert_expression_results(spark, words("a", "b"), "a string, b string", cases)


def test_integers_are_parsed_exactly(spark):
    valid = {"3.0": 3, "-3.9": -3, "-0.5": 0, "007": 7, "9007199254740993.9": 2**53 + 1}
    invalid = dict.fromkeys(
        ["12k", "1,204", " 4", "4\n", "+4", "1e3", ".5", "٣", str(2**63), None]
    )
    assert_expression_results(
        spark, parse_integer("a"), "a string", (valid | invalid).items()
    )


def test_floats_are_truncated_toward_zero(spark):
    cases = [(2.9, 2), (-2.9, -2), (None, 0), (float("nan"), 0), (-(2.0**63), -(2**63))]
    cases += [(2.0**63, None), (float("-inf"), None)]
    assert_expression_results(spark, truncate_float("a"), "a double", cases)


def test_mean_rounds_half_away_from_zero(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (1, 3): 0.33,
        (2, 3): 0.67,
        (0, 0): None,
    }
    assert_expression_results(
        spark, rounded_mean("a", "b"), "a bigint, b bigint", cases.items()
    )


def test_mean_supports_totals_exceeding_64_bits(spark):
    cases = [((Decimal(1_005_000 * 10**18), 10**18), 1.01)]
    assert_expression_results(
        spark, rounded_mean("a", "b", 10**6), "a decimal(38,0), b bigint", cases
    )


def test_only_well_formed_timestamps_are_parsed(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-05 10:11:12.5": datetime(2024, 1, 5, 10, 11, 12, 500_000),
    }
    invalid_dates = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05\n",
        "now",
    ]
    invalid_times = ["24:00:00", "10:11", "10:11:60", "10:11:12Z", "10:11:12.1234567"]
    invalid = dict.fromkeys(
        invalid_dates + [f"2024-01-05 {time}" for time in invalid_times]
    )
    assert_expression_results(
        spark, parse_timestamp("a"), "a string", (valid | invalid).items()
    )


def test_micros_between_ignores_dst_in_session_time_zone(spark):
    before = datetime(2021, 3, 14, 1, 30)
    in_dst_gap = datetime(2021, 3, 14, 2, 30, 0, 1)
    cases = [
        ((before, in_dst_gap), 3_600_000_001),
        ((in_dst_gap, before), -3_600_000_001),
    ]
    assert_expression_results(
        spark, micros_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases
    )


def test_weeks_start_on_monday(spark):
    cases = [(datetime(2024, 1, day, 23, 59), date(2024, 1, 1)) for day in (1, 7)]
    assert_expression_results(spark, week_of("a"), "a timestamp_ntz", cases)


def test_tag_parsing_matches_reference_implementation(spark):
    inputs = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("<>a ", repeat=size)
    ]
    mentions = {
        tags: [part.strip("<>") for part in tags.split("><") if part] for tags in inputs
    }
    names = {
        tags: list(dict.fromkeys(filter(None, parsed)))
        for tags, parsed in mentions.items()
    }
    assert_expression_results(spark, tag_mentions("a"), "a string", mentions.items())
    assert_expression_results(spark, tag_names("a"), "a string", names.items())


def test_csv_fields_round_trip(spark):
    values = [
        "",
        " a ",
        ",",
        '"',
        '""',
        '",',
        "\\",
        "a\r\nb",
        "\U0001f600",
        '"x' * 50_000,
    ]
    cases = []
    for fields in itertools.product(values, repeat=2):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        cases.append((buffer.getvalue().removesuffix("\r\n"), list(fields)))
    assert_expression_results(
        spark, transform(split_record("a"), unquote), "a string", cases
    )
