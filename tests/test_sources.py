"""Tests for type conversions, JSON flattening and line parsing. Malformed inputs are synthetic."""

import json
from datetime import datetime

import pytest

from slopewise.functions import conversions, json_text
from slopewise.plans.activity import session_activity, unconverted_values
from slopewise.plans.catalog import slope_catalog
from slopewise.sources import catalog, sessions
from slopewise.sources.feeds import FEEDS
from slopewise.sources.files import LandingDirectory
from slopewise.sources.inputs import SCHEMAS
from tests import tables
from tests.support import rows, settings

SAMPLE_TIMESTAMP = datetime(2026, 1, 13, 9, 5)
CONVERSION_CASES = {
    conversions.to_integer: (
        {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
        ["2147483648", " 7", "7\n", "7.0", "1e2", "", "٧", None],
    ),
    conversions.to_double: (
        {"1.5": 1.5, "-.5": -0.5, "7": 7.0, "1.0E-5": 1e-5},
        ["NaN", "Infinity", "1d", "0x1p3", "1,5", " 1", ""],
    ),
    conversions.to_timestamp: (
        {
            "2026-01-13T09:05:00Z": SAMPLE_TIMESTAMP,
            "2026-01-13T09:05-0800": SAMPLE_TIMESTAMP,
            "2026-01-13T09:05:00.25+02:00": SAMPLE_TIMESTAMP.replace(
                microsecond=250_000
            ),
            "2026-01-13": datetime(2026, 1, 13),
        },
        [
            "2026",
            "unknown",
            "2026-02-30T09:05:00Z",
            "2026-01-13T09:05:00 CET",
            "0000-01-01",
        ],
    ),
    conversions.to_day_first_timestamp: (
        {"13/01/2026 09:05": SAMPLE_TIMESTAMP},
        ["01/13/2026 09:05", "29/02/2026 09:05", "13/1/2026 09:05", "13/01/2026 24:00"],
    ),
}


def evaluate(spark, expr_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", expr_fn("text")).collect())


@pytest.mark.parametrize("conversion", CONVERSION_CASES)
def test_conversions_are_strict_in_any_time_zone(spark, conversion):
    valid, invalid = CONVERSION_CASES[conversion]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, conversion, [*valid, *invalid]) == valid | dict.fromkeys(
            invalid
        )


def test_json_syntax_validation_is_strict(spark):
    valid = ["{}", " [1]\n", "null", '"text"', "1.5", '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "[1]]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        '"a\nb"',
        None,
    ]
    valid += ["[1, null]", '[[null], "],null]"]']
    invalid += ['{"items":[1,2]},null]', "1, null ] junk", "1,0,0]"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, json_text.is_well_formed, expected) == expected


def test_session_parsing_accepts_arrays_and_objects_and_quarantines_malformed_payloads(
    spark,
):
    ids_by_text = {
        '[{"id": 1}, {"id": "2", "id": "3"}, {"ID": 4}, {"id": 5.0}]': [
            None,
            None,
            1,
            3,
        ],
        '{"id": 1}': [1],
        '[7, null, [{"id": 8}], "{\\"id\\": 9}", {"id": 1}]': [
            None,
            None,
            None,
            None,
            1,
        ],
        "[]": [],
    }
    malformed = ['[{"id": 1}, {"id"', '[{"id": 1}] x', '{"id": 1}, {"id": 2}]', "7", ""]
    malformed += [
        '[{"id":1}],null] junk',
        '[{"id":1}],5]',
        '[{"id":1}],""]',
        '{"id":1},[]]',
    ]
    texts = [*ids_by_text, *malformed, None]
    df = spark.createDataFrame(
        [(text, text, None) for text in texts], SCHEMAS["ski_sessions"]
    )

    expected = [(text, pid) for text, ids in ids_by_text.items() for pid in ids]
    assert rows(sessions.activity(df, "id")) == rows(expected)
    quarantined_df = sessions.find_malformed_sessions(sessions.parse_sessions(df))
    assert {row[1] for row in rows(quarantined_df)} == set(malformed)


def test_duplicate_json_key_uses_last_value_regardless_of_type(spark):
    last_values = ["5", '"[2]"', "null", '{"items": [2]}', "[{}, 3]", '[{"items": 1}]']
    texts = (f'{{"items": [{{}}], "items": {value}}}' for value in last_values)
    data = [(document_id, "pistebasis", text) for document_id, text in enumerate(texts)]
    listings_df = catalog.get_slope_listings(
        spark.createDataFrame(data, SCHEMAS["catalog_documents"])
    )
    assert rows(listings_df.select("document_id", "item_no")) == [
        (4, 1),
        (4, 2),
        (5, 1),
    ]


def test_malformed_slope_field_nulls_only_affected_columns(spark):
    item = tables.slope(1, difficulty="hard", colour="red") | {
        "name": "plain",
        "skiresort": [2],
    }
    item["data"]["altitude"] = ""
    pretty_json = json.dumps({"items": [item, {"name": {"de": "Süd"}}]}, indent=1)
    documents_df = spark.createDataFrame(
        [(1, "pistebasis", pretty_json)], SCHEMAS["catalog_documents"]
    )

    listings_df = catalog.get_slope_listings(documents_df, "de").select(
        "item_no",
        "slope_type",
        "difficulty",
        "name",
        "altitude_end",
        "height_difference",
    )

    assert rows(listings_df) == [
        (1, "red", "hard", None, None, 100),
        (2, None, None, "Süd", None, None),
    ]


def test_flattening_reports_conversion_failures_and_malformed_sessions(
    spark, awkward_dir, outputs
):
    session_activity(spark, awkward_dir, outputs.path)
    slope_catalog(spark, awkward_dir, outputs.path)

    activity_failures = [
        ("completion_percentage", "90%", 1),
        ("id", "tmp-1", 1),
        ("speed", "n/a", 1),
        ("start_time", "unknown", 1),
    ]
    assert rows(outputs.read("activity_unconverted")) == activity_failures
    assert rows(outputs.read("slopes_unconverted")) == [("length", "1,2 km", 1)]
    assert [row[0] for row in rows(outputs.read("sessions_quarantine"))] == [
        "blank",
        "cut",
    ]
    assert rows(unconverted_values(spark, awkward_dir)) == [
        *(("activity", *row) for row in activity_failures),
        ("slopes", "length", "1,2 km", 1),
    ]


def test_session_dump_parses_literals_of_any_length_and_rejects_invalid_statements(
    spark,
):
    long_text = "it's, (\\); " * 100_000
    values_by_line = {
        tables.INSERT.format("NULL", "'NULL'"): (None, "NULL"),
        tables.INSERT.format("''''", "''"): ("'", ""),
        tables.INSERT.format("'a'', ''b'", "'" + long_text.replace("'", "''") + "'"): (
            "a', 'b",
            long_text,
        ),
    }
    invalid_lines = [
        tables.INSERT.format(*pair)
        for pair in [("'a'b'", "NULL"), ("null", "''"), (1, 2)]
    ]
    invalid_lines += [
        tables.INSERT.format("''", "''") + " DROP TABLE tracking;",
        " -- indented",
    ]
    lines = [
        ("f", 1, line) for line in [*values_by_line, *invalid_lines, "", "-- comment"]
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")

    parsed = FEEDS["session_dump"].parse(df).collect()

    valid_records = {
        r.line: (r.persona_guid, r.slopes_and_lifts) for r in parsed if r.reason is None
    }
    assert valid_records == values_by_line
    assert {r.line for r in parsed if r.reason == "bad_statement"} == set(invalid_lines)


@pytest.mark.parametrize("piece_bytes", [7, 300])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, piece_bytes):
    lines = [f"line {line_no}\ré" if line_no % 7 else "" for line_no in range(1, 500)]
    (tmp_path / "a b+%41.txt").write_bytes("\r\n".join(lines).encode())
    landing_dir = LandingDirectory(spark, str(tmp_path))
    result = rows(landing_dir.read_lines(landing_dir.files(), piece_bytes))
    assert result == [
        ("a b+%41.txt", *numbered_line) for numbered_line in enumerate(lines, 1)
    ]
