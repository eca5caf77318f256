"""Tests for ingesting landing directories. All files, valid or malformed, are synthetic."""

from datetime import datetime

import pytest

from slopewise.plans import activity, by_taste, catalog, deliveries, loads
from slopewise.sources.outputs import OutputStore
from tests import tables
from tests.support import rows, stop_at
from tests.tables import (
    INSERT,
    document,
    make_piste,
    make_piste_csv_line,
    session,
    slope,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "delivered").mkdir()
    return tmp_path / "delivered"


def test_piste_load_is_atomic_per_file_idempotent_and_continues_ids(
    spark, folder, outputs
):
    def run_load():
        loaded_df = loads.piste_csv_load(spark, str(folder), outputs.path)
        return rows(loaded_df.select("id", "file_name", "name"))

    (folder / "b.csv").write_text(
        f"header\r\n{make_piste_csv_line(' B1')}\r\n\r\n{make_piste_csv_line('')}"
    )
    (folder / "Z.csv").write_text(f"header\n{make_piste_csv_line(chr(34))}\n")
    (folder / "a.csv").write_text(
        f"header\n{make_piste_csv_line()}\n{make_piste_csv_line(length='1.5')}\n"
    )
    initial_rows = [(1, "Z.csv", '"'), (2, "b.csv", " B1"), (3, "b.csv", None)]
    assert run_load() == initial_rows
    assert run_load() == initial_rows
    quarantined = rows(outputs.read("pistes_quarantine"))
    assert quarantined == [
        ("a.csv", 3, "bad_integer", make_piste_csv_line(length="1.5"))
    ]

    (folder / "a.csv").write_text(f"header\n{make_piste_csv_line('corrected')}\n")
    assert run_load() == [*initial_rows, (4, "a.csv", "corrected")]


def test_rerun_completes_interrupted_visit_load(spark, folder, outputs):
    valid = "7;3000000000;13/01/2026 09:05"
    (folder / "v.csv").write_text(
        f"GUID;PID;Data\n{valid}\n{valid}\n;;\n7;x;y\n7;1;2026-01-13\n7\n"
    )
    with stop_at("piste_visits"):
        loads.visit_csv_load(spark, str(folder), outputs.path)

    loaded = rows(loads.visit_csv_load(spark, str(folder), outputs.path))

    visit = ("v.csv", "7", 3_000_000_000, datetime(2026, 1, 13, 9, 5))
    assert loaded == [("v.csv", None, None, None), visit, visit]
    reasons_df = outputs.read("piste_visits_quarantine").select("line_no", "reason")
    assert rows(reasons_df) == [(5, "bad_integer"), (6, "bad_time"), (7, "field_count")]


def test_sql_dump_loads_valid_lines_and_quarantines_invalid_lines(
    spark, folder, outputs
):
    (folder / "d.sql").write_text(
        "\n".join([INSERT.format("'a'", "'[it''s'"), "COMMIT;"])
    )
    loaded_df = loads.session_dump_load(spark, str(folder), outputs.path)
    assert rows(loaded_df) == [("d.sql", "a", "[it's")]
    quarantined_df = outputs.read("ski_sessions_quarantine")
    assert rows(quarantined_df) == [("d.sql", 2, "bad_statement", "COMMIT;")]


def test_json_files_are_stored_verbatim_exactly_once(spark, folder, outputs):
    content = '{"items": [1],\n "items": [{"a": 1, "A": 2}, null]}'
    (folder / "pistebasis.1.json").write_text(content)
    (folder / "pistebasis.2.json").write_text(content[:-1])
    initial_rows = [(1, "pistebasis", True, 2), (2, "pistebasis", False, None)]
    with stop_at("catalog_documents"):
        loads.catalog_json_load(spark, str(folder), outputs.path)
    assert (
        rows(loads.catalog_json_load(spark, str(folder), outputs.path)) == initial_rows
    )

    (folder / "lifts.json").write_text('{"items": [1], "items": {}}')
    report_df = loads.catalog_json_load(spark, str(folder), outputs.path)

    assert rows(report_df) == [*initial_rows, (3, "lifts", True, None)]
    assert rows(outputs.read("catalog_documents"))[0][:3] == (1, "pistebasis", content)


def test_all_input_is_loaded_or_quarantined_matching_rejects_report(
    spark, folder, tmp_path
):
    valid = "7;1;13/01/2026 09:05"
    contents = dict.fromkeys(
        ["_b.csv", ".c.csv", "d:[1].gz", "old/e.csv"], f"header\n{valid}\r\n"
    )
    contents |= {
        "cr.csv": f"header\n{valid}\r",
        "empty.csv": "",
        "header.csv": "header\n",
    }
    (folder / "old").mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    pending_files = [(name, "visit_csv", content) for name, content in contents.items()]
    outputs = OutputStore(
        spark, tables.write(tmp_path / "data", import_files=pending_files)
    )

    loaded_df = loads.visit_csv_load(spark, str(folder), outputs.path)

    assert [row[0] for row in rows(loaded_df)] == [
        ".c.csv",
        "_b.csv",
        "d:[1].gz",
        "old/e.csv",
    ]
    assert rows(outputs.read("piste_visits_quarantine")) == [
        *rows(loads.import_rejects(spark, outputs.path).drop("feed")),
        ("empty.csv", 0, "no_data", ""),
        ("header.csv", 0, "no_data", ""),
    ]


def test_byte_order_mark_invalidates_line_and_empty_json_is_quarantined(
    spark, folder, outputs
):
    line = "\ufeff" + INSERT.format("NULL", "NULL")
    (folder / "_marked").write_text(line, encoding="utf-8")
    (folder / "empty").touch()
    assert not rows(loads.session_dump_load(spark, str(folder), outputs.path))
    assert rows(outputs.read("ski_sessions_quarantine"))[0] == (
        "_marked",
        1,
        "bad_statement",
        line,
    )
    report_df = loads.catalog_json_load(spark, str(folder), outputs.path)
    assert rows(report_df) == [(1, "_marked", False, None), (2, "empty", False, None)]


def dump(guid, *ids):
    return INSERT.format(f"'{guid}'", f"'{session(guid, *ids)[1]}'")


def test_recommendations_use_loaded_and_derived_tables(spark, folder, tmp_path):
    out_dir = str(tmp_path / "out")
    derived_dir = str(tmp_path / "derived")
    json_dir = tmp_path / "json"
    json_dir.mkdir()
    slopes = (slope(pid, length=100 * pid**2) for pid in range(1, 5))
    (json_dir / "pistebasis.json").write_text(document(1, *slopes)[2])
    (folder / "1.sql").write_text(dump("a", 1))
    seed_dir = tables.write(tmp_path / "data", ski_sessions=[session("a", 1)])

    def run_pipeline(*inputs):
        return rows(deliveries.load_and_recommend(spark, out_dir, *inputs))

    inputs = str(folder), str(json_dir), seed_dir
    assert [(row[2], *row[4:]) for row in run_pipeline(*inputs)] == [
        (2, 2, 1),
        (3, 2, 1),
        (4, 2, 1),
    ]
    (folder / "_2.sql").write_text(dump("b", 2, 4))
    updated = run_pipeline(*inputs)
    assert [(*row[:3], *row[4:]) for row in updated] == [
        ("a", 1, 3, 2, 1),
        ("b", 1, 3, 2, 2),
    ]
    assert run_pipeline() == updated

    activity.session_activity(spark, out_dir, derived_dir)
    catalog.slope_features(spark, out_dir, derived_dir)
    for source_dir in (out_dir, derived_dir):
        assert rows(by_taste.recommend_mean(spark, source_dir)) == [
            row[:4] for row in updated
        ]


def test_piste_load_continues_ids_and_rescales_existing_features(
    spark, folder, tmp_path
):
    (folder / "p.csv").write_text(
        f"header\n{make_piste_csv_line(length='4000', rid='9')}"
    )
    seed_data = {
        "pistes": [make_piste(70, 1), make_piste(3, 2, length=None)],
        "piste_visits": [("s", 1, None)],
    }
    seed_dir = tables.write(tmp_path / "data", **seed_data)
    out_dir = str(tmp_path / "out")
    for inputs in [(str(folder), None, seed_dir)] * 2 + [()]:
        result = deliveries.piste_load_and_recommend(spark, out_dir, *inputs)
        assert rows(
            result.selectExpr("id", "file_name", "features[1]", "visits", "rank")
        ) == [
            (3, None, None, 0, None),
            (70, None, 0.25, 1, None),
            (71, "p.csv", 1.0, 0, 1),
        ]
