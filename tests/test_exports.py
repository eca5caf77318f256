"""Tests for reading a large export in byte ranges. All files, valid or malformed, are synthetic."""

import json
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from slopewise.plans import by_taste, catalog, loads
from slopewise.sources.exports import read_elements
from slopewise.sources.json_ranges import ByteRangeReader, compute_json_splits
from tests import tables
from tests.support import assert_same_rows, rows

EDGE_CASE_STRINGS = ['"items": [', "],", "}{", "\\", '\\"', "\\" * 300, "é🎿", "\n", ""]


@pytest.fixture
def read_all(spark, tmp_path):
    """Provide a concurrent file reader that returns each element's ``v``, or "refused" if invalid."""

    def read_case(case_no, text, file_format, split_bytes):
        path = tmp_path / f"export {case_no}"
        path.write_bytes(text.encode())
        try:
            df = read_elements(
                spark, str(path), file_format, "struct<v: string>", split_bytes
            )
        except ValueError:
            return "refused"
        return rows(df.select("item_no", "item.v"))

    def read_cases(cases):
        with ThreadPoolExecutor(4) as pool:
            return list(
                pool.map(read_case, range(len(cases)), *zip(*cases, strict=True))
            )

    return read_cases


def test_matches_whole_file_parse_for_any_split_size_and_layout(read_all):
    rng = random.Random(0)
    items = [
        {"x": [{"items": [1, 2]}], "v": "".join(rng.sample(EDGE_CASE_STRINGS, 2))}
        for _ in range(12)
    ]
    items[3:3] = [None, 7, [1, {"v": "nested"}], '{"v": "quoted"}', {}]
    document = {
        "a": {"b": EDGE_CASE_STRINGS, "c": 1},
        "l": [[1], 2],
        "items": items,
        "t": "items",
        "z": [1],
    }
    compact = json.dumps(document, ensure_ascii=False)
    escaped_key = '"\\u0069te\\u006Ds"' + " " * 600
    duplicate_keys = '{"items": [{}, 1], ' + compact[1:].replace(
        '"items": [{"x', escaped_key + ':[{"x'
    )
    layouts = compact, duplicate_keys, json.dumps(document, indent=3)
    lines = "\r\n \n".join(map(json.dumps, items))
    cases = [(text, "json", size) for text in layouts for size in (1, 7, 200, 10**6)]
    cases += [
        (text, "json_lines", size)
        for text in (lines, f"\n{lines}\n")
        for size in (5, 10**6)
    ]
    values = [item.get("v") if isinstance(item, dict) else None for item in items]
    assert read_all(cases) == [list(enumerate(values, 1))] * len(cases)


def test_empty_export_returns_no_rows(read_all):
    cases = [
        (text, "json", 2) for text in ('{"items":[]}', '{"items": [1], "items": [ ]}')
    ]
    assert (
        read_all([*cases, ("", "json_lines", 2), (" \n", "json_lines", 1)]) == [[]] * 4
    )


def test_rejects_malformed_files_for_any_split_size(read_all):
    malformed = [
        *(
            f'{{"items": [{elements}]}}'
            for elements in (",1", "1,", "1,,2", "1 2", '1,"a', "{]")
        ),
        *(
            f'{{"a": {value}, "items": [1]}}'
            for value in ("[1,2}", '{"b":1,2}', "[,1]", "tru")
        ),
        *(
            f'{{"items": [1, 2]{end}'
            for end in ("", ",}", "}}", '} {"items": [3]}', ',"items":5}')
        ),
        *(
            '{"items": [1, 2',
            '{"items": [1, 2}}',
            '["items": [1]]',
            '{"other": [1]}',
            "",
        ),
    ]
    cases = [(text, "json", size) for text in malformed for size in (1, 100)]
    cases += [
        (f"{{}}\n{line}\n", "json_lines", 4) for line in ('{"v":\n1}', "{},{}", "1],[2")
    ]
    assert dict(zip(cases, read_all(cases), strict=True)) == dict.fromkeys(
        cases, "refused"
    )


def test_single_line_file_is_split_into_small_ranges(spark, tmp_path):
    (tmp_path / "big").write_text(
        tables.document(1, *map(tables.slope, range(5_000)))[2]
    )
    reader = ByteRangeReader(spark, str(tmp_path / "big"))
    sizes = [
        row.end - row.start
        for row in compute_json_splits(reader, "items", 20_000).collect()
    ]
    assert sum(sizes) == reader.size > 1e6 and max(sizes) < 20_300


def test_load_overwrites_tables_unless_export_is_malformed(spark, tmp_path, outputs):
    slopes = [tables.slope(pid % 4, length=100 * pid) for pid in range(7)] + [
        {"pid": 1}
    ]
    path = tmp_path / "export.json"
    document = tables.document(1, *slopes)
    for text in (tables.document(1, tables.slope(99))[2], document[2]):
        path.write_text(text)
        loaded_df = loads.catalog_export_load(
            spark, str(path), outputs.path, piece_bytes=300
        )
    assert [
        row.item_no for row in loaded_df.filter("valid").sort("item_no").collect()
    ] == [4, 5, 6, 7]

    path.write_text(document[2][:-1])
    with pytest.raises(ValueError, match="malformed"):
        loads.catalog_export_load(spark, str(path), outputs.path)

    inputs = {"catalog_documents": [document], "ski_sessions": [tables.session("a", 1)]}
    folder = tables.write(tmp_path / "data", **inputs)
    stored_df = outputs.read("slope_features").drop("item_no")
    assert_same_rows(stored_df, catalog.slope_features(spark, folder))
    tables.write_input_parquet(
        f"{outputs.path}/ski_sessions.parquet", "ski_sessions", inputs["ski_sessions"]
    )
    assert_same_rows(
        *(by_taste.recommend_mean(spark, source) for source in (outputs.path, folder))
    )


def test_escaped_key_counts_as_duplicate_and_corrected_file_is_reloaded(
    spark, tmp_path
):
    def run_load():
        return rows(
            loads.catalog_json_load(spark, str(landing_dir), str(tmp_path / "out"))
        )

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text('{"items": [1, 2')
    (landing_dir / "b.json").write_text('{"items": [1], "\\u0069tems": 5}')
    assert run_load() == run_load() == [(1, "a", False, None), (2, "b", True, None)]
    (landing_dir / "a.json").write_text('{"items": [1, 2]}')
    assert run_load() == [(1, "a", True, 2), (2, "b", True, None)]
