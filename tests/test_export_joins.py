"""Tests that export elements stay on the executors and are not broadcast."""

from slopewise.plans import loads
from slopewise.sources.exports import read_elements
from tests.support import get_broadcast_columns


def test_elements_and_features_are_not_broadcast(spark, tmp_path, capsys):
    path = tmp_path / "slopes.jsonl"
    path.write_text('{"pid": 1}\n' * 50)

    elements_df = read_elements(spark, str(path), "json_lines", "struct<pid: string>")

    assert len(elements_df.collect()) == 50
    elements_df.explain()
    assert "BuildLeft" not in capsys.readouterr().out
    slopes_df = loads.catalog_export_load(spark, str(path), file_format="json_lines")
    assert not get_broadcast_columns(slopes_df)
