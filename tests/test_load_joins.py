"""Tests that ingested file contents stay on the executors and are not broadcast."""

import pytest

from slopewise.plans import loads
from slopewise.sources.outputs import Table
from tests.support import get_broadcast_columns


@pytest.fixture
def delivered(tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    return folder


def test_file_contents_are_not_broadcast(spark, outputs, delivered, monkeypatch):
    (delivered / "a.json").write_text("{}")
    manifest_df = spark.createDataFrame(
        [("a.json", 1, "a")], ["file_name", "document_id", "name"]
    )
    broadcast_cols = set()
    monkeypatch.setattr(
        Table, "append", lambda _, df: broadcast_cols.update(get_broadcast_columns(df))
    )

    loads.load_documents(outputs, str(delivered), manifest_df)

    assert "content" not in broadcast_cols
