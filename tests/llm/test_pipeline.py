"""Test each corpus pipeline stage on synthetic documents with known issues."""

import pytest

import corpus_pipeline
from slopewise.session import create_small_df
from slopewise.sources.outputs import OutputStore
from tests.llm.corpus import frame, make_edge_case_rows, prose, with_conflicting_columns
from tests.support import rows

FOOTER = "Subscribe to our newsletter, issue 1"
QUESTION = prose("question", 14)
SAMPLE_DOCS = {
    1: f"{prose(1, 200)}\n{FOOTER}",
    2: f"{prose(2, 60)}\n{FOOTER.replace('1', '2')}",
    3: f"{prose(1, 200)}\n{FOOTER}",
    4: f"{prose(1, 200)} with a few more words",
    5: f"{prose(5, 60)} {QUESTION}",
    6: prose(6, 60).upper(),
    7: prose(7, 400),
    8: f"{prose(8, 46)}\n{FOOTER}",
    9: f"{prose(7, 400)}\n{prose(9, 55)}",
}


def run(spark, base_dir, docs_df):
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    benchmark_df = create_small_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{base_dir}/benchmark.parquet")
    mixed_df = corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    return mixed_df, OutputStore(spark, f"{base_dir}/out").read


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    docs_df = frame(
        spark,
        [(n, text, "en", "a") for n, text in SAMPLE_DOCS.items()]
        + make_edge_case_rows(),
    )
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    return docs_df, *run(spark, tmp_path_factory.mktemp("corpus"), docs_df)


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [None, 1, 2, 3, 4, 5, 7, 8, 9, 904, 905, 905, 905]),
        ("line_dedup", [None, 1, 2, 4, 5, 7, 9, 904, 905, 905, 905]),
        ("near_duplicates", [None, 1, 2, 5, 7, 904, 905, 905]),
        ("decontamination", [None, 1, 2, 7, 904, 905, 905]),
    ],
)
def test_each_stage_drops_expected_documents(planted, stage, kept):
    docs_df, _, read_stage = planted
    assert read_stage(stage).dtypes == docs_df.dtypes
    assert [row[0] for row in rows(read_stage(stage))] == kept
    assert read_stage(stage).filter("n_chars <> length(text)").count() == 0


def test_mix_repeats_cleaned_documents(planted):
    docs_df, mixed_df, _ = planted
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    copies_df = mixed_df.filter("doc_id = 2").select("text", "epoch")
    assert rows(copies_df) == [(prose(2, 60), epoch) for epoch in range(3)]


def test_empty_input_returns_empty_mix(spark, tmp_path):
    mixed_df, _ = run(spark, tmp_path, frame(spark, []))
    assert mixed_df.collect() == []
