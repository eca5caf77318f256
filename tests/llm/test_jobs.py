"""Test the corpus jobs on the sample tables."""

import os

import pytest

from slopewise.llm import jobs
from slopewise.llm.frames import Scratch
from slopewise.llm.sql import get_job_sql
from slopewise.session import shared_folder
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.similar_documents,
        jobs.quality_verdicts,
        jobs.benchmark_overlap,
        jobs.embedding_clusters,
        jobs.filter_interactions,
    ],
)
def test_deterministic_jobs_match_reference_sql(spark, data_dir, job):
    columns, expected = run_sql(data_dir, get_job_sql(job.__name__))
    result_df = job(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    docs_df = jobs.read_table(spark, data_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_detects_held_out_toxic_documents(spark, data_dir):
    larger_data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    labels_df = jobs.read_table(spark, larger_data_dir, "labels")
    held_out_df = (
        jobs.document_toxicity(spark, larger_data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, data_dir):
    held_out_df = jobs.document_perplexities(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


@pytest.mark.parametrize(
    "job, table, finding",
    [
        (jobs.archive_pages, "pages", "record_type = 'response'"),
        (jobs.document_licenses, "documents", "licenses = 'MIT'"),
        (jobs.deduplicated_lines, "documents", "n_exact > 0"),
        (jobs.source_mix, "documents", "taken > size"),
    ],
)
def test_reports_have_one_row_per_input_row(spark, data_dir, job, table, finding):
    result_df = job(spark, data_dir)
    input_df = jobs.read_table(spark, data_dir, table)
    assert_same_rows(
        result_df.select(result_df.columns[0]), input_df.select(result_df.columns[0])
    )
    assert result_df.filter(finding).count() > 0


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    folder = shared_folder(spark).removeprefix("file:")
    with pytest.raises(RuntimeError), Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert any(name.startswith("scratch") for name in os.listdir(folder))
        raise RuntimeError
    assert not any(name.startswith("scratch") for name in os.listdir(folder))
