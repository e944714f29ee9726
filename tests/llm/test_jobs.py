"""Tests for each job on edge-case and empty tables, and against reference SQL where available."""

from collections import Counter

import pytest

from chartlake.llm import jobs, jobs_sql
from chartlake.llm.__main__ import JOBS, main
from tests.llm.corpus import assert_matches_corpus_sql, read_rows

TABLE_BY_JOB = {
    jobs.shard_assignments: "documents",
    jobs.mix_usage: "documents",
    jobs.url_verdicts: "pages",
    jobs.near_duplicate_groups: "documents",
    jobs.quality_verdicts: "documents",
    jobs.site_quality_verdicts: "documents",
    jobs.page_quality_verdicts: "pages",
    jobs.archived_pages: "pages",
    jobs.contamination_report: "documents",
    jobs.article_texts: "pages",
    jobs.language_model_scores: "documents",
}
SQL_BY_JOB = {
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.near_duplicate_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.quality_verdicts: jobs_sql.QUALITY_COUNTS,
    jobs.contamination_report: jobs_sql.CONTAMINATION_REPORT,
}


@pytest.mark.parametrize("inputs", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("job", TABLE_BY_JOB)
def test_job_returns_one_row_per_input_row(spark, request, job, inputs):
    data_dir = request.getfixturevalue(inputs)
    result = job(spark, data_dir)
    key = result.columns[0]
    expected = Counter(row[key] for row in read_rows(data_dir, TABLE_BY_JOB[job]))
    assert Counter(row[key] for row in result.collect()) == expected


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, inputs):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_corpus_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_cli_registers_all_jobs_and_writes_output(spark, odd_corpus, tmp_path):
    assert set(JOBS.values()) == TABLE_BY_JOB.keys()
    main(
        ["article-texts", "--data-dir", odd_corpus, "--output", str(tmp_path / "texts")]
    )
    assert spark.read.parquet(str(tmp_path / "texts")).count() == 16
