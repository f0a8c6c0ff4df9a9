"""Fault-tolerance tests for corpus jobs under task failures and retries."""

import pytest

from settlebook.llm import jobs
from tests.llm.support import collect_row_counts

JOBS = [
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.archive_pages,
    jobs.nearest_embeddings,
    jobs.near_duplicates,
    jobs.export_token_ids,
    jobs.align_tokenizers,
    jobs.strongest_collocations,
    jobs.judge_urls,
]


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_output(spark, sample_dir, lose_first_attempts, job):
    expected = collect_row_counts(job(spark, sample_dir))
    failures_dir = lose_first_attempts()
    assert collect_row_counts(job(spark, sample_dir)) == expected
    assert expected and any(failures_dir.iterdir())
