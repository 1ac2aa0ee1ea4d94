"""Test that operators that write files or assign row ids stay correct when input tasks fail midway and are retried."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from tests.llm.corpus import count_rows, make_docs_df, random_sentence
from visitloom.llm.simhash import find_near_duplicate_groups
from visitloom.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from visitloom.llm.warc import read_warc, write_warc

# Synthetic data: 30 distinct texts, each appearing three times.
ROWS = [(doc_id, random_sentence(doc_id % 30, 40)) for doc_id in range(90)]


@pytest.fixture
def unreliable_docs(spark, tmp_path_factory):
    failure_marker_dir = tmp_path_factory.mktemp("failures")

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch[:10]
            if task_context.attemptNumber() == 0:
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("this attempt is lost on purpose")
            yield batch[10:]

    docs = make_docs_df(spark, ROWS)
    yield docs.mapInArrow(fail_first_attempt, docs.schema)
    assert any(failure_marker_dir.iterdir())


def test_warc_contains_each_page_exactly_once_after_retry(
    spark, unreliable_docs, tmp_path
):
    write_warc(unreliable_docs.toDF("url", "html"), str(tmp_path), datetime(2024, 1, 1))
    expected = [(str(doc_id), text.encode()) for doc_id, text in ROWS]
    assert count_rows(read_warc(spark, str(tmp_path)), "url", "block") == count_rows(
        expected
    )


def test_substring_dedup_has_no_self_matches_after_retry(unreliable_docs):
    deduped_df = remove_duplicate_substrings(
        unreliable_docs, SubstringDedupConfig(first_window=20)
    )
    assert count_rows(deduped_df, "doc_id", "n_removed") == count_rows(
        (doc_id, 40 * (doc_id >= 30)) for doc_id, _ in ROWS
    )


def test_simhash_groups_each_document_exactly_once_after_retry(unreliable_docs):
    groups_df = find_near_duplicate_groups(unreliable_docs)
    assert count_rows(groups_df, "doc_id", "component_id") == count_rows(
        (doc_id, doc_id % 30) for doc_id, _ in ROWS
    )
