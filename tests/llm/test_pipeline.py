"""End-to-end pipeline tests on a small synthetic corpus, plus empty-input tests for every job."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from pitwall.llm import queries
from pitwall.llm.token_files import read_token_files
from pitwall.scratch import materialize
from tests.llm.corpus import LANGUAGES, EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import session_settings

QUESTION = generate_text(99, 25)
CLEAN_ROWS = [
    (
        n,
        generate_text(n, 80, LANGUAGES[n % 3]),
        LANGUAGES[n % 3],
        ("a", "b", None)[n % 3],
    )
    for n in range(30)
]
DIRTY_ROWS = [
    (40, None, "north", "a"),
    (41, "1234 ...", None, "b"),
    (42, CLEAN_ROWS[3][1].upper(), "north", "b"),
    CLEAN_ROWS[4],
    (43, f"{generate_text(43)} {QUESTION}", "north", "a"),
]
JOBS = [
    queries.document_languages,
    queries.source_mix,
    queries.page_texts,
    queries.personal_data,
    queries.document_quality,
    queries.token_file_contents,
    queries.document_licenses,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.archived_pages,
    corpus_pipeline.run,
]


def test_chained_stages_produce_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=CLEAN_ROWS + DIRTY_ROWS, benchmark=[(1, QUESTION)]
    )
    docs = queries.read_table(spark, data_dir, "documents")
    schema, ids_by_stage = docs.dtypes, []
    with session_settings(spark, {corpus_pipeline.TOKEN_FOLDER: f"{data_dir}/tokens"}):
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            assert docs.dtypes == schema
            docs = materialize(stage(spark, docs, data_dir), name)
            ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    language_filtered, deduplicated, decontaminated, mixed, written = ids_by_stage
    assert language_filtered == Counter([*range(30), 4, 42, 43])
    assert deduplicated == Counter([*range(30), 43])
    assert decontaminated == Counter(range(30))
    # The budget equals 45 documents: the first source is capped at 20 and the others split 25 at 2:1.
    assert Counter(doc_id % 3 for doc_id in mixed.elements()) == {0: 20, 1: 17, 2: 8}
    assert written == mixed
    assert read_token_files(spark, f"{data_dir}/tokens").count() == 45


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (*row, ("north", None)[n % 2], None) for n, row in enumerate(EDGE_CASE_ROWS)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(None, generate_text(5)), (1, None)]
    )
    docs = queries.read_table(spark, data_dir, "documents")
    *stage_dfs, written_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.PIPELINE_STAGES
    )
    rows_by_stage = [df.collect() for df in stage_dfs]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert set().union(*rows_by_stage) <= set(docs.collect())

    language_filtered, deduplicated, decontaminated, mixed = (
        Counter(row[:2] for row in stage_rows) for stage_rows in rows_by_stage
    )
    input_counts = Counter(EDGE_CASE_ROWS)
    assert sorted(doc_id for doc_id, _ in input_counts - language_filtered) == [
        0,
        1,
        2,
        5,
    ]
    assert sorted(doc_id for doc_id, _ in input_counts - deduplicated) == [1, 2, 100]
    assert input_counts - decontaminated == {(101, generate_text(5)): 1}
    assert (
        sorted(doc_id for doc_id, _ in input_counts - mixed) == [0, 1, 2]
        and mixed <= input_counts + input_counts
    )
    sorted_ids = sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=lambda n: (n is not None, n)
    )
    assert [row.doc_id for row in written_df.orderBy("start").collect()] == sorted_ids


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
