"""Tests for the corpus pipeline and the queries that have SQL equivalents, using a synthetic corpus."""

import duckdb
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import count_rows, random_sentence, add_edge_case_rows
from tests.support import assert_same_rows, make_df, collect_as_dict, task_figures
from visitloom.llm import byte_bpe, queries, sql
from visitloom.llm.__main__ import main
from visitloom.llm.tables import TABLE_SCHEMAS, tokenizer_path
from visitloom.llm.token_counts import count_tokens
from visitloom.sources.scratch import materialize

LONG = random_sentence("long", 3_000)
LEAK = random_sentence("leak", 30)
SHARED = random_sentence("shared", 12)
TEXTS = {
    1: f"{random_sentence(1, 60)}\n{SHARED}\nHome | Shop | Help",
    2: f"{SHARED[1:]}\n{random_sentence(2, 60)}",
    3: LONG,
    4: f"A few more words. {LONG}",
    5: f"{random_sentence(5, 60)} {LEAK}",
    6: "BUY!! " * 5 + random_sentence(6, 8),
    7: random_sentence(1, 60),
}


def documents(spark, rows):
    return make_df(
        spark,
        TABLE_SCHEMAS["documents"],
        [(*row, None, "site", len(row[1] or "")) for row in rows],
    )


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, TABLE_SCHEMAS["benchmark"], [(1, LEAK)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        add_edge_case_rows(list(TEXTS.items())),
    )


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    docs = documents(
        spark,
        [*TEXTS.items(), (2, TEXTS[2]), (8, None), (None, random_sentence(9, 20))],
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        with_conflicting_columns = docs.selectExpr(
            "*", "1 AS kept", "2 AS doc", "3 AS clean_text", "4 AS contaminated"
        )
        docs = materialize(stage(spark, with_conflicting_columns, corpus_dir), name)
        assert (
            docs.dtypes == input_dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        doc_ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs.collect())
    assert doc_ids_by_stage == {
        "quality_rules": [0, 1, 2, 2, 3, 4, 5, 7],
        "line_dedup": [0, 1, 2, 2, 3, 4, 5],
        "simhash_near_dedup": [0, 1, 2, 3, 5],
        "decontamination": [0, 1, 2, 3],
    }


def test_tokens_decode_to_cleaned_texts(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir)
    decoded = byte_bpe.decode(
        encoded, tokenizer_path(queries.BYTE_BPE_RANKS), keep=["doc_id", "round_trips"]
    )
    expected = [
        (1, f"{random_sentence(1, 60)}\n{SHARED}"),
        (2, random_sentence(2, 60)),
        (2, random_sentence("same id", 25)),
        (3, LONG),
    ]
    assert count_rows(decoded.collect()) == count_rows(
        (doc_id, True, text.encode()) for doc_id, text in expected
    )


def test_null_text_passes_through_stages_after_quality_rules(spark, corpus_dir):
    docs = documents(spark, [(1, None)])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert collect_as_dict(stage(spark, docs, corpus_dir), "doc_id", "doc_id") == {
            1: 1
        }


def test_handles_invalid_utf8(spark, corpus_dir):
    # Deliberately prepend an invalid UTF-8 sequence to the text.
    docs = documents(spark, [(1, TEXTS[7])]).withColumn(
        "text", expr("concat(string(X'61FF20'), text)")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert materialize(stage(spark, docs, corpus_dir), "stage").count() == 1
    assert (
        count_tokens(docs, tokenizer_path(queries.COUNTING_MODEL)).first().n_bytes
        == len(TEXTS[7]) + 5
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_cli_runs_operator(spark, corpus_dir, tmp_path, capsys):
    main(["benchmark_contamination", "--tables", corpus_dir, "--output", str(tmp_path)])
    output = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_as_dict(
        output.where("contaminated"), "doc_id", "item_id", "coverage"
    ) == {5: (1, 1.0)}


@pytest.mark.parametrize("folder", ["corpus_dir", "shop_dir"])
@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.deduplicated_passages]
)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = connection.sql(getattr(sql, query.__name__.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_near_dedup_does_not_collect_anchor_entries_to_driver(spark, tmp_path):
    spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('w', id div 2) AS text"
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    with task_figures(spark, lambda metrics: metrics.resultSize()) as result_sizes:
        deduplicated = corpus_pipeline.remove_near_duplicates(
            spark, docs, str(tmp_path)
        )
        assert deduplicated.selectExpr("count(*)", "max(doc_id % 2)").first() == (
            10_000,
            0,
        )
    assert max(map(sum, result_sizes)) < 150_000
