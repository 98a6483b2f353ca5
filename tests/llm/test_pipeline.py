"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import make_arrow_table, collect_sorted_rows
from wishlake.datasets import read_table
from wishlake.scratch import stash

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(data_dir, docs, benchmark_items):
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in docs
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", enumerate(benchmark_items)),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, random, tmp_path):
    original = generate_text(random, 300)
    passage = generate_text(random, 60)
    benchmark_item = generate_text(random, 14)
    prefix = generate_text(random, 90)
    suffix = generate_text(random, 90)
    long_text = generate_text(random, 60_000, "bb")
    docs = [
        (1, original, "aa"),
        (1, original, "aa"),
        (2, replace_random_words(random, original, 2), "aa"),
        (3, f"{prefix}<{passage}>{suffix}", None),
        (4, f"{generate_text(random, 200)}[{passage}]", "aa"),
        (5, passage, "aa"),
        (6, f"{generate_text(random, 80)} {benchmark_item.upper()}.", "aa"),
        (None, long_text, "bb"),
        *(
            (doc_id, text, "aa")
            for doc_id, text in enumerate([None, "", "12 34 !!"], start=7)
        ),
    ]
    data_dir = write_tables(tmp_path, docs, [benchmark_item, None])
    conflicting_columns = {
        name: lit(name)
        for name in (
            "kept",
            "score",
            "lang_pred",
            "contaminated",
            "_result",
            "_doc",
            "_rank",
        )
    }
    df, doc_ids_by_stage = (
        read_table(spark, data_dir, "documents").withColumns(conflicting_columns),
        [],
    )
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = stash(stage(spark, df, data_dir), name)
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 6],
        [None, 1, 3, 4, 5, 6],
        [None, 1, 3, 4, 6],
        *[[None, 1, 3, 4]] * 2,
    ]
    assert collect_sorted_rows(df.select("doc_id", "text"))[:3] == [
        (None, long_text),
        (1, original),
        (3, f"{prefix}<>{suffix}"),
    ]
    assert (
        df.where(
            "decoded_sha256 = sha2(text, 256) AND n_chars = length(text) AND kept = 'kept'"
        ).count()
        == 4
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert result_df.select("doc_id", "token_ids", "n_tokens").isEmpty()
