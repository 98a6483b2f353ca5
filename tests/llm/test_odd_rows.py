"""Contract tests for every document operator: nulls, duplicates, long texts, column name conflicts and empty input."""

from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import generate_text
from tests.support import make_df, collect_sorted_rows
from wishlake.llm.bpe import Vocabulary, tokenize
from wishlake.llm.decontamination import find_contamination
from wishlake.llm.fingerprints import fingerprint_documents
from wishlake.llm.language import identify_languages, train_language_model
from wishlake.llm.near_duplicates import find_near_duplicates
from wishlake.llm.paragraphs import remove_repeated_paragraphs
from wishlake.llm.repeats import find_repeats
from wishlake.llm.resampling import importance_resample
from wishlake.llm.toxicity import score_toxicity, train_toxicity

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "_doc",
    "_DOC_",
    "_result",
    "_finding",
    "key",
    "place",
    "spans",
    "count",
    "toxic",
    "a.b",
]

# Each entry is (operator, one of its output columns, that column's expected value for null text).
OPERATORS = {
    "resampling": (lambda docs: importance_resample(docs, docs, 3), "log_weight", 0.0),
    "repeats": (find_repeats, "repeated_spans", []),
    "decontamination": (
        lambda docs: find_contamination(
            docs, docs.selectExpr("doc_id AS item_id", "left(text, 99) AS text")
        ),
        "n_hit",
        0,
    ),
    "bpe": (lambda docs: tokenize(docs, Vocabulary.from_file()), "token_ids", []),
    "paragraphs": (remove_repeated_paragraphs, "removed_spans", []),
    "language": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        "lang_pred",
        "und",
    ),
    "fingerprints": (fingerprint_documents, "fingerprint", ""),
    "near_duplicates": (find_near_duplicates, "kept", True),
    "toxicity": (
        lambda docs: score_toxicity(
            docs,
            train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id = 1) AS toxic")),
        ),
        "gain",
        0,
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    random = Random(3)
    text = generate_text(random, 120)
    rows = [
        (1, text, "aa"),
        (1, text, "aa"),
        (1, generate_text(random, 60), "aa"),
        (None, text, None),
        (None, None, None),
    ]
    rows += [
        (2, None, "aa"),
        (3, "", "bb"),
        (4, " \n\t", None),
        (-(2**63), generate_text(random, 150_000, "bb"), "bb"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, lang string", rows)
    return docs.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"details": create_map(lit(1), lit(2))}
    )


@pytest.mark.parametrize(
    ("operator", "column", "of_null"), OPERATORS.values(), ids=OPERATORS
)
def test_operator_handles_edge_case_rows_and_empty_input(
    odd_docs, operator, column, of_null
):
    result_df = operator(odd_docs.withColumn(column, lit("to be replaced")))
    result_table = result_df.toArrow()
    passthrough_columns = [name for name in odd_docs.columns if name != "text"]
    assert collect_sorted_rows(
        result_table.select(passthrough_columns)
    ) == collect_sorted_rows(odd_docs.drop("text"))
    assert result_df.columns.count(column) == 1
    actual = collect_sorted_rows(result_table.select(["doc_id", "text", column]))
    assert [value for _, text, value in actual if text is None] == [of_null] * 2
    assert None not in [value for *_, value in actual]
    assert len({repr(row) for row in actual}) == len(actual) - 1

    empty_df = operator(odd_docs.withColumn(column, lit("to be replaced")).limit(0))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
