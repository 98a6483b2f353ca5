"""Test benchmark contamination detection against a brute-force search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text
from tests.support import (
    assert_matches_sql,
    data_folder,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)
from wishlake.llm import decontamination
from wishlake.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    find_contamination,
    may_contain_window,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = st.text("aAb1éÉ🎲 ,_\n", max_size=40)


def find_words(text):
    return list(WORD.finditer(text.encode().lower().decode()))


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, max_size=4), st.lists(TEXTS, max_size=3), st.integers(1, 3))
def test_scan_finds_all_windows_with_original_character_offsets(items, fillers, width):
    text = "".join(fillers[:1] + items[:2] + fillers[1:])
    text_words = find_words(text)
    matched_words = set()
    matched_chars = set()
    matched_items = set()
    for item_id, item in enumerate(items):
        item_words = [word[0] for word in find_words(item)]
        size = min(width, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(text_words) - size + 1):
            if [word[0] for word in text_words[start : start + size]] in windows:
                matched_words.update(range(start, start + size))
                matched_chars.update(
                    range(text_words[start].start(), text_words[start + size - 1].end())
                )
                matched_items.add(str(item_id))
    matcher = WindowMatcher(
        [(str(item_id), item.encode()) for item_id, item in enumerate(items)], width
    )
    word_count, word_spans, char_spans, item_ids = matcher.scan(text.encode())
    covered = [
        [position for span in spans for position in range(*span)]
        for spans in (word_spans, char_spans)
    ]
    assert (word_count, covered, item_ids) == (
        len(text_words),
        [sorted(matched_words), sorted(matched_chars)],
        sorted(matched_items),
    )


def test_matches_questions_answers_and_edge_case_items(spark):
    rows = [
        (10, "Qual é a cor?", "Azul claro"),
        (9, "azul, CLARO", None),
        (9, "azul claro", ""),
        (None, "sem id", "?"),
    ]
    items = make_df(spark, "item_id int, question string, answer string", rows)
    docs = documents(
        spark, ["Ç: QUAL é a\ncor... azul-claro!", "azul claros", "sem id", None]
    )
    actual = find_contamination(docs, items, ["question", "answer"])
    assert collect_sorted_rows(actual.drop("text")) == [
        (
            0,
            7,
            6,
            [{"start": 3, "end": 15}, {"start": 19, "end": 29}],
            ["10", "9"],
            True,
        ),
        (1, 2, 0, [], [], False),
        (2, 2, 2, [{"start": 0, "end": 6}], [], True),
        (3, 0, 0, [], [], False),
    ]
    assert "Exchange" not in get_executed_plan(actual)
    assert collect_sorted_rows(
        drop_contaminated(docs, items, ["question"]).select("doc_id")
    ) == [(1,), (3,)]
    assert drop_contaminated(docs, items.limit(0), ["question"]).count() == 4


def test_sharded_automata_match_single_automaton(spark, random):
    source_words = generate_text(random, 120).split()
    items = make_df(
        spark,
        "item_id int, text string",
        [(n, " ".join(source_words[8 * n : 8 * n + 20])) for n in range(12)],
    )
    docs = documents(
        spark,
        [
            " ".join(source_words),
            " ".join(source_words[30:55]) + generate_text(random, 9),
            generate_text(random, 50),
            None,
        ],
    )
    assert collect_sorted_rows(
        find_contamination(docs, items, automaton_bytes=600)
    ) == collect_sorted_rows(find_contamination(docs, items))


@pytest.mark.parametrize("screen_bytes", [8, 2**20], ids=["overfilled", "roomy"])
def test_prefilter_has_no_false_negatives_on_edge_cases(
    spark, random, monkeypatch, screen_bytes
):
    monkeypatch.setattr(decontamination, "SCREEN_BYTES", screen_bytes)
    passages = [generate_text(random, word_count, "bb") for word_count in range(15)]
    items = make_df(
        spark,
        "item_id int, text string",
        [*enumerate(passages), (None, "sem id"), (20, None)],
    )
    rows = [
        (index // 2, f"{generate_text(random, 30)}, {passage}!")
        for index, passage in enumerate(passages)
    ]
    rows += [
        (None, "SEM_id 🎲\x00é\u00a0[Z]@`"),
        (None, None),
        (30, ""),
        (31, passages[3]),
        (31, passages[3]),
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    sharded = find_contamination(docs, items, automaton_bytes=700)
    unsharded = find_contamination(docs, items)
    assert (sharded.dtypes, collect_sorted_rows(sharded)) == (
        unsharded.dtypes,
        collect_sorted_rows(unsharded),
    )


def test_prefilter_excludes_clean_documents(spark, random):
    items = [generate_text(random, 30).encode() for _ in range(50)]
    passages = make_df(spark, "passage binary", [(item,) for item in items])
    contaminated_texts = [
        f"{generate_text(random, 40)} {' '.join(item.decode().split()[7:17])}"
        for item in items
    ]
    docs = documents(
        spark, contaminated_texts + [generate_text(random, 200) for _ in range(300)]
    )
    candidates = docs.where(may_contain_window(passages, 10, 4 * sum(map(len, items))))
    assert collect_sorted_rows(candidates.select("doc_id")) == [
        (doc_id,) for doc_id in range(len(contaminated_texts))
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_contamination_report_matches_sql_on_fixture_data(spark, size):
    report = decontamination.benchmark_contamination(spark, data_folder(size))
    assert_matches_sql(
        report, decontamination.BENCHMARK_CONTAMINATION_SQL, data_folder(size)
    )
