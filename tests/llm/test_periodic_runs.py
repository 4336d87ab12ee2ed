"""Tests for periodic run detection, using synthetic repetitive texts."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    make_empty_documents,
    generate_text,
)
from tiltwise.llm import periodic_runs, queries
from tiltwise.llm.periodic_runs import RunDetector

repeat_strategy = st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 6))
periodic_words_strategy = st.lists(repeat_strategy, max_size=7).map(
    lambda repeats: [*"".join(unit * n for unit, n in repeats)]
)


@settings(deadline=None, max_examples=400)
@given(periodic_words_strategy, st.integers(2, 8), st.integers(2, 4))
def test_runs_match_brute_force_search(words, min_length, min_exponent):
    expected = plain.runs(words, min_length, min_exponent)
    assert RunDetector(min_length, min_exponent).runs(words) == expected


def test_fibonacci_word_has_known_run_count():
    words = ["a", "ab"]
    while len(words[-1]) < 10_000:
        words.append(words[-1] + words[-2])
    assert len(RunDetector(2, 2).runs(words[-1])) == 2 * len(words[-3]) - 3


@settings(deadline=None)
@given(st.lists(periodic_words_strategy, max_size=4), st.integers(1, 30))
def test_restarting_automaton_at_rare_words_preserves_runs(segments, automaton_words):
    words = [
        word for index, segment in enumerate(segments) for word in (*segment, index)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "AUTOMATON_WORDS", automaton_words)
        assert RunDetector().runs(words) == plain.runs(words)


def test_collapses_nested_and_overlapping_runs_and_preserves_other_whitespace(spark):
    texts = [
        " Dear\tall,\nbuy now buy now\nbuy now buy now buy  it\n",
        "ho ho ho ho ho ho hey " * 4 + "end",
        "a a a a a b c b c b c b",
        "é é é é é é é é é é É é",
    ]
    rows = RunDetector().find(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.collapsed for row in rows] == [
        " Dear\tall,\nbuy now  it\n",
        "ho hey end",
        *texts[2:],
    ]
    for row, text in zip(rows, texts, strict=True):
        words = text.encode().split()
        retained_words = plain.collapse_repeated_words(words, plain.runs(words))
        assert list(map(tuple, row.runs)) == plain.runs(words)
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(retained_words),
        )
    assert [run.period for run in rows[1].runs] == [1, 7, 1, 1, 1]


def test_detects_long_period_in_long_text(spark):
    text = f"start {f'{generate_text(3, 30_000)} again ' * 4}end"
    (row,) = RunDetector().find(documents(spark, [text])).collect()
    assert list(map(tuple, row.runs)) == [(1, 120_004, 30_001)]
    assert row.collapsed == f"start {generate_text(3, 30_000)} again end"


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = RunDetector().find(make_edge_case_documents(spark)).collect()
    expected = Counter((doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS)
    assert Counter((row.doc_id, row.collapsed) for row in rows) == expected
    assert all(
        (row.runs, row.n_words) == ([], len(row.collapsed.split())) for row in rows
    )
    assert RunDetector().find(make_empty_documents(spark)).collect() == []


def test_job_plan_has_no_shuffle(spark, small_dir, capsys):
    result_df = queries.periodic_runs(spark, small_dir)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out and result_df.count() == 200
