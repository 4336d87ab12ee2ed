"""Tests for benchmark decontamination, using synthetic questions."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.helpers import frame, load_table
from tests.llm.corpora import make_benchmark_df, documents, generate_text
from tiltwise.llm import queries
from tiltwise.llm.decontamination import Decontaminator

QUESTION_TEMPLATE = (
    "{} walks {} to the mill. Then {} gives {} plums to {}. How many plums has {} left?"
)
BENCHMARK_ITEMS = (
    QUESTION_TEMPLATE.format("Tom", "5 km", "Tom", "3", "Ann", "Tom"),
    "name the longest river in the whole world that flows from south to north",
    "what is the capital of Peru",
    "3 1 4 1 5 9 2 6 5 3 5 8 9 7",
    "Who wrote Hamlet?",
    "Compute 12 + 35 - 7 * 3 / 2 + 18 - 4",
    f"Find the mean of {', '.join(map(str, range(12, 100, 3)))}",
    "Convert 5 km to miles",
    "小明有一些苹果他把其中的一半送给了妹妹请问他现在还剩下多少个",
)
CASES = {
    BENCHMARK_ITEMS[0]: (0, 0),
    BENCHMARK_ITEMS[0].upper().replace(" ", "!! "): (0, 0),
    BENCHMARK_ITEMS[0].lower().replace(" ", "%%% | "): (0, 0),
    QUESTION_TEMPLATE.format("Maya", "twelve miles", "Maya", "1,250", "Igor", "Maya"): (
        0,
        5,
    ),
    BENCHMARK_ITEMS[1].title(): (1, 0),
    BENCHMARK_ITEMS[1].replace("from", "all the way from"): (1, 0),
    "What is the capital of Chile?": (2, 1),
    BENCHMARK_ITEMS[3]: (3, 0),
    "who wrote HAMLET": (4, 0),
    "Compute 91 + 4 - 17 * 8 / 5 + 60 - 33": (5, 7),
    f"Find the mean of {', '.join(map(str, range(200, 230)))}": (6, 7),
    "Convert 9 kg to pounds": (7, 3),
    f"{BENCHMARK_ITEMS[8]}答案在下一页": (8, 0),
    # Same template with inconsistent slot values: one name maps to three, or two names map to one.
    QUESTION_TEMPLATE.format("Maya", "2 km", "Igor", "9", "Lena", "Omar"): None,
    QUESTION_TEMPLATE.format("Maya", "2 km", "Maya", "2", "Maya", "Maya"): None,
    "2 7 1 8 2 8 1 8 2 8 4 5 9 0": None,
    "name the longest river in the whole": None,
    "true or false": None,
    "Who wrote Ulysses?": None,
    "a table of 7, 19, 23, 31, 44, 58, 60, 72, 85": None,
}


@pytest.mark.parametrize("max_broadcast_windows", [0, 1000])
def test_detects_template_variants_with_consistent_slot_values(
    spark, max_broadcast_windows
):
    docs = documents(
        spark,
        [f"{generate_text(1, 30)} {text} {generate_text(2, 30)}" for text in CASES],
    )
    decontaminator = Decontaminator(
        min_consistency=0.8, max_broadcast_windows=max_broadcast_windows
    )
    matches = decontaminator.matches(
        docs, make_benchmark_df(spark, *BENCHMARK_ITEMS)
    ).collect()
    expected = {i: outcome for i, outcome in enumerate(CASES.values()) if outcome}
    assert {row.doc_id: (row.item_id, row.changed_slots) for row in matches} == expected
    assert {row.first_token for row in matches} == {30}


def test_multiword_names_and_numbers_fill_single_slot(spark):
    multiword = QUESTION_TEMPLATE.format(
        "Mary Ann", "twenty-two miles", "Mary Ann", "3/4", "Li Wei", "Mary Ann"
    )
    inconsistent = QUESTION_TEMPLATE.format(
        "Jo Lee", "two hundred m", "Jo Day", "4", "Li Wei", "Jo Fox"
    )
    texts = [
        multiword,
        BENCHMARK_ITEMS[0],
        f"Question: {BENCHMARK_ITEMS[0]}",
        f"Weekly Maths Quiz: {multiword}",
        inconsistent,
    ]
    for item in (BENCHMARK_ITEMS[0], multiword):
        matches = (
            Decontaminator()
            .matches(documents(spark, texts), make_benchmark_df(spark, item))
            .collect()
        )
        assert sorted((row.doc_id, row.coverage) for row in matches) == [
            (i, 1) for i in range(4)
        ]
        assert all(
            (row.changed_slots == 0) == (item in texts[row.doc_id]) for row in matches
        )


def test_matches_at_end_of_long_text_and_breaks_ties_by_highest_item_id(spark):
    items = ["what is the capital of Peru", "who is the author of Emma"]
    docs = documents(spark, [f"{generate_text(1, 500)} " * 600 + " and ".join(items)])
    (row,) = (
        Decontaminator().contamination(docs, make_benchmark_df(spark, *items)).collect()
    )
    assert (row.n_items, row.item_id, row.coverage) == (2, 1, 1)


def test_reports_items_too_short_to_search(spark):
    items = make_benchmark_df(spark, "Why not?", BENCHMARK_ITEMS[2], None)
    assert sorted(Decontaminator().unsearchable_items(items).collect()) == [
        (0, 2),
        (2, 0),
    ]
    with pytest.warns(UserWarning, match="1 benchmark items are too short"):
        Decontaminator().hits(documents(spark, ["Why not?"]), items)


def test_shared_instruction_prefix_is_not_flagged_and_hit_count_is_bounded(spark):
    prefix = "Read the next question with care and then answer it in plain words, step by step:"
    text_items = [f"{prefix} {generate_text(i, 12)}" for i in range(300)]
    math_items = [f"{prefix} what do {i} and {i + 500} add up to" for i in range(300)]
    docs = documents(
        spark,
        [
            prefix,
            text_items[7],
            generate_text(9, 12),
            math_items[5],
            math_items[5].replace("5", "77"),
        ],
    )
    items = make_benchmark_df(spark, *text_items, *math_items, text_items[7])
    result = frame(Decontaminator().contamination(docs, items), "doc_id")
    assert result.item_id.fillna(-1).tolist() == [-1, 600, 9, 305, 599]
    assert (
        result.changed_slots.tolist() == [0, 0, 0, 0, 2] and result.n_items.max() <= 2
    )
    hit_counts = dict(
        Decontaminator().hits(docs, items).groupBy("doc_id").count().collect()
    )
    assert 0 not in hit_counts and max(hit_counts.values()) < 40


def test_matches_agree_with_brute_force_window_comparison(spark):
    rng = Random(0)
    slot_values = {
        "number": [str(n) for n in range(2, 9)],
        "name": ["Tom", "Ann", "Igor", "Maya"],
        "unit": ["km", "kg", "hour"],
    }
    slot_types = {
        value: slot_type
        for slot_type, values in slot_values.items()
        for value in values
    }

    def generate_question(seed: int) -> list[str]:
        words = generate_text(seed, rng.randint(8, 24)).split()
        pairs = ([word, rng.choice([*slot_types])] for word in words)
        return [token for pair in pairs for token in pair[: rng.randint(1, 2)]]

    def perturb_item(item: list[str]) -> list[str]:
        substitutions = {
            a: b
            for values in slot_values.values()
            for a, b in zip(values, rng.sample(values, len(values)))
        }
        consistency_prob = rng.choice([0.3, 1])
        resampled = (
            rng.choice(slot_values[slot_types[token]]) if token in slot_types else token
            for token in item
        )
        tokens = [
            substitutions.get(a, a) if rng.random() < consistency_prob else b
            for a, b in zip(item, resampled)
        ]
        tokens.insert(rng.randrange(len(tokens)), "indeed")
        return tokens[: rng.randint(8, 40)]

    def count_covered_tokens(item: list[str], text: list[str]) -> int:
        item_template, text_template = (
            [slot_types.get(token, token) for token in tokens]
            for tokens in (item, text)
        )
        positions_by_offset = defaultdict(set)
        covered = set()
        for i in range(len(item) - 7):
            for j in range(len(text) - 7):
                if item[i : i + 8] == text[j : j + 8]:
                    covered.update(range(i, i + 8))
                if item_template[i : i + 8] == text_template[j : j + 8]:
                    positions_by_offset[j - i].update(range(i, i + 8))
        for offset, positions in positions_by_offset.items():
            pairs = {
                (item[i], text[i + offset]) for i in positions if item[i] in slot_types
            }
            if min(
                (len(set(values)) for values in zip(*pairs)), default=0
            ) >= 0.8 * len(pairs):
                covered |= positions
        return len(covered)

    items = [generate_question(seed) for seed in range(20)]
    texts = [
        ["so", *perturb_item(item), "then", *generate_question(-i)]
        for i, item in enumerate(items * 5, 100)
    ]
    expected = [
        (i, j, n)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if (n := count_covered_tokens(item, text)) >= min(13, len(item) / 2)
    ]
    input_dfs = documents(spark, [*map(" ".join, texts)]), make_benchmark_df(
        spark, *map(" ".join, items)
    )
    matches = (
        Decontaminator()
        .matches(*input_dfs)
        .select("doc_id", "item_id", "matched_tokens")
    )
    assert sorted(matches.collect()) == expected and 20 < len(expected) < 80


def test_query_flags_contaminated_documents_without_python_udfs(
    spark, medium_dir, capsys
):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = frame(load_table(medium_dir, "benchmark")).text.map(normalize_text)
    texts = frame(load_table(medium_dir, "documents"), "doc_id").text.map(
        normalize_text
    )
    expected = [any(item in text for item in items) for text in texts]
    result = queries.benchmark_contamination(spark, medium_dir)
    assert frame(result, "doc_id").contaminated.tolist() == expected and any(expected)
    result.explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
