import os
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import frame, load_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    make_empty_documents,
    generate_text,
)
from tiltwise.llm import queries
from tiltwise.llm.repair import Grammar
from tiltwise.llm.token_store import TokenStore
from tiltwise.sources.workspace import Workspace

token_id_strategy = st.sampled_from([0, 1, 2, 70_000])
token_lists_strategy = st.lists(
    st.lists(token_id_strategy, min_size=1, max_size=60), max_size=8
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def build_grammar(docs: list[list[int]], min_count: int = 2) -> Grammar:
    end_offsets = np.cumsum([len(ids) for ids in docs], dtype=int)
    return Grammar.of(np.array(sum(docs, []), "<u4"), end_offsets, min_count)


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(token_lists_strategy, st.integers(2, 4), st.data())
def test_any_token_range_round_trips_through_packed_grammar(docs, min_count, data):
    ids = sum(docs, [])
    grammar = Grammar.unpack(*build_grammar(docs, min_count).pack())
    assert grammar.expand(0, len(ids)).tolist() == ids
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@settings(deadline=None)
@given(token_lists_strategy, st.integers(2, 4))
def test_grammar_replaces_all_frequent_pairs_within_document_boundaries(
    docs, min_count
):
    grammar = build_grammar(docs, min_count)

    def expand_symbol(symbol: int) -> list[int]:
        rule_index = symbol - grammar.n_terminals
        return (
            [symbol]
            if rule_index < 0
            else sum(map(expand_symbol, grammar.rules[rule_index].tolist()), [])
        )

    n_rules = len(grammar.rules)
    assert [len(expand_symbol(grammar.n_terminals + i)) for i in range(n_rules)] == [
        *grammar.lengths
    ]
    symbols = iter(grammar.symbols.tolist())
    pair_counts = Counter()
    for ids in docs:
        doc_symbols, prev_pair = [], None
        while len(sum(map(expand_symbol, doc_symbols), [])) < len(ids):
            doc_symbols.append(next(symbols))
        assert sum(map(expand_symbol, doc_symbols), []) == ids
        for pair in pairwise(doc_symbols):
            pair_counts[pair] += pair != prev_pair
            prev_pair = None if pair == prev_pair else pair
    assert max(pair_counts.values(), default=0) < min_count


def test_most_frequent_pair_is_replaced_first_and_runs_use_one_rule_per_doubling():
    grammar = build_grammar([[7, 8, 9]] * 3 + [[8, 9]] * 2)
    assert grammar.rules.tolist() == [[8, 9], [7, 10]]
    assert grammar.symbols.tolist() == [11, 11, 11, 10, 10]
    run_grammar = build_grammar([[5] * 4096])
    assert (
        run_grammar.lengths.tolist() == [2**n for n in range(1, 12)]
        and len(run_grammar.symbols) == 2
    )
    with pytest.raises(IndexError):
        run_grammar.expand(0, 4097)


def test_job_round_trips_tokenizer_output_through_compressed_files(
    spark, medium_dir, many_partitions, encode, tmp_path
):
    docs = frame(load_table(medium_dir, "documents"), "doc_id")
    encoded = [np.array(encode(text), "<u4") for text in docs.text]
    result = frame(queries.token_files(spark, medium_dir, tmp_path), "start")
    assert result.doc_id.tolist() == docs.doc_id.tolist()
    assert result.n_tokens.tolist() == [len(ids) for ids in encoded]
    assert (
        result.start.tolist() == (result.n_tokens.cumsum() - result.n_tokens).tolist()
    )
    assert result.ids_crc32.tolist() == [zlib.crc32(ids) for ids in encoded]
    file_sizes = [file.stat().st_size for file in tmp_path.glob("shards/*/*.parquet")]
    assert len(file_sizes) > 4 and sum(file_sizes) < 1.6 * result.n_tokens.sum()


def test_token_range_query_reads_only_overlapping_parts(
    spark, many_partitions, tokenizer_path, encode, tmp_path, capsys
):
    texts = [generate_text(i % 50, 40) for i in range(300)]
    workspace = Workspace(spark, tmp_path)
    TokenStore.write(
        documents(spark, texts).repartition(5), tokenizer_path, 1, workspace, 2000
    )
    store = TokenStore.open(workspace)
    ids = sum(map(encode, texts), [])
    for start, stop in (
        (0, 1),
        (len(ids) - 5, len(ids) + 9),
        (7, 7),
        (10**9, 10**10),
        (33, 9000),
    ):
        rows = sorted(store.between(start, stop).collect())
        assert [i for row in rows for i in decode_token_ids(row.ids)] == ids[start:stop]
    assert rows[0].start == 33 and len(rows) > 3
    store.between(33, 40).explain("formatted")
    assert "LessThanOrEqual(part,0)" in capsys.readouterr().out


def test_stores_edge_case_rows_in_order_and_handles_empty_input(
    spark, tokenizer_path, encode, tmp_path
):
    def round_trip(docs_df) -> list[tuple]:
        store = TokenStore.write(
            docs_df, tokenizer_path, 1, Workspace(spark, tmp_path), 1000
        )
        rows = store.documents().orderBy("start").collect()
        assert [row.start for row in rows[1:]] == [
            row.start + row.n_tokens for row in rows[:-1]
        ]
        return [(row.doc_id, decode_token_ids(row.ids)) for row in rows]

    rows = round_trip(make_edge_case_documents(spark))
    assert [row[0] for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**63 - 1,
    ]
    assert sorted(rows, key=str) == sorted(
        ((doc_id, encode(text)) for doc_id, text, *_ in EDGE_CASE_ROWS), key=str
    )
    assert (
        round_trip(make_edge_case_documents(spark).orderBy("text", ascending=False))
        == rows
    )
    assert round_trip(make_empty_documents(spark)) == []


def test_open_raises_after_interrupted_overwrite(spark, tokenizer_path, tmp_path):
    workspace = Workspace(spark, tmp_path)
    store = TokenStore.write(
        documents(spark, ["one", "two"]), tokenizer_path, 1, workspace
    )
    workspace.write("shards", store.shards)
    with pytest.raises(FileNotFoundError, match="incomplete"):
        TokenStore.open(workspace)
