import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import frame, load_table
from tests.llm.corpora import LONG_TEXT, documents, generate_text
from tiltwise.llm import queries
from tiltwise.llm.components import connected_components
from tiltwise.llm.simhash import SimHash
from tiltwise.session import create_small_dataframe


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    adjacency = adjacency | adjacency.T | np.eye(len(labels), dtype=bool)
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def within(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def make_clustered_fingerprints() -> np.ndarray:
    rng = np.random.default_rng(0)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (900, 4)).astype(np.uint64)
    bit_flips[::2, 2:] = 0
    centers = rng.integers(0, 2**64, 100, np.uint64)
    assigned_centers = centers[np.arange(900) % 300 // 3 * (np.arange(900) % 3 > 0)]
    chain = centers[1] ^ np.bitwise_xor.accumulate(
        bit_flips[:80, 0] ^ bit_flips[:80, 1]
    )
    return np.unique(
        np.concatenate(
            [assigned_centers ^ np.bitwise_xor.reduce(bit_flips, 1), centers, chain]
        )
    )


@given(st.text("aBÉé \t\n\x0b\x1c\xa0😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_long_text_is_fingerprinted_without_truncation():
    assert SimHash().fingerprint(LONG_TEXT.encode()) % 2**64 == reference_fingerprint(
        LONG_TEXT
    )


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    fingerprints = make_clustered_fingerprints()
    close_pairs = np.argwhere(np.triu(within(fingerprints, 2), 1))
    assert (
        sorted(map(sorted, SimHash().close_pairs(fingerprints).T.tolist()))
        == close_pairs.tolist()
    )
    n_candidates = sum(pairs.shape[1] for pairs in SimHash().survivors(fingerprints))
    assert len(close_pairs) <= n_candidates < 0.01 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize("max_distance", [2, 3])
def test_repartitioning_oversized_cells_preserves_connectivity(spark, max_distance):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints.view("i8").tolist()), "fingerprint bigint"
    )
    simhash = SimHash(max_distance=max_distance, cell_rows=30, max_cell_rows=90)
    edges = (
        frame(simhash.links(fingerprints_df, len(fingerprints))).to_numpy().astype("u8")
    )
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    adjacency[*np.searchsorted(fingerprints, edges).T] = True
    expected = reference_component_labels(within(fingerprints, max_distance))
    np.testing.assert_array_equal(reference_component_labels(adjacency), expected)


def test_connected_components_of_path_star_and_pairs_across_partitions(spark):
    edges = [(i, i + 1) for i in range(150)] + [(200, i) for i in range(201, 300)]
    edges += [(i, i + 1) for i in range(300, 340, 2)] + [(1, 0), (400, 400)]
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(5)
    result = frame(connected_components(edges_df, links_per_task=40), "node")
    components = sorted(result.groupby("component").node.agg(list))
    assert components == [
        [*range(151)],
        [*range(200, 300)],
        *([i, i + 1] for i in range(300, 340, 2)),
    ]


def test_job_matches_all_pairs_comparison(spark, medium_dir):
    docs = frame(load_table(medium_dir, "documents"), "doc_id")
    fingerprints = np.array(
        [reference_fingerprint(text) for text in docs.text], np.uint64
    )
    result = frame(queries.near_duplicate_components(spark, medium_dir), "doc_id")
    assert result.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    expected = docs.doc_id[reference_component_labels(within(fingerprints, 2))]
    assert result.component_id.tolist() == expected.tolist()


def test_keeps_one_document_per_near_duplicate_group(spark):
    texts = [
        f"{generate_text(0, 2000)} {generate_text(seed, 3)}" for seed in range(8)
    ] + [generate_text(9, 2000)]
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    expected = sorted(set(reference_component_labels(within(fingerprints, 2))))
    assert len(expected) < len(set(fingerprints))
    deduplicated_df = SimHash().drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == expected
