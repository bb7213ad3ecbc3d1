import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import plain
from tonewatch.llm import components, gray_index, queries, simhash
from tonewatch.session import session_settings

DOCUMENT_SCHEMA = "doc_id long, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_clustered_fingerprints():
    """Generate random walks of 1-3 bit flips per step, including from both ends of the Gray order."""
    rng, fingerprints = np.random.default_rng(1), []
    for fingerprint in [
        0,
        2**63,
        2**64 - 1,
        *rng.integers(2**64, size=60, dtype=np.uint64).tolist(),
    ]:
        for _ in range(25):
            fingerprints.append(fingerprint)
            for bit in rng.integers(64, size=rng.integers(1, 4)).tolist():
                fingerprint ^= 1 << bit
    return np.unique(np.array(fingerprints, np.uint64))


def find_hamming_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )


def expected_groups(rows):
    fingerprints = np.array([plain.simhash(text) for _, text in rows], np.uint64)
    roots = plain.find_component_roots(
        range(len(rows)), find_hamming_pairs(fingerprints, 2).tolist()
    )
    group_ids = {}
    for doc_id, index in sorted(
        (row[0], n) for n, row in enumerate(rows) if row[0] is not None
    ):
        group_ids.setdefault(roots[index], doc_id)
    return [
        (row[0], int(fingerprints[n]), group_ids.get(roots[n]))
        for n, row in enumerate(rows)
    ]


def test_gray_ranks_invert_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 2**63, 2**64 - 1], np.uint64)
    assert (gray_index.gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_pair_within_hamming_distance_once(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "MAX_FRONTIER", 300)
    fingerprints = make_clustered_fingerprints()
    fingerprints = fingerprints[np.argsort(gray_index.gray_rank(fingerprints))]
    batches = gray_index.GrayIndex.of_fingerprints(fingerprints).later_matches(
        fingerprints, distance
    )
    actual = [pair for batch in batches for pair in np.transpose(batch).tolist()]
    assert sorted(actual) == find_hamming_pairs(fingerprints, distance).tolist()


def test_edges_preserve_connectivity_across_blocks(spark, frame):
    fingerprints = make_clustered_fingerprints()
    nodes = fingerprints.view(np.int64)
    with session_settings(spark, NO_COALESCE_CONF):
        nodes_df = frame([(node,) for node in nodes.tolist()], "node long")
        edges = simhash.build_fingerprint_edges(nodes_df, block_rows=7).collect()
    expected = plain.find_component_roots(
        nodes.tolist(), nodes[find_hamming_pairs(fingerprints, 2)].tolist()
    )
    assert plain.find_component_roots(nodes.tolist(), edges) == expected


def test_connected_components_of_long_chain_and_large_star(spark, frame):
    chain = np.random.default_rng(2).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (-1, -(2**63)),
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = components.connected_components(
            frame(edges, components.EDGE_SCHEMA)
        )
    assert_same_rows(
        result_df, plain.find_component_roots(np.ravel(edges).tolist(), edges).items()
    )


def test_grouping_handles_edge_case_rows(cluttered, odd_texts):
    actual = collect_sorted_rows(
        simhash.find_near_duplicate_groups(cluttered(odd_texts, DOCUMENT_SCHEMA))
    )
    unsigned = [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(expected_groups(odd_texts), key=repr)
    assert {(2, 0, 1), (3, 0, 1)} < set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(
    cluttered, odd_texts
):
    documents_df = cluttered(
        odd_texts + [(9, "one")] * 500 + [(10, "twice")] * 2, DOCUMENT_SCHEMA
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [odd_texts[index] for index in (0, 3, 4, 5, 8, 9, 10)] + [(10, "twice")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table_has_no_groups(frame):
    assert (
        simhash.find_near_duplicate_groups(frame([], DOCUMENT_SCHEMA)).collect() == []
    )


def test_simhash_groups(spark, tables):
    expected = expected_groups(
        tables.read("documents").select("doc_id", "text").collect()
    )
    assert sum(doc_id != group for doc_id, _, group in expected) > 50
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, tables.root), expected_hex)
