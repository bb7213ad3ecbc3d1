"""Near-duplicate detection using SimHash and a Gray-order hierarchical index.

Only fingerprints are shuffled, and they are deduplicated first, so any number of exact copies
becomes one node. The distinct fingerprints are sorted by Gray rank and split into blocks of
bounded size. The bits shared within each block form the top-level index, which routes a
fingerprint only to the blocks that it could match. Each block then searches its own local index.
The search is exact: no match is missed.
"""

from __future__ import annotations

import uuid
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import batches
from tonewatch.llm.batches import Batches
from tonewatch.llm.components import EDGE_SCHEMA, DisjointSetForest, label_components
from tonewatch.llm.gray_index import ALL_BITS, GrayIndex, gray_rank, shared_bits
from tonewatch.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK_ROWS = 65_536
# The block size grows beyond `block_rows` to stay within this count, give or take one block per
# partition. At 24 bytes per block, this limits the top-level index to about 24 MB.
MAX_BLOCKS = 1_000_000
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text shorter than a shingle
    is treated as one shingle. Null, empty and blank texts have fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return batches.map_texts(text, lambda: hash_batch, "long")


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null, empty and blank texts
    share fingerprint 0, which is matched like any other. Duplicate rows are all returned, in the
    same group. Rows with a null id are matched but never supply the `component_id`, so it is null
    for a group with only null ids. Empty input returns no rows, and other columns are ignored.
    """
    require_columns(documents, id_column, text_column)
    fingerprints = documents.select(
        named(id_column).alias("id"),
        fingerprint(named(text_column), shingle_words).alias("node"),
    )
    return _with_groups(fingerprints, max_distance, block_rows).select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of
    the text, and arbitrarily among rows with the same id and text.
    """
    require_columns(documents, id_column, text_column)
    row_id = named(id_column)
    text = named(text_column)
    keys = {
        f"id_{uuid.uuid4().hex}": coalesce(row_id.cast("string"), lit("")),
        f"hash_{uuid.uuid4().hex}": xxhash64(row_id.isNull(), text.isNull(), text),
    }
    keyed = documents.withColumns(keys)
    fingerprints = keyed.select(
        row_id.alias("id"), fingerprint(text, shingle_words).alias("node"), *keys
    )
    canonical_keys = (
        _with_groups(fingerprints, max_distance, block_rows)
        .filter(col("id").eqNullSafe(col("component_id")))
        .groupBy("root")
        .agg(F.min(struct(*keys)).alias("survivor"))
        .select("survivor.*")
    )
    # Duplicates are partially removed map-side, and the deduplication and join share one shuffle.
    deduplicated = keyed.dropDuplicates(list(keys)).join(canonical_keys, list(keys))
    return deduplicated.select(*map(named, documents.columns))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build (node, parent) edges between the distinct fingerprints in `node`.

    The edges give the same connected components as linking every pair within `max_distance`.
    """
    block_rows = max(block_rows, -(-fingerprints.count() // MAX_BLOCKS))
    ranked = fingerprints.select("node", _gray_sort_key(col("node")).alias("rank"))
    blocks = materialize(
        ranked.repartitionByRange("rank")
        .sortWithinPartitions("rank")
        .mapInArrow(
            lambda partition: _split_into_blocks(partition, block_rows),
            "block long, mask long, pattern long, members binary",
        )
    )
    summary = blocks.select("mask", "pattern", "block").toArrow()
    leaves = np.stack([column.to_numpy().view(np.uint64) for column in summary.columns])
    leaves_bc = fingerprints.sparkSession.sparkContext.broadcast(
        leaves[:, np.argsort(leaves[2])]
    )

    members = blocks.select("block", lit(False).alias("visiting"), "members")
    probes = members.mapInArrow(
        lambda partition: _route_probes(partition, leaves_bc.value, max_distance),
        members.schema,
    )
    return (
        members.unionByName(probes)
        .repartition("block")
        .sortWithinPartitions("block", "visiting")
        .mapInArrow(
            lambda partition: _search_blocks(partition, max_distance), EDGE_SCHEMA
        )
    )


def _with_groups(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Add `root`, the group's lowest fingerprint, and `component_id` to rows of (id, node)."""
    fingerprints = materialize(fingerprints)
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    components = label_components(
        nodes, build_fingerprint_edges(nodes, max_distance, block_rows)
    )
    groups = nodes.join(components, "node", "left").select(
        "node",
        coalesce("root", "node").alias("root"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    # With both sides materialized, AQE can split partitions skewed by a frequent fingerprint.
    return fingerprints.join(materialize(groups), "node")


def _gray_sort_key(bits: Column) -> Column:
    """Return a signed long that sorts in the same order as the unsigned Gray rank."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(2**63)))


def _split_into_blocks(partition: Batches, block_rows: int) -> Batches:
    """Split sorted fingerprints into blocks, each keyed by the Gray rank of its last member."""

    def build_block(members: np.ndarray) -> pa.RecordBatch:
        shared = shared_bits(np.full(len(members), ALL_BITS), members, len(members))
        metadata = [
            value.view(np.int64) for value in (gray_rank(members[-1:]), *shared)
        ]
        names = ["block", "mask", "pattern", "members"]
        return pa.record_batch([*metadata, [members.tobytes()]], names)

    buffer = np.empty(0, np.uint64)
    for batch in partition:
        buffer = np.concatenate([buffer, batch["node"].to_numpy().view(np.uint64)])
        while len(buffer) >= block_rows:
            yield build_block(buffer[:block_rows])
            buffer = buffer[block_rows:]
    if len(buffer):
        yield build_block(buffer)


def _route_probes(partition: Batches, leaves: np.ndarray, max_distance: int) -> Batches:
    """Route each block's members to the later candidate blocks found in the top-level index."""
    top_index = None
    block_ids = leaves[2].view(np.int64)
    for batch in partition:
        top_index = top_index or GrayIndex(*leaves)
        members = _unpack_members(batch)
        source_blocks = np.searchsorted(leaves[2], gray_rank(members))
        for probe_idx, targets in top_index.later_matches(members, max_distance):
            remote = np.flatnonzero(targets != source_blocks[probe_idx])
            remote = remote[np.argsort(targets[remote], kind="stable")]
            blocks, starts = np.unique(targets[remote], return_index=True)
            payloads = batches.binary_array(
                members[probe_idx[remote]], np.append(starts, len(remote)) * 8
            )
            columns = [block_ids[blocks], np.ones(len(blocks), bool), payloads]
            yield pa.record_batch(columns, ["block", "visiting", "members"])


def _search_blocks(partition: Batches, max_distance: int) -> Batches:
    """Index each block, probe it with its own and routed fingerprints, and yield the edges.

    The row holding a block's own members must come first in its group.
    """
    for _, group in batches.iter_sorted_groups(partition, "block"):
        first_batch = next(group)
        members = _unpack_members(first_batch[:1])
        index = GrayIndex.of_fingerprints(members)
        forest = DisjointSetForest()
        for probes in map(_unpack_members, chain([first_batch], group)):
            for probe_idx, match_idx in index.later_matches(probes, max_distance):
                forest.add(
                    probes[probe_idx].view(np.int64), members[match_idx].view(np.int64)
                )
        yield forest.batch()


def _unpack_members(batch: pa.RecordBatch) -> np.ndarray:
    return batches.flatten_bytes(batch["members"])[0].view(np.uint64)
