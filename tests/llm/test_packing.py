import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.llm import plain
from tonewatch.llm import packing, queries
from tonewatch.llm.bpe import BytePairEncoding, vocabulary_path

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding.load(spark, vocabulary_path(queries.TRAINING_TOKENIZER))


def expected_pieces(documents, max_length):
    for doc_id, text in documents:
        ids = np.array(
            [*plain.library_encoder(queries.TRAINING_TOKENIZER)(text or ""), 0], "<u4"
        )
        for piece, end in enumerate(
            range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        ):
            start = max(0, end - max_length)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def sequence_lengths(rows):
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_piece_placement_minimizes_sum_of_squares():
    packer, gaps = packing.SequencePacker(20), []

    def compute_placement_cost(sequence_id, length):
        counts = Counter(
            gap - length * (n == sequence_id) for n, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for length in np.random.default_rng(0).integers(1, 21, 300).tolist():
        costs = {
            n: compute_placement_cost(n, length)
            for n, gap in enumerate(gaps)
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_packed_sequence_count_is_near_lower_bound(spark, tables):
    rows = queries.packed_pieces(spark, tables.root).collect()
    pieces = expected_pieces(
        tables.read("documents").select("doc_id", "text").collect(), 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * sum(lengths) / 2048


def test_packing_handles_edge_case_rows_and_duplicate_skew(
    encoding, cluttered, odd_texts
):
    documents = (
        odd_texts + [(n, " a" * n) for n in range(10, 200)] + [(8, "again")] * 100
    )
    pieces_df = packing.tokenize_and_chunk(
        cluttered(documents, DOCUMENT_SCHEMA), encoding, 0, 64, shard_documents=50
    )
    assert pieces_df.filter("doc_id = 8").select("shard").distinct().count() > 3
    packed_df = packing.pack_pieces(pieces_df, 64)
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(expected_pieces(documents, 64))
    assert max(sequence_lengths(rows)) == 64

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in rows:
        _, ids, doc_ids, offsets = sequences[row.sequence_id]
        assert np.array(ids[row.offset :][: row.length], "<u4").tobytes() == row.tokens
        assert doc_ids[offsets.index(row.offset)] == row.doc_id


def test_packing_is_independent_of_input_partitioning(spark, encoding):
    docs_df = spark.range(300).select(
        col("id").alias("doc_id"), F.bin("id").alias("text")
    )
    original, repartitioned = (
        collect_sorted_rows(
            packing.pack_pieces(packing.tokenize_and_chunk(df, encoding, 0, 16, 70), 16)
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert original == repartitioned


def test_empty_input_returns_no_rows(encoding, frame):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_chunk(frame([], DOCUMENT_SCHEMA), encoding, 0)
        ).collect()
        == []
    )
