"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

Let N(g) be the number of open sequences with exactly g tokens of remaining capacity. Each chunk
is assigned to the open sequence that minimises the sum of all N(g)^2, which keeps a range of
gap sizes for later chunks to fill exactly (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", JACM 2006). The corpus is finite, so chunks are processed longest first, and a new
sequence is opened only when a chunk fits in no existing one.

Documents are hash-partitioned into shards that are packed independently, with a single shuffle.
Each shard is streamed, and only its open sequences are held in memory.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
)

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import batches
from tonewatch.llm.batches import Batches
from tonewatch.llm.bpe import BytePairEncoding
from tonewatch.llm.drawing import with_split_key
from tonewatch.llm.merges import ID_TYPE

SEQUENCE_TOKENS = 2048
SHARD_DOCUMENTS = 20_000
SEQUENCES_PER_SHARD = 2**36


class SequencePacker:
    """Bin packer for one shard, with open sequences indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._open = defaultdict(list)
        self._sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return (sequence index, offset in the sequence)."""
        counts = self._counts
        (residual_gaps,) = counts[length:].nonzero()
        if len(residual_gaps):
            # A sequence moves from N(gap) to N(residual gap); a full one drops out of the sum.
            cost_deltas = 2 * (
                counts[residual_gaps] - counts[residual_gaps + length]
            ) + (residual_gaps > 0)
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            counts[gap] -= 1
            sequence_index = self._open[gap].pop()
        else:
            gap = self._capacity
            sequence_index = self._sequences
            self._sequences += 1
        if gap > length:
            counts[gap - length] += 1
            self._open[gap - length].append(sequence_index)
        return sequence_index, self._capacity - gap


def tokenize_and_chunk(
    documents: DataFrame,
    encoding: BytePairEncoding,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
    shard_documents: int = SHARD_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise and chunk documents into rows of (doc_id, shard, piece, start, length, tokens).

    `eos_token_id` is appended to every document, so a null or empty text yields one token. Only
    documents longer than a sequence are split; the first chunk holds the remainder and the rest
    are full length. `tokens` holds little-endian 32-bit ids. Every input row is a separate
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    require_columns(documents, id_column, text_column)
    texts = documents.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text")
    )
    texts, row_count = with_split_key(texts, ["doc_id"], shard_documents)
    bytes_per_token = ID_TYPE.itemsize
    token_ids = concat(
        encoding.encode_packed(col("text")),
        lit(eos_token_id.to_bytes(bytes_per_token, "little")),
    )
    shard = pmod("lot", lit(max(1, -(-row_count // shard_documents))))
    encoded = texts.select("doc_id", shard.alias("shard"), token_ids.alias("ids"))

    token_count = floor(octet_length("ids") / bytes_per_token)
    last_chunk_index = floor((token_count - 1) / sequence_length).cast("int")
    end = token_count - (last_chunk_index - col("piece")) * sequence_length
    start = greatest(end - sequence_length, lit(0))
    return encoded.withColumn(
        "piece", explode(sequence(lit(0), last_chunk_index))
    ).select(
        "doc_id",
        "shard",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        substring(
            "ids", start * bytes_per_token + 1, (end - start) * bytes_per_token
        ).alias("tokens"),
    )


def pack_pieces(chunks: DataFrame, sequence_length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each `tokenize_and_chunk` row a `sequence_id` and an `offset`, contiguous from 0.

    Chunks of equal length are placed in id order, and ties between sequences go to the fullest.
    Extra columns are passed through: if only the assignments are needed, drop `tokens` first to
    avoid shuffling token data. Empty input returns no rows.
    """
    require_columns(chunks, "doc_id", "shard", "piece", "length")
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(record_batches: Batches) -> Batches:
        for shard, shard_batches in batches.iter_sorted_groups(record_batches, "shard"):
            packer = SequencePacker(sequence_length)
            for batch in shard_batches:
                lengths = batch["length"].to_pylist()
                if not 0 < lengths[-1] <= lengths[0] <= sequence_length:
                    raise ValueError(f"Pieces must have 1 to {sequence_length} tokens")
                sequence_indices, offsets = np.array(list(map(packer.place, lengths))).T
                sequence_ids = pa.array(sequence_indices + shard * SEQUENCES_PER_SHARD)
                batch = batch.append_column("sequence_id", sequence_ids)
                yield batch.append_column("offset", pa.array(offsets))

    null_long = lit(None).cast("long")
    return (
        chunks.repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "piece")
        .mapInArrow(
            pack_partition,
            chunks.withColumns({"sequence_id": null_long, "offset": null_long}).schema,
        )
        .drop("shard")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: (sequence_id, ids, doc_ids, offsets)."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "tokens")))
    tokens = aggregate("parts.tokens", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            unpack_ids(tokens).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def unpack_ids(tokens: Column) -> Column:
    """Unpack a binary column of little-endian 32-bit token ids into an integer array."""

    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = batches.flatten_bytes(values)
        return batches.list_array(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    return batches.map_arrays(tokens, lambda: unpack, "array<int>")
