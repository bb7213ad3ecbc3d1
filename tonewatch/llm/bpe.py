"""Byte-level BPE encoding and decoding as column functions. Neither needs a shuffle.

Encoding is deterministic and never truncates. Null text is treated as empty and has no token ids.
Special token strings are encoded as ordinary text, so a document cannot inject a special token.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from tonewatch.llm import batches, merges, pretokenize
from tonewatch.llm.merges import ID_TYPE

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return os.path.join(directory, file_name)


class Codec:
    """Encodes and decodes arrays of texts within one task."""

    def __init__(self, vocabulary: merges.Vocabulary):
        self._merger = merges.BpeMerger(vocabulary)
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        self._token_bytes = pc.binary_length(self._tokens).to_numpy()

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return batches.list_array(*self._flat_ids(texts))

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids packed into little-endian 32-bit integers."""
        ids, offsets = self._flat_ids(texts)
        return batches.binary_array(ids, offsets * ID_TYPE.itemsize)

    def ids_with_ends(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the end byte offset of each token within that text."""
        ids, offsets = self._flat_ids(texts)
        ends = batches.lengths_to_offsets(self._token_bytes[ids])
        ends = (ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )
        field_arrays = [batches.list_array(values, offsets) for values in (ids, ends)]
        return pa.StructArray.from_arrays(field_arrays, ["ids", "ends"])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the bytes decoded from them."""
        ids = self.ids(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        empty_token_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        data, token_offsets = batches.flatten_bytes(tokens)
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return batches.binary_array(
            data, token_offsets[batches.lengths_to_offsets(lengths)]
        )

    def _flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and the offset of each text in that array."""
        data, text_offsets = batches.flatten_bytes(texts)
        piece_offsets = pretokenize.find_piece_offsets(data, text_offsets)
        pieces = batches.binary_array(data, piece_offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_pieces = pa.array(
            self._merger.packed_ids(unique_pieces), pa.large_binary()
        )
        packed, packed_offsets = batches.flatten_bytes(
            encoded_pieces.take(pieces.indices)
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE tokenizer with a broadcast vocabulary, about the size of the vocabulary file."""

    vocabulary: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairEncoding:
        """Load and broadcast a `.tiktoken` or `.json` file. Only the driver needs the file."""
        parse = (
            merges.parse_tokenizer_json
            if path.endswith(".json")
            else merges.parse_ranks
        )
        with open(path, encoding="utf-8") as file:
            return cls(spark.sparkContext.broadcast(tuple(parse(file.read()))))

    def encode(self, text: Column) -> Column:
        """Encode text as a struct of token `ids` and `ends`, the end byte offset of each token."""
        return_type = "struct<ids: array<int>, ends: array<int>>"
        return batches.map_texts(text, lambda: self._codec().ids_with_ends, return_type)

    def encode_packed(self, text: Column) -> Column:
        """Encode text as packed little-endian 32-bit ids, which are cheap to slice and transfer."""
        return batches.map_texts(text, lambda: self._codec().packed_ids, "binary")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null arrays, null ids and unknown ids yield empty bytes."""
        return batches.map_arrays(ids, lambda: self._codec().decode, "binary")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one worker, returning a struct of `ids` and `decoded` bytes."""
        return_type = "struct<ids: array<int>, decoded: binary>"
        return batches.map_texts(text, lambda: self._codec().round_trip, return_type)

    def _codec(self) -> Codec:
        return Codec(merges.Vocabulary(*self.vocabulary.value))
