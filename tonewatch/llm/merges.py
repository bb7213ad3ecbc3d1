"""The tokens and merge rules of a byte-level BPE vocabulary, and merging pieces by them."""

from __future__ import annotations

import base64
import heapq
import json
from array import array
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tonewatch.llm.batches import (
    binary_array,
    changes,
    flatten_bytes,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<i4")
SHORT_PIECE_BYTES = 32
MAX_CACHED_PIECES = 500_000

# Bytes that map to themselves in a tokenizer file; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """A BPE vocabulary. `tokens` maps ids to bytes; a rule is (left id, right id, rank, merged id).

    If `whole_pieces` is set, a piece that is already a token is looked up without merging.
    """

    tokens: list[bytes]
    rules: np.ndarray
    whole_pieces: bool


def parse_ranks(content: str) -> Vocabulary:
    """Parse a `.tiktoken` file, where two tokens merge if their concatenation is also a token."""
    # The line for an empty token has only its rank, or a base64 padding character and its rank.
    lines = (line.rpartition(" ") for line in content.splitlines() if line.strip())
    ids = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    rules = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    return _build_vocabulary(ids, rules, whole_pieces=True)


def parse_tokenizer_json(content: str) -> Vocabulary:
    """Read a byte-level BPE file of the `tokenizers` library, which lists its merges."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(key) for key in ("dropout", "continuing_subword_prefix"))
        or model.get("end_of_word_suffix")
        or not all(token["special"] for token in config.get("added_tokens", ()))
    ):
        raise ValueError(
            "Only plain byte-level BPE with the standard split pattern is supported"
        )
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = [
        (vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
    ]
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return _build_vocabulary(ids, rules, whole_pieces=bool(model.get("ignore_merges")))


def _build_vocabulary(
    ids: dict[bytes, int], rules: list[tuple], whole_pieces: bool
) -> Vocabulary:
    if any(bytes([byte]) not in ids for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    tokens = [b""] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        tokens[token_id] = token
    return Vocabulary(tokens, np.array(rules, np.int32).reshape(-1, 4), whole_pieces)


class BpeMerger:
    """Merges the lowest-ranked pair of a piece, leftmost first, until no rule applies.

    Token ids of short pieces are cached, so a task merges each common word only once.
    """

    def __init__(self, vocabulary: Vocabulary):
        left, right, ranks, merged = vocabulary.rules.astype(np.int64).T
        ids = {token: token_id for token_id, token in enumerate(vocabulary.tokens)}
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._whole = ids if vocabulary.whole_pieces else {}
        self._pairs = pd.Index(left << 32 | right)
        # A pair without a rule gets index -1, so append a sentinel rank with the lowest priority.
        self._ranks = np.append(ranks, np.iinfo(np.int32).max)
        self._merged = merged
        self._cache: dict[bytes, bytes] = {}

    def packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each piece, packed as little-endian 32-bit integers."""
        if len(self._cache) > MAX_CACHED_PIECES:
            self._cache.clear()
        packed = list(map(self._cache.get, pieces))
        short_indices = []
        for index in [i for i, cached in enumerate(packed) if cached is None]:
            piece = pieces[index]
            if piece in self._whole:
                packed[index] = self._whole[piece].to_bytes(ID_TYPE.itemsize, "little")
            elif len(piece) > SHORT_PIECE_BYTES:
                packed[index] = self._merge_long(piece)
            else:
                short_indices.append(index)
        if short_indices:
            for index, ids in zip(
                short_indices, self._merge_together([pieces[i] for i in short_indices])
            ):
                packed[index] = self._cache[pieces[index]] = ids
        return packed

    def _merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """Merge a batch of pieces, applying one merge to every unfinished piece per iteration."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.binary()))
        ids = self._byte_ids[data]
        piece_indices = np.repeat(np.arange(len(pieces)), np.diff(offsets))
        finished = []
        while len(ids):
            is_start = changes(piece_indices)
            starts = np.flatnonzero(is_start)
            rule_indices = np.append(
                self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1
            )
            rule_indices[starts - 1] = -1
            sort_keys = self._ranks[rule_indices] << 32 | np.arange(len(ids))
            merge_positions = np.minimum.reduceat(sort_keys, starts) & 0xFFFFFFFF
            is_active = (rule_indices[merge_positions] >= 0)[np.cumsum(is_start) - 1]
            finished.append(np.stack([piece_indices[~is_active], ids[~is_active]]))
            merge_positions = merge_positions[rule_indices[merge_positions] >= 0]
            ids[merge_positions] = self._merged[rule_indices[merge_positions]]
            is_active[merge_positions + 1] = False
            ids = ids[is_active]
            piece_indices = piece_indices[is_active]
        piece_indices, ids = np.concatenate(finished, axis=1)
        ids = ids[np.argsort(piece_indices, kind="stable")].astype(ID_TYPE)
        return binary_array(
            ids, lengths_to_offsets(np.bincount(piece_indices)) * ID_TYPE.itemsize
        ).to_pylist()

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge a long piece with a heap over a linked list, as rescanning per merge is quadratic."""
        ids = array(
            "q", np.append(self._byte_ids[np.frombuffer(piece, np.uint8)], -1).tobytes()
        )
        prev_pos = array("i", range(-1, len(piece)))
        next_pos = array("i", range(1, len(ids) + 1))
        heap, rules = [], self._rules_by_pair

        def get_rule(pos: int) -> tuple[int, int] | None:
            return rules.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (rule := get_rule(pos)):
                heapq.heappush(heap, rule[0] << 32 | pos)

        for pos in range(len(piece)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if (rule := get_rule(pos)) and rule[0] == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = rule[1], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(pos)
                push_candidate(prev_pos[pos])
        merged = np.frombuffer(ids, np.int64)
        return merged[merged >= 0].astype(ID_TYPE).tobytes()

    @cached_property
    def _rules_by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )
