"""Vectorised term counts and TF-IDF for an Arrow batch of texts, for use inside Spark tasks.

Spark SQL has no row-local hash lookup, so computing TF-IDF with built-ins takes a join and two
aggregations over one row per term. These array operations compute it within the batch. They
expect texts preprocessed with `text.remove_noise`.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

MIN_TERM_LETTERS = 2

# Terms use about 30x the memory of their source text, so text is processed in chunks of this size.
CHUNK_BYTES = 2**18

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_ngrams(texts: pa.Array, max_ngram: int) -> tuple[np.ndarray, pa.Array]:
    """Return (document indices, terms) for every n-gram occurrence of up to `max_ngram` words."""
    # Copy the slice so that its buffers exclude the rest of the batch.
    texts = pa.concat_arrays([texts]).fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    raw_bytes = np.frombuffer(data, np.uint8)
    cleaned_bytes = np.where(
        (raw_bytes >= ord("a")) & (raw_bytes <= ord("z")), raw_bytes, np.uint8(ord(" "))
    )
    buffers = [None, offsets, pa.py_buffer(cleaned_bytes)]
    token_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
    has_min_length = pc.greater_equal(
        pc.binary_length(token_lists.flatten()), MIN_TERM_LETTERS
    )
    tokens = token_lists.flatten().filter(has_min_length)
    token_doc_indices = (
        pc.list_parent_indices(token_lists).filter(has_min_length).to_numpy()
    )

    doc_indices = [token_doc_indices]
    terms = [tokens]
    ngrams = tokens
    for shift in range(1, min(max_ngram, len(tokens))):
        ngrams = pc.binary_join_element_wise(
            ngrams[:-1], tokens[shift:], pa.scalar(" ", tokens.type)
        )
        in_same_doc = token_doc_indices[shift:] == token_doc_indices[:-shift]
        doc_indices.append(token_doc_indices[shift:][in_same_doc])
        terms.append(ngrams.filter(in_same_doc))
    return np.concatenate(doc_indices), pa.concat_arrays(terms)


def count_terms(texts: pa.Array, max_ngram: int) -> pa.RecordBatch:
    """Return the occurrence count and document frequency of each distinct term in the batch."""
    chunk_terms, chunk_counts = [], []
    for _, chunk in _iter_chunks(texts, CHUNK_BYTES):
        doc_indices, terms = extract_ngrams(chunk, max_ngram)
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        _, doc_term_ids, _ = _count_term_frequencies(doc_indices, term_ids)
        chunk_terms.append(encoded.dictionary)
        chunk_counts.append([np.bincount(term_ids), np.bincount(doc_term_ids)])
    merged = pa.concat_arrays(chunk_terms).dictionary_encode()
    totals = (
        np.bincount(merged.indices.to_numpy(), counts)
        for counts in np.hstack(chunk_counts)
    )
    columns = [
        merged.dictionary.cast(texts.type),
        *(total.astype(np.int64) for total in totals),
    ]
    return pa.record_batch(columns, names=["term", "occurrences", "review_count"])


def weigh_terms(
    texts: pa.Array, vocabulary: pa.Table, max_ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF as (document index, vocabulary index, weight), in index order."""
    vocab_terms = vocabulary["term"].cast(pa.large_string())
    idf = vocabulary["idf"].to_numpy()
    chunk_results = []
    # Every lookup rehashes the vocabulary, so the chunk size is at least the vocabulary size.
    for start, chunk in _iter_chunks(texts, max(CHUNK_BYTES, vocab_terms.nbytes)):
        doc_indices, terms = extract_ngrams(chunk, max_ngram)
        term_ids = pc.index_in(terms, vocab_terms).fill_null(-1).to_numpy()
        in_vocab = term_ids >= 0
        doc_indices, term_ids, frequencies = _count_term_frequencies(
            doc_indices[in_vocab], term_ids[in_vocab]
        )
        tfidf = frequencies * idf[term_ids]
        weights = tfidf / np.sqrt(np.bincount(doc_indices, tfidf * tfidf))[doc_indices]
        chunk_results.append((doc_indices + start, term_ids, weights))
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start, slice) with about `chunk_bytes` of whole texts, plus at most one longer text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    ):
        yield start, texts[start:stop]


def _count_term_frequencies(
    doc_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (document index, term ID) pairs and their frequencies."""
    packed_pairs, frequencies = np.unique(
        (doc_indices << 32) | term_ids, return_counts=True
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, frequencies
