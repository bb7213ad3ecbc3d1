import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm import plain
from tonewatch.llm import batches, merges, pretokenize, queries
from tonewatch.llm.bpe import BytePairEncoding, Codec, vocabulary_path

FILES = [queries.MULTILINGUAL_RANKS, queries.TRAINING_TOKENIZER]
EDGE_CASE_TEXTS = st.lists(
    st.text("'''  strevmldS\n\t\xa0 \x1c1٣²é中😀!\x00", max_size=14)
)


@pytest.fixture(scope="module", params=FILES)
def file_name(request):
    return request.param


@pytest.fixture(scope="module")
def encoding(spark, file_name):
    return BytePairEncoding.load(spark, vocabulary_path(file_name))


@pytest.fixture(scope="module")
def codec(encoding):
    return Codec(merges.Vocabulary(*encoding.vocabulary.value))


@settings(max_examples=500, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_split_pattern(texts):
    data, offsets = batches.flatten_bytes(pa.array(texts, pa.string()))
    pieces = batches.binary_array(
        data, pretokenize.find_piece_offsets(data, offsets)
    ).to_pylist()
    assert pieces == [
        p.encode() for t in texts for p in regex.findall(plain.SPLIT_PATTERN, t)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    EDGE_CASE_TEXTS
    | st.lists(st.text())
    | st.lists(st.text("ab =é", min_size=30, max_size=200))
)
def test_token_ids_match_reference_and_round_trip(codec, file_name, texts):
    ids = codec.ids(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(plain.library_encoder(file_name), texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_reference(codec, file_name):
    code_points = [cp for cp in range(0, 0x33000, 3) if not 0xD800 <= cp <= 0xDFFF]
    text = "".join(f"{chr(cp)}'s" for cp in code_points)
    assert codec.ids(pa.array([text]))[0].as_py() == plain.library_encoder(file_name)(
        text
    )


def test_long_pieces_match_reference_when_cache_is_full(codec, file_name, monkeypatch):
    monkeypatch.setattr(merges, "MAX_CACHED_PIECES", 1)
    letters = "".join(np.random.default_rng(0).choice(list("aeinst中"), 20_000))
    texts = [
        letters,
        "a" * 9_999,
        " " * 5_000 + "x",
        "<|endoftext|> unlikelyword unlikelyword",
    ]
    expected = list(map(plain.library_encoder(file_name), texts))
    for _ in range(2):
        assert codec.ids(pa.array(texts)).to_pylist() == expected


def test_invalid_utf8_round_trips(codec):
    # Synthetic test data, deliberately malformed.
    invalid_utf8 = [
        b"\x80\x80 a",
        b"cut \xe4\xb8",
        b"\xad\xff\xff\xff\xff",
        b"\xed\xa0\x80",
    ]
    assert codec.decode(codec.ids(pa.array(invalid_utf8))).to_pylist() == invalid_utf8


def test_encodes_edge_case_rows_with_offsets(encoding, file_name, cluttered, odd_texts):
    encoded_df = cluttered(odd_texts, "doc_id long, text string").select(
        "text", encoding.encode(col("text")).alias("coded")
    )
    rows = encoded_df.select(
        "text", "coded.*", encoding.decode(col("coded.ids"))
    ).collect()
    tokens = encoding.vocabulary.value[0]
    assert len(rows) == len(odd_texts)
    for text, ids, ends, decoded in rows:
        assert ids == plain.library_encoder(file_name)(text or "")
        assert decoded == (text or "").encode()
        assert [decoded[a:b] for a, b in zip([0, *ends], ends)] == [
            tokens[n] for n in ids
        ]


def test_null_and_unknown_ids_decode_to_empty_bytes(encoding, frame):
    df = frame([(None,), ([],), ([None, -1, 10**6, 0],)], "ids array<long>")
    assert_same_rows(df.select(encoding.decode(col("ids"))), [(b"",), (b"",), (b"!",)])
    assert (
        frame([], "text string").select(encoding.round_trip(col("text"))).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="byte-level BPE"):
        merges.parse_tokenizer_json(
            json.dumps({"model": {}, "pre_tokenizer": {"type": "Split"}})
        )


def test_token_digests(spark, tables):
    def build_expected_row(doc_id, text):
        ids = plain.library_encoder(queries.MULTILINGUAL_RANKS)(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    docs = tables.read("documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.token_digests(spark, tables.root),
        [build_expected_row(*d) for d in docs],
    )
