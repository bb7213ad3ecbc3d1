"""Tests for normalization, tokenization, n-grams and phrases. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import brute_force, made_up
from tests.compare import assert_same_rows
from tonewatch.functions.term_batches import extract_ngrams
from tonewatch.functions.text import normalize_text, preview, words
from tonewatch.models.vocabulary import Vocabulary
from tonewatch.operators import phrases, terms

CLEANING_CASES = [
    ("Don't BUY!! 2/10", "don t buy", "don t buy"),
    ("see http://x.example/a?b=1 now", "see now", "see now"),
    ("http alone", "http alone", "http alone"),
    ("xhttpy z", "x z", "x z"),
    ("http://a\u00a0kept http://b\x1ctoo", "kept too", "kept too"),
    ("hi @bob #deal ok", "hi ok", "hi bob deal ok"),
    ("ann@shop.example", "ann example", "ann shop example"),
    ("@élodie merci", "merci", "lodie merci"),
    ("C# is fun", "c is fun", "cis fun"),
    ("a#@ b", "a b", "a b"),
    ("Café très bon", "caf tr s bon", "caf tr s bon"),
    ("İt \u212aind", "i t kind", "i t kind"),
    ("12345 !!!", "", ""),
    (None, None, None),
]


def make_noisy_texts(count):
    rng = random.Random(0)
    fragments = [
        *"abZ@#_7 .\n\t\x1f\x85\u00a0\u2003\u200béİ\u212a²Ⅳ好😀",
        "http",
        "HTTP",
        "ab",
        " cd ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_both_normalization_modes(frame):
    df = frame([case[:1] for case in CLEANING_CASES], "text string")
    text_col = col("text")
    assert_same_rows(
        df.select(text_col, normalize_text(text_col), normalize_text(text_col, True)),
        CLEANING_CASES,
    )


def test_normalization_and_tokenization_match_brute_force(frame):
    texts = make_noisy_texts(3000)
    df = frame([(text,) for text in texts], "text string")
    df = df.select("text", normalize_text(col("text")), words(col("text")))
    expected = [
        (t, " ".join(brute_force.words(t)), brute_force.words(t)) for t in texts
    ]
    assert_same_rows(df, expected)


def test_normalization_strips_very_long_mentions_and_urls(frame):
    text = "@" + "é" * 200_000 + " http" + "x" * 200_000 + "!" * 200_000 + " end"
    assert (
        frame([(text,)], "text string").select(normalize_text(col("text"))).first()[0]
        == "end"
    )


def test_preview_counts_code_points(frame):
    assert (
        frame([("😀" * 9,)], "t string").select(preview(col("t"), 4)).first()[0]
        == "😀" * 4
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [""], ["one"], ["skipped", "aa bb", None, "cc"]]
)
def test_extract_ngrams_handles_empty_and_sliced_batches(texts):
    for start in (0, 1):
        positions, ngrams = extract_ngrams(pa.array(texts, pa.string())[start:], 3)
        counts_per_text = [brute_force.terms(text, 3) for text in texts[start:]]
        expected = [
            (n, term) for n, counts in enumerate(counts_per_text) for term in counts
        ]
        assert sorted(zip(positions, ngrams.to_pylist())) == sorted(expected)


@pytest.mark.parametrize("max_ngram", [1, 4])
def test_term_counts_and_exploded_terms_match_brute_force(frame, max_ngram):
    texts = [*make_noisy_texts(500), *made_up.EDGE_CASE_TEXTS]
    df = frame(list(enumerate(texts)), "id int, text string")
    counts_per_text = [brute_force.terms(text, max_ngram) for text in texts]
    total_counts = sum(counts_per_text, Counter())
    expected = [
        (term, n, sum(term in counts for counts in counts_per_text))
        for term, n in total_counts.items()
    ]
    assert_same_rows(terms.term_counts(df, "text", max_ngram), expected)
    assert_same_rows(
        terms.explode_terms(df, "text", max_ngram, ["id"])
        .groupBy("id", "term")
        .count(),
        [
            (n, *entry)
            for n, counts in enumerate(counts_per_text)
            for entry in counts.items()
        ],
    )


def test_estimated_counts_stay_within_error_bound_after_eviction(frame):
    rng, accuracy = random.Random(5), 60
    vocabulary = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    zipf_weights = [1 / rank**1.5 for rank in range(1, 101)]
    texts = [" ".join(rng.choices(vocabulary, zipf_weights, k=20)) for _ in range(400)]
    exact_counts = sum((brute_force.terms(text, 2) for text in texts), Counter())
    error_bound = exact_counts.total() / accuracy

    df = frame([(text,) for text in texts], "text string")
    top_terms = terms.estimate_top_terms(df, "text", 2, 10, accuracy).collect()
    assert [row.term_rank for row in top_terms] == list(range(1, 11))
    undercounts = [exact_counts[row.term] - row.estimated_count for row in top_terms]
    assert 0 < min(undercounts) and max(undercounts) <= error_bound
    max_excluded_count = max(
        n
        for term, n in exact_counts.items()
        if term not in {row.term for row in top_terms}
    )
    assert (
        max_excluded_count
        <= min(exact_counts[row.term] for row in top_terms) + error_bound
    )


def test_tfidf_matches_hand_computed_values(frame):
    df = frame(
        [("good good book",), ("a bad book",), ("not a good book",)], "text string"
    )
    vocabulary = Vocabulary.fit(
        terms.term_counts(df, "text", 2), 3, max_terms=3, max_ngram=2
    )
    assert vocabulary.table["term"].to_pylist() == ["book", "good", "good book"]
    vectors = [
        row[0].toArray() for row in df.select(vocabulary.vector(df.text)).collect()
    ]
    expected = [
        [0.328078, 0.844921, 0.422461],
        [1, 0, 0],
        [0.481334, 0.619805, 0.619805],
    ]
    for vector, expected_vector in zip(vectors, expected, strict=True):
        assert vector == pytest.approx(expected_vector, abs=1e-6)


def test_word_cloud_merges_plurals_and_replaces_words_with_collocations(frame):
    texts = (
        ["battery life"] * 30
        + ["floor lamp"] * 20
        + ["floor lamps"] * 10
        + ["the battery"] * 5
        + ["lamps the glass", "glas", "news", "life the floor", "", None]
    )
    rows = [("positive", text) for text in texts] + [("negative", "lamps")]
    word_cloud_df = phrases.get_word_cloud_terms(
        frame(rows, "label string, text string"),
        "text",
        frame([("the",)], "word string"),
        count=8,
    )
    frequencies = [("battery life", 30), ("floor lamp", 30), ("battery", 5)]
    frequencies += [(word, 1) for word in ("floor", "glas", "glass", "lamp", "life")]
    expected = [
        ("positive", term, n, n / 30, rank)
        for rank, (term, n) in enumerate(frequencies, 1)
    ]
    assert_same_rows(word_cloud_df, [*expected, ("negative", "lamps", 1, 1.0, 1)])
