"""All pages and URLs in these tests are synthetic."""

import html
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, regexp_replace

from tests.compare import assert_same_rows
from tonewatch.llm import addresses, main_text, queries, suffix_array
from tonewatch.llm.html_blocks import Block, parse_page
from tonewatch.llm.language import identify_languages
from tonewatch.llm.language_model import LanguageModel
from tonewatch.llm.main_text import extract_main_text
from tonewatch.session import create_local_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
NEWSLETTER_BOILERPLATE = "Join thousands of readers who get our weekly letter"
SENTENCES = {
    "en": "the weather is fine and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden in dem Garten",
    "fr": "il fait beau et les enfants jouent avec leurs amis dans le jardin de la maison",
}


def make_article_text(article_id, num_words=12):
    return " ".join(f"w{article_id}x{position}" for position in range(num_words))


def make_non_semantic_page(text):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return f"<div>Daily Example</div><div>{NEWSLETTER_BOILERPLATE}</div><div>{text}</div><div>All rights kept</div>"


def assert_extracted_texts(frame, cases, shard_pages):
    """Assert the extracted main text for each (host, markup, expected text) case."""
    rows = [
        (n, f"https://{host}.example.org/{n}", *rest)
        for n, (host, *rest) in enumerate(cases)
    ]
    result_df = extract_main_text(
        frame([row[:3] for row in rows], PAGE_SCHEMA), shard_pages=shard_pages
    )
    assert_same_rows(result_df, [(*row[:2], row[3]) for row in rows])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=15), max_size=4))
def test_suffix_array_and_repeated_runs_match_brute_force(pages):
    stream = sum(pages, [])
    tokens = np.array(stream, int)
    lengths = [len(page) for page in pages]
    order = sorted(range(len(stream)), key=lambda start: stream[start:])
    assert suffix_array.suffix_array(tokens).tolist() == order

    ends = np.repeat(np.cumsum(lengths, dtype=int), lengths)
    runs = {
        start: tuple(stream[start : start + 3])
        for start in order
        if start + 3 <= ends[start]
    }
    repeated = sorted(
        {run for run in runs.values() if list(runs.values()).count(run) > 1}
    )
    expected = [
        (start, repeated.index(run)) for start, run in runs.items() if run in repeated
    ]
    assert list(zip(*suffix_array.find_repeated_runs(tokens, ends, 3))) == expected


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t&amp;&nbsp;&#x1F600;<p>d<br>e &lt;i&gt;",
            ["a bc & 😀", "d", "e <i>"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<nav>n</nav><aside>s</aside><form>f</form><p title='>'>1 < 2</p><footer>f",
            ["1 < 2"],
        ),
        (
            "<div class='top-ad'>x</div><div id=comments><p>y</div><div class='load'>z</div>",
            ["z"],
        ),
        (
            "<header><h1>site</h1></header><article><header><h1>a</h1>by</header>b",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'>a<p hidden>x<p style='display: none'>y<p>b</div>",
            ["a", "b"],
        ),
        ("<form><div class='content-sidebar-wrap'>x<main>a</main>y", ["a"]),
        ("<ul><li><a href=/>Home</a><li>read <a>it</a> all</ul>", ["read it all"]),
        ("<svg/>a</span></div>b&#" + "9" * 5000 + ";<div class='cut", ["a", "b�"]),
        ("<b>" * 50_000 + "a" + "</i>" * 50_000 + "<a href='" * 50_000, ["a"]),
    ],
    ids=range(10),
)
def test_parse_page_extracts_text_blocks(source, texts):
    assert [block.text for block in parse_page(source).blocks] == texts


@pytest.mark.parametrize("shard_pages", [256, 20])
def test_detects_template_by_repetition_alone(cluttered, shard_pages):
    quote = make_article_text("quote")
    long_article = make_article_text("long", 200)
    full_page_text = (
        "Daily Example\n" + NEWSLETTER_BOILERPLATE + "\n{}\nAll rights kept"
    )
    cases = [
        ("big", make_non_semantic_page(make_article_text(n)), make_article_text(n))
        for n in range(100)
    ]
    cases += [
        ("big", make_non_semantic_page(make_article_text(0)), make_article_text(0))
    ] * 50
    cases += [
        ("small", make_non_semantic_page(make_article_text(n)), make_article_text(n))
        for n in range(2)
    ]
    cases += [
        (
            "inline",
            f"<i>{NEWSLETTER_BOILERPLATE}</i> {make_article_text(n, 7)} {NEWSLETTER_BOILERPLATE}",
            make_article_text(n, 7),
        )
        for n in range(3)
    ]
    cases += [
        (
            "dated",
            f"<p>{NEWSLETTER_BOILERPLATE} {n}<p>The {make_article_text(n)}",
            f"The {make_article_text(n)}",
        )
        for n in range(3)
    ]
    for n in range(16):
        text = (
            f"{make_article_text(n)} at the end of the day {n}"
            if n < 4
            else make_article_text(n)
        )
        cases += [
            (
                "sections",
                f"<div>{make_article_text(f'section{n // 2}')}</div><div>{text}",
                text,
            )
        ]
    cases += [
        (
            "alone",
            make_non_semantic_page(make_article_text(0)),
            full_page_text.format(make_article_text(0)),
        )
    ]
    cases += [
        ("edits", f"<p>{long_article} {n}", f"{long_article} {n}") for n in range(6)
    ]
    for n in range(9):
        text = f"{make_article_text(n)}\n{quote}" if n < 6 else make_article_text(n)
        cases += [
            (
                "marked",
                f"x<article>{text.replace('\n', '<p>')}<div>{NEWSLETTER_BOILERPLATE}</article>",
                text,
            )
        ]
    rows = [
        (n, f"https://{host}.example.org/{n}", *rest)
        for n, (host, *rest) in enumerate(cases)
    ]
    result_df = extract_main_text(
        cluttered([row[:3] for row in rows], PAGE_SCHEMA), shard_pages=shard_pages
    )
    assert_same_rows(result_df, [(*row[:2], row[3]) for row in rows])


@pytest.mark.parametrize("shard_pages", [256, 40, 3])
def test_removes_rare_template_at_any_shard_size(frame, shard_pages):
    notices = [
        f"<p>{make_article_text(f'notice{n // 2}', 20)}" if n < 20 else ""
        for n in range(200)
    ]
    cases = [
        ("rare", f"<p>{make_article_text(n)}{notice}", make_article_text(n))
        for n, notice in enumerate(notices)
    ]
    cases += [("blank", None, "")] * 9 + [("tiny", "a", "a")] * 9
    assert_extracted_texts(frame, cases, shard_pages)


@pytest.mark.parametrize("shard_pages", [1000, 64])
def test_removes_small_section_footers_on_large_host(frame, shard_pages):
    footers = [make_article_text(f"footer{n // 3}", 30) for n in range(600)]
    cases = [
        ("large", f"<p>{make_article_text(n)}<p>{footer}", make_article_text(n))
        for n, footer in enumerate(footers)
    ]
    assert_extracted_texts(frame, cases, shard_pages)


@pytest.mark.parametrize("shard_pages", [256, 7])
def test_removes_template_when_all_rows_are_duplicated(frame, shard_pages):
    rows = [
        (
            n,
            f"https://twice.example.org/{n}",
            make_non_semantic_page(make_article_text(n)),
        )
        for n in range(20)
    ] * 2
    result_df = extract_main_text(frame(rows, PAGE_SCHEMA), shard_pages=shard_pages)
    assert_same_rows(result_df, [(n, url, make_article_text(n)) for n, url, _ in rows])


@pytest.mark.parametrize("shard_pages", [256, 7])
def test_preserves_short_articles_and_near_duplicates_with_long_template(
    frame, shard_pages
):
    def make_case(host, text, section=0):
        return host, f"<p>{make_article_text(f'template{section}', 300)}<p>{text}", text

    cases = [make_case("short", make_article_text(n, 25)) for n in range(30)]
    cases += [make_case("pair", make_article_text(n, 7)) for n in range(2)]
    cases += [
        make_case("sections", make_article_text(n, 25), n // 12) for n in range(48)
    ]
    cases += [
        make_case("refetched", f"{make_article_text(n // 2, 25)} at{n}")
        for n in range(30)
    ]
    cases += [
        make_case("edited", make_article_text(0, 200).replace(f"x{n} ", "y "))
        for n in range(30)
    ]
    cases += [make_case("edited", make_article_text(n, 25)) for n in range(1, 4)]
    cases += [
        make_case("short", make_article_text("excerpted", num_words))
        for num_words in (40, 200)
    ]
    assert_extracted_texts(frame, cases, shard_pages)


def test_shards_exchange_under_three_bytes_per_unshared_shingle():
    def build_shard(shard_id):
        pages = [
            make_non_semantic_page(make_article_text(20 * shard_id + n, 1000)).encode()
            for n in range(20)
        ]
        metadata = {
            "host": "a.example.org",
            "shard": shard_id,
            "shards": 3,
            "buckets": 1,
        }
        compressed = main_text._parse_and_compress(pa.array(pages)).to_pylist()
        return pa.Table.from_pylist(
            [metadata | {"blocks": blocks} for blocks in compressed]
        )

    shards = list(map(build_shard, range(3)))
    rule = main_text.TemplateRule()
    contents = pa.concat_tables(
        main_text._list_shard_contents(pages, rule) for pages in shards
    )
    deduplicated = main_text._deduplicate_across_shards(contents)
    shingle_counts = [
        main_text._count_shingles(pages, deduplicated[n : n + 1], rule)
        for n, pages in enumerate(shards)
    ]
    assert (
        sum(message.nbytes for message in (contents, deduplicated, *shingle_counts))
        < 3 * 60_000
    )


def make_shard(shard_id, pages, num_shards=2):
    metadata = {
        "host": "a.example.org",
        "shard": shard_id,
        "shards": num_shards,
        "buckets": 1,
    }
    compressed = main_text._parse_and_compress(
        pa.array([page.encode() for page in pages])
    ).to_pylist()
    rows = [
        {"id": n, "url": "a.example.org", "blocks": blocks}
        for n, blocks in enumerate(compressed)
    ]
    return pa.Table.from_pylist([metadata | row for row in rows])


def test_vote_counting_indexes_only_candidate_duplicates(monkeypatch):
    pages = [make_non_semantic_page(make_article_text(n, 200)) for n in range(40)]
    shards = [
        make_shard(0, pages[:20]),
        make_shard(1, [*pages[20:], make_non_semantic_page(make_article_text(0, 190))]),
    ]
    rule = main_text.TemplateRule()
    deduplicated = main_text._deduplicate_across_shards(
        pa.concat_tables(main_text._list_shard_contents(s, rule) for s in shards)
    )
    shingle_counts = pa.concat_tables(
        main_text._count_shingles(shard, deduplicated[n : n + 1], rule)
        for n, shard in enumerate(shards)
    )
    host_frequencies = pa.concat_tables(
        main_text._aggregate_host_frequencies(
            shingle_counts.filter(pc.field("bucket") == bucket)
        )
        for bucket in (0, ~1)
    ).filter(pc.field("part") == 1)

    monkeypatch.setattr(
        suffix_array,
        "suffix_array",
        suffix_array_spy := Mock(wraps=suffix_array.suffix_array),
    )
    main_text._count_votes(shards[1], host_frequencies, rule)
    assert (
        190
        < sum(len(call.args[0]) for call in suffix_array_spy.call_args_list)
        < 2 * 190
    )
    assert len(main_text._get_local_stats(host_frequencies, "leaders")) < 2 * 190


def test_each_pass_unpacks_its_shard_once(monkeypatch):
    pages = ["", *(make_non_semantic_page(make_article_text(n)) for n in (0, 1, 1))]
    rule = main_text.TemplateRule()
    monkeypatch.setattr(
        main_text, "_unpack", unpack_spy := Mock(wraps=main_text._unpack)
    )
    contents = main_text._list_shard_contents(make_shard(0, pages), rule)
    main_text._count_shingles(
        make_shard(0, pages), main_text._deduplicate_across_shards(contents), rule
    )
    texts = main_text._remove_template(
        make_shard(0, pages, 1), main_text.VOTES_SCHEMA.empty_table(), rule
    )
    assert unpack_spy.call_count == 3
    assert texts.sort_by("id")["text"].to_pylist() == [
        "",
        make_article_text(0),
        make_article_text(1),
        make_article_text(1),
    ]


def test_shingle_hashes_are_distinct_and_stable_across_shards():
    def hash_shingles(text, *starts):
        stream = main_text._TokenStream([[Block("<p.>", text, False)]])
        return stream.hashes_at(np.array(starts), 2).tolist()

    assert hash_shingles("a b\x00c 😀", 1, 2) == hash_shingles("😀 x a b\x00c 😀", 3, 4)
    assert len(set(hash_shingles("a b\x00c a b\x00d a b a", *range(1, 7)))) == 6


def test_deduplication_does_not_rescan_shared_fingerprints_per_shard(monkeypatch):
    fingerprints = [np.arange(20 * n, 20 * n + 30) for n in range(200)]
    fingerprints += [np.arange(0), np.array([main_text.FINGERPRINTS_PER_BUCKET - 1])]
    payloads = map(main_text._compress_sorted_ints, fingerprints)
    rows = [
        {"part": n, "marks": compressed, "pages": []}
        for n, compressed in enumerate(payloads)
    ]
    shard_counts = Counter(np.concatenate(fingerprints))
    with monkeypatch.context() as patch:
        patch.setattr(np, "concatenate", concatenate_spy := Mock(wraps=np.concatenate))
        result = main_text._deduplicate_across_shards(
            pa.Table.from_pylist(rows, main_text.CONTENTS_SCHEMA)
        )

    concatenated_size = sum(
        np.size(part)
        for call in concatenate_spy.call_args_list
        for part in call.args[0]
    )
    assert concatenated_size < 2 * shard_counts.total()
    for shard_fingerprints, compressed in zip(
        fingerprints, result["marks"].to_pylist(), strict=True
    ):
        bits = np.unpackbits(
            np.frombuffer(zstandard.decompress(compressed), np.uint8),
            count=len(shard_fingerprints),
        )
        assert bits.tolist() == [
            shard_counts[fingerprint] > 1 for fingerprint in shard_fingerprints
        ]


def test_fingerprint_filter_is_sent_to_only_one_pass(frame, plan_of):
    pages_df = frame(
        [
            (n, "https://a.example.org", make_non_semantic_page(make_article_text(n)))
            for n in range(4)
        ],
        PAGE_SCHEMA,
    )
    assert "Union" not in plan_of(extract_main_text(pages_df, shard_pages=2))


@pytest.mark.parametrize("shard_bytes", [main_text.SHARD_BYTES, 500])
def test_duplicates_among_edge_case_rows_do_not_vote_in_any_bucket(
    frame, monkeypatch, shard_bytes
):
    monkeypatch.setattr(main_text, "SHARD_BYTES", shard_bytes)
    url, texts = "https://a.example.org", [make_article_text(n, 30) for n in range(8)]
    texts += [
        make_article_text("excerpted", num_words) for num_words in (150, 150, 170, 200)
    ]
    rows = [
        (n // 2 or None, url, make_non_semantic_page(text), text)
        for n, text in enumerate(texts)
    ]
    rows += [(n, url, source, "") for n, source in enumerate([None, "", "<p>"] * 3)]
    rows += [(1, None, f"<p>{NEWSLETTER_BOILERPLATE}", NEWSLETTER_BOILERPLATE)] * 2 + [
        (1, url, "a", "a")
    ]
    result_df = extract_main_text(frame([row[:3] for row in rows], PAGE_SCHEMA))
    assert_same_rows(result_df, [(*row[:2], row[3]) for row in rows])


def test_extraction_handles_edge_case_pages(cluttered):
    url = "http://a.example.org"
    huge_text = make_article_text(1, 150_000)
    rows = [
        (1, url, None, ""),
        (2, url, "", ""),
        (None, url, f"<p>{huge_text}", huge_text),
    ]
    rows += [(4, url, f"<p>{make_article_text(4)}", make_article_text(4))] * 30
    rows += [
        (
            n,
            None,
            f"<p>{NEWSLETTER_BOILERPLATE}<p>{make_article_text(n)}",
            f"{NEWSLETTER_BOILERPLATE}\n{make_article_text(n)}",
        )
        for n in range(5, 9)
    ]
    result_df = extract_main_text(
        cluttered([row[:3] for row in rows], PAGE_SCHEMA), shard_pages=8
    )
    assert_same_rows(result_df, [(*row[:2], row[3]) for row in rows])
    assert extract_main_text(cluttered([], PAGE_SCHEMA)).collect() == []


def test_page_texts_extracts_articles_and_reuses_shuffle(spark, tables, plan_of):
    def build_expected_row(page_id, url, source):
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page_id, url, text, len(text)

    result_df = queries.page_texts(spark, tables.root)
    assert_same_rows(
        result_df,
        [build_expected_row(*page) for page in tables.read("pages").collect()],
    )
    assert re.search(r"ReusedExchange.*\nOutput.*blocks", plan_of(result_df))


def test_extracts_host_registered_domain_and_tld(frame):
    expected = [
        (
            "HTTPS://me:pw@Blog.Example.co.uk.:80/a@b",
            "blog.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        ("a.b.example.de/x", "a.b.example.de", "example.de", "de"),
        ("http://10.1.2.3?q", "10.1.2.3", "10.1.2.3", ""),
        ("/relative", "", "", ""),
        (None, "", "", ""),
    ]
    host = addresses.extract_host(col("url"))
    urls_df = frame([row[:1] for row in expected], "url string")
    result_df = urls_df.select(
        "url",
        host,
        addresses.extract_registered_domain(host),
        addresses.extract_tld(host),
    )
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [*SENTENCES.items(), (" EN ", None), (None, "ignored"), ("en", "")]
    return LanguageModel.fit(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


def test_each_signal_determines_language_when_others_are_missing(languages, cluttered):
    english, german, french = SENTENCES.values()
    rows = [("http://fr.example.org", f"<html lang=fr-CA>{french}", "fr")] * 10
    rows += [(f"http://site{n}.com", english, "en") for n in range(30)]
    rows += [
        ("http://fr.example.org", "12345", "fr"),
        ("http://new.example.org", None, "fr"),
        ("http://example.de", "", "de"),
        ("http://example.net", "<html lang='FR'>42", "fr"),
        (
            "http://fr.example.org",
            f"<html lang=fr><nav>{french}</nav>{german * 3000}",
            "de",
        ),
        ("http://example.com", "<html lang=zh>今天天气很好孩子们在花园里玩", "und"),
        (None, None, "en"),
    ]
    page_rows = [(n or None, url, source) for n, (url, source, _) in enumerate(rows)]
    actual = identify_languages(
        cluttered(page_rows + page_rows[-1:], PAGE_SCHEMA), languages
    ).collect()
    actual.sort(key=lambda row: row.page_id or 0)
    assert [row.language for row in actual] == [row[2] for row in rows + rows[-1:]]
    assert all(0.25 < row.confidence <= 1 for row in actual)
    assert actual[40][4:] == (None, None, "fr") and actual[44][4:] == ("de", "fr", "fr")


def test_ignores_lang_attribute_shared_by_all_pages(languages, frame):
    texts = [SENTENCES["de"]] * 60 + [SENTENCES["en"]] * 30 + ["1"]
    rows = [(n, None, f"<html lang=en>{text}") for n, text in enumerate(texts)]
    assert (
        identify_languages(frame(rows, PAGE_SCHEMA), languages)
        .filter("page_id = 90")
        .first()[2]
        == "de"
    )


def test_handles_empty_tables_and_rejects_too_many_languages(languages, frame):
    assert identify_languages(frame([], PAGE_SCHEMA), languages).collect() == []
    untrained = LanguageModel.fit(frame([], "lang string, text string"))
    assert (
        identify_languages(frame([(1, "a.de", "x")], PAGE_SCHEMA), untrained)
        .first()
        .language
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(
            frame(SENTENCES.items(), "lang string, text string"), max_languages=2
        )


def test_identifies_languages_of_held_out_pages(spark, small_dir, tables, warehouse):
    training_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    warehouse.table("documents").replace(training_df)
    warehouse.table("pages").replace(
        tables.read("pages").withColumn(
            "html", regexp_replace("html", ' lang="[a-z]*"', "")
        )
    )
    rows = queries.page_languages(spark, warehouse.root).collect()
    assert (
        len(rows) == 250 and sum(f"/{row.language}/" in row.url for row in rows) >= 247
    )
