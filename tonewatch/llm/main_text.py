"""Extract the main text of web pages, detecting per-host boilerplate with a suffix array.

Each page is tokenized into words and block-level tags, excluding elements that its markup already
identifies as boilerplate. The token streams of a host are concatenated, and a suffix array finds
the shingles (token n-grams) that repeat across distinct pages. Shingles that appear on enough of
the host's pages form its template. The text they cover is removed, and the rest is kept.

A large host is split into shards of bounded size. Shingle counts are aggregated across shards by
64-bit hash before any threshold is applied, so the output does not depend on the sharding. Most
shingles occur in only one shard. A prefilter on short fingerprints identifies them, so their hashes
are never shuffled. It also rules out most pages as near-duplicates, and only the remaining
candidates are checked against host-level counts. The text is shuffled once, compressed, and every
pass reuses that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import batches, suffix_array
from tonewatch.llm.addresses import extract_host
from tonewatch.llm.drawing import with_split_key
from tonewatch.llm.html_blocks import Block, parse_page
from tonewatch.operators.lookup import lookup_join

SHARD_PAGES = 256
SHARD_BYTES = 8 * 2**20
# A page with a lower fraction of unique words is a near-duplicate of a longer page and does not vote.
MIN_UNIQUE_FRACTION = 0.1
PAGE_END = "</body> </html>"
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Fingerprint collisions affect a few percent of shingles and are resolved by the full hash.
FINGERPRINTS_PER_BUCKET = 2**25
# Negative sentinel in a shard's local counts for a shingle that was sent to a bucket.
SENT = -1

# Schemas of the messages between a host's shards (`part`) and its shingle hash buckets. A binary
# field packs one value per shingle. Only the first message identifies the shingles; later ones rely
# on the same order. Its first `asked` shingles belong to the candidate near-duplicate pages, which
# `doubtful` lists by row index in the shard.
SHARD_KEY_FIELDS = [("site", pa.string()), ("part", pa.int64())]
FINGERPRINT_SCHEMA = pa.schema(
    [*SHARD_KEY_FIELDS, ("bucket", pa.int64()), ("marks", pa.binary())]
)
CONTENTS_SCHEMA = FINGERPRINT_SCHEMA.append(pa.field("pages", pa.list_(pa.int64())))
HEADER_SCHEMA = pa.schema(
    [*SHARD_KEY_FIELDS, ("bucket", pa.int64()), ("doubtful", pa.list_(pa.int64()))]
)
VOTES_SCHEMA = HEADER_SCHEMA.append(pa.field("counts", pa.binary()))
DOC_FREQUENCY_SCHEMA = VOTES_SCHEMA.append(pa.field("leaders", pa.binary()))
SHINGLES_SCHEMA = pa.schema(
    [*DOC_FREQUENCY_SCHEMA, ("hashes", pa.binary()), ("asked", pa.int64())]
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as part of a host's template.

    A shingle of `run_tokens` tokens is boilerplate if enough of the host's original pages contain
    it. A span of `long_tokens` tokens needs only `min_pages`, regardless of host size, since a host
    may have any number of sections with their own templates. Higher thresholds apply inside a
    marked article, because articles quote each other.

    Shingles on `min_share` of the distinct pages, or on `common_pages` of them, are ignored when
    distinguishing pages with a unique passage from near-duplicates.
    """

    run_tokens: int = 6
    long_tokens: int = 12
    min_pages: int = 2
    min_share: float = 0.5
    min_pages_in_article: int = 4
    min_share_in_article: float = 0.8
    common_pages: int = 10


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    rule: TemplateRule = TemplateRule(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return the id, URL and main `text` of each input row, with one retained block per line.

    Pages are parsed in full, whatever their length. Null or empty HTML yields empty text. Pages
    without a host share no template. Duplicate rows and near-duplicate pages are all returned with
    their text, but count as a single page. Ids are passed through and may be null. Empty input
    yields no rows, and other columns are ignored.
    """
    require_columns(pages, id_column, url_column, html_column)
    url, html = named(url_column), named(html_column)
    df = pages.select(
        named(id_column).alias("id"), url.alias("url"), html.alias("html")
    )
    df = df.withColumn("host", extract_host(col("url")))
    shards_by_bytes = ceil(F.sum(octet_length("html")) / SHARD_BYTES)
    required_shards = greatest(ceil(count("*") / shard_pages), shards_by_bytes)
    host_sizes_df = df.groupBy("host").agg(
        required_shards.alias("shards"), shards_by_bytes.alias("buckets")
    )
    large_hosts_df = host_sizes_df.where(col("shards") > 1)

    df, _ = with_split_key(df, ["id", "url"], shard_pages)
    num_shards = coalesce("shards", lit(1))
    parsed_df = lookup_join(df, large_hosts_df, ["host"], "shards", "left").select(
        "host",
        pmod("lot", num_shards).alias("shard"),
        num_shards.alias("shards"),
        greatest("buckets", lit(1)).alias("buckets"),
        "id",
        "url",
        batches.map_texts(col("html"), lambda: _parse_and_compress, "binary").alias(
            "blocks"
        ),
    )
    by_shard = parsed_df.groupBy("host", "shard")
    votes_df = _aggregate_split_host_votes(by_shard, rule)
    texts_df = by_shard.cogroup(votes_df.groupBy("site", "part")).applyInArrow(
        lambda shard, host_stats: _remove_template(shard, host_stats, rule),
        parsed_df.select("id", "url", lit(None).cast("string").alias("text")).schema,
    )
    return texts_df.toDF(id_column, url_column, "text")


def _aggregate_split_host_votes(by_shard: GroupedData, rule: TemplateRule) -> DataFrame:
    """For each shard of a split host, count the host's original pages containing each shingle.

    The first pass assigns each distinct page to one shard for counting and flags the shingles that
    may occur in other shards. A first aggregation over all shingles then determines which candidate
    pages are near-duplicates, and a second one subtracts their votes.
    """
    schema = from_arrow_schema(CONTENTS_SCHEMA)
    contents_df = by_shard.applyInArrow(
        lambda shard: _list_shard_contents(shard, rule), schema
    )
    deduped_df = contents_df.groupBy("site", "bucket").applyInArrow(
        lambda bucket: _deduplicate_across_shards(bucket), schema
    )
    shingles_df = by_shard.cogroup(deduped_df.groupBy("site", "part")).applyInArrow(
        lambda shard, deduped: _count_shingles(shard, deduped, rule),
        from_arrow_schema(SHINGLES_SCHEMA),
    )
    by_bucket = shingles_df.groupBy("site", "bucket")
    frequencies_df = by_bucket.applyInArrow(
        lambda bucket: _aggregate_host_frequencies(bucket),
        from_arrow_schema(DOC_FREQUENCY_SCHEMA),
    )
    votes_df = by_shard.cogroup(frequencies_df.groupBy("site", "part")).applyInArrow(
        lambda shard, host_stats: _count_votes(shard, host_stats, rule),
        from_arrow_schema(VOTES_SCHEMA),
    )
    return by_bucket.cogroup(votes_df.groupBy("site", "bucket")).applyInArrow(
        lambda bucket, retractions: _aggregate_host_votes(bucket, retractions),
        from_arrow_schema(VOTES_SCHEMA),
    )


class _TokenStream:
    """The concatenated tokens of a shard's pages, with the block and page index of each token."""

    def __init__(self, pages: list[list[Block]]):
        segments = [
            segment
            for page in pages
            for block in page
            for segment in (
                block.markup,
                block.text,
                PAGE_END if block is page[-1] else None,
            )
        ]
        token_lists = pc.split_pattern(pa.array(segments, pa.large_string()), " ")
        self.tokens = token_lists.flatten()
        self._space = pa.scalar(" ", pa.large_string())
        self.numbered = self.tokens.dictionary_encode()
        self.blocks, segment_types = np.divmod(
            pc.list_parent_indices(token_lists).to_numpy(), 3
        )
        self.is_word = segment_types == 1
        self.pages = np.repeat(np.arange(len(pages)), list(map(len, pages)))[
            self.blocks
        ]
        self.marked = np.array([b.marked for page in pages for b in page], bool)[
            self.blocks
        ]
        self.page_ends = np.cumsum(np.bincount(self.pages))[self.pages]

    def hashes_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the shingle at each start position. Hashes are stable across streams."""
        distinct_tokens = self.numbered.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        token_hashes = pd.util.hash_array(distinct_tokens, categorize=False)
        token_hashes = token_hashes[self.numbered.indices.to_numpy()]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes ^= hashes >> 29
            hashes *= HASH_FACTOR
            hashes += token_hashes[offset:][starts]
        return hashes.view(np.int64)

    def covered_words(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by the shingles at `starts`."""
        return suffix_array.build_coverage_mask(starts, length, len(self.tokens))[
            self.is_word
        ]

    def block_texts_without(self, is_covered: np.ndarray, min_length: int) -> list[str]:
        """Return the text of each block with the covered words removed.

        Spans shorter than `min_length` follow the majority of their block. This drops a date inside
        a footer, and keeps an article's first word even if all articles share it.
        """
        block_ids = self.blocks[self.is_word]
        span_ids = np.cumsum(batches.changes(is_covered) | batches.changes(block_ids))
        is_long = np.bincount(span_ids)[span_ids] >= min_length
        keep_mask = ~np.where(
            is_long,
            is_covered,
            _flagged_fraction_by_group(is_covered, block_ids)[block_ids] > 0.5,
        )
        offsets = batches.lengths_to_offsets(np.bincount(block_ids, keep_mask))
        words = self.tokens.filter(self.is_word).filter(keep_mask)
        return pc.binary_join(
            batches.list_array(words, offsets), self._space
        ).to_pylist()


class _ShingleIndex:
    """An index of all shingles in a shard, repeated or not, with ids from 1 in order of appearance.

    Id 0 is the empty shingle. Every page with text contains it, so its count is the page count.
    """

    def __init__(self, shard: pa.Table, stream: _TokenStream, rule: TemplateRule):
        self.shard = shard
        self.stream = stream
        self.rule = rule
        self.keys = _page_keys(shard, stream)

        positions = np.arange(len(stream.tokens))
        token_ids = stream.numbered.indices.to_numpy()
        repeat_starts, group_ids = suffix_array.find_repeated_runs(
            token_ids, stream.page_ends, rule.run_tokens
        )
        first_seen = positions.copy()
        first_seen[repeat_starts] = np.minimum.reduceat(
            repeat_starts, np.flatnonzero(batches.changes(group_ids))
        )[group_ids]
        fits_in_page = positions + rule.run_tokens <= stream.page_ends
        is_first = fits_in_page & (first_seen == positions)
        self.starts = np.flatnonzero(fits_in_page)
        self._firsts = np.flatnonzero(is_first)
        self.numbers, self._size = (
            np.cumsum(is_first)[first_seen[fits_in_page]],
            len(self._firsts) + 1,
        )

        postings = np.sort(self.numbers * len(shard) + stream.pages[fits_in_page])
        postings = np.append(
            np.flatnonzero(self.keys), postings[batches.changes(postings)]
        )
        self._held, self._holders = np.divmod(postings, len(shard))
        self._doubtful, self._asked = None, self._size

    def counts(self, page_keys: np.ndarray) -> np.ndarray:
        """Return each shingle's document frequency in the given pages. Identical pages count once."""
        is_counted = np.zeros(len(self.keys), bool)
        is_counted[self._places(page_keys)] = True
        return np.bincount(self._held[is_counted[self._holders]], minlength=self._size)

    def leaders(self) -> np.ndarray:
        """Return each shingle's leader: the key of the longest page that contains it."""
        leaders = np.zeros(self._size, np.int64)
        np.maximum.at(leaders, self._held, self.keys[self._holders])
        return leaders

    def originals(self, counts: np.ndarray, leaders: np.ndarray) -> np.ndarray:
        """Return the keys of the original (voting) pages, given host-level counts and leaders.

        A shingle counts as unique text for its leader, so the longest page in a group of
        near-duplicates is an original. So is a short article in a long template: its unique
        passages are measured against the text that remains after excluding common shingles.
        Scattered edits do not count as a passage.
        """
        stream = self.stream
        rule = self.rule
        length = self.rule.run_tokens
        page_ids = stream.pages[stream.is_word]
        block_ids = stream.blocks[stream.is_word]
        is_unique = self._own_words(leaders)
        common_threshold = max(
            rule.min_pages, min(rule.common_pages, rule.min_share * counts[0])
        )
        is_uncommon = ~stream.covered_words(
            self.starts[counts[self.numbers] >= common_threshold], length
        )

        span_ids = np.cumsum(batches.changes(is_unique) | batches.changes(page_ids))
        min_lengths = np.where(
            _flagged_fraction_by_group(is_unique, block_ids)[block_ids] > 0.5,
            length,
            rule.long_tokens,
        )
        in_passage = is_unique & (np.bincount(span_ids)[span_ids] >= min_lengths)
        fractions = _flagged_fraction_by_group(
            is_unique, page_ids
        ), _flagged_fraction_by_group(in_passage[is_uncommon], page_ids[is_uncommon])
        return self.keys[
            np.union1d(
                *(
                    np.flatnonzero(fraction >= MIN_UNIQUE_FRACTION)
                    for fraction in fractions
                )
            )
        ]

    def doubtful(self, page_keys: np.ndarray, is_shared: np.ndarray) -> np.ndarray:
        """Return the row indices of the candidate near-duplicates among the given pages.

        The other pages have enough unique words even if all their cross-shard shingles also occur
        on longer pages.
        """
        is_unique = self._own_words(np.where(is_shared, SENT, self.leaders()))
        fractions = _flagged_fraction_by_group(
            is_unique, self.stream.pages[self.stream.is_word]
        )
        return self._places(
            np.setdiff1d(
                page_keys, self.keys[np.flatnonzero(fractions >= MIN_UNIQUE_FRACTION)]
            )
        )

    def put_first(self, doubtful: np.ndarray) -> np.ndarray:
        """Reassign ids so the shingles of the `doubtful` pages come first, as if indexed alone.

        Returns the previous id of each shingle.
        """
        candidate_ids = self.numbers[np.isin(self.stream.pages[self.starts], doubtful)]
        leading_ids = pc.unique(np.append(0, candidate_ids)).to_numpy()
        order = np.append(leading_ids, np.delete(np.arange(self._size), leading_ids))
        self.hashes, self._doubtful, self._asked = (
            self.hashes[order],
            doubtful,
            len(leading_ids),
        )
        new_ids = np.argsort(order, kind="stable")
        self.numbers, self._held = new_ids[self.numbers], new_ids[self._held]
        return order

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each shingle, which identifies it across shards."""
        return np.append(0, self.stream.hashes_at(self._firsts, self.rule.run_tokens))

    def send(
        self, schema: pa.Schema, is_shared: np.ndarray, **figures: np.ndarray
    ) -> pa.Table:
        """Serialize the statistics of cross-shard shingles as one row per bucket.

        The statistics of the other shingles are already host-level totals. They go to a negative
        bucket private to the shard, with only the leaders that the candidate near-duplicates need.
        """
        shard_key = _get_shard_key(self.shard)
        rows = [
            {
                **shard_key,
                "bucket": bucket,
                "asked": np.searchsorted(shingle_ids, self._asked),
            }
            | {
                name: _compress_ints(values[shingle_ids])
                for name, values in figures.items()
            }
            for bucket, shingle_ids in self._buckets(is_shared).items()
        ]
        local_row = {
            "bucket": ~shard_key["part"],
            "asked": self._asked,
            "doubtful": self._doubtful,
        }
        local_row["counts"] = _compress_ints(
            np.where(is_shared, SENT, figures["counts"])
        )
        if "leaders" in figures:
            local_row["leaders"] = _compress_ints(
                np.where(is_shared, 0, figures["leaders"])[: self._asked]
            )
        return pa.Table.from_pylist([*rows, shard_key | local_row], schema)

    def receive(self, host_stats: pa.Table, column: str) -> np.ndarray:
        """Assemble one statistic for every shingle from the per-bucket results."""
        stats = _get_local_stats(host_stats, column).copy()
        buckets = self._buckets(_get_sent_mask(host_stats))
        for bucket, packed in zip(
            host_stats["bucket"].to_pylist(), host_stats[column].to_pylist()
        ):
            if bucket >= 0:
                stats[buckets[bucket]] = _decompress_ints(packed)
        return stats

    def _places(self, page_keys: np.ndarray) -> np.ndarray:
        return np.sort(np.intersect1d(self.keys, page_keys, return_indices=True)[1])

    def _own_words(self, leaders: np.ndarray) -> np.ndarray:
        is_duplicate = (
            leaders[self.numbers] != self.keys[self.stream.pages[self.starts]]
        )
        return ~self.stream.covered_words(
            self.starts[is_duplicate], self.rule.run_tokens
        )

    def _buckets(self, is_shared: np.ndarray) -> dict[int, np.ndarray]:
        shingle_ids = np.flatnonzero(is_shared)
        return _partition_by_bucket(
            shingle_ids, self.hashes[shingle_ids] % self.shard["buckets"][0].as_py()
        )


def _partition_by_bucket(
    values: np.ndarray, buckets: np.ndarray
) -> dict[int, np.ndarray]:
    """Group values by bucket, preserving their order."""
    order = np.argsort(buckets, kind="stable")
    bounds = batches.iter_run_bounds(buckets[order])
    return {
        int(buckets[order[start]]): values[order[start:stop]] for start, stop in bounds
    }


def _list_shard_contents(shard: pa.Table, rule: TemplateRule) -> pa.Table:
    """List a shard's distinct page keys and shingle fingerprints by bucket, if its host is split."""
    if not _is_split_host(shard):
        return CONTENTS_SCHEMA.empty_table()
    stream = _TokenStream(_unpack(shard))
    page_keys = np.unique(_page_keys(shard, stream))
    starts = np.flatnonzero(
        np.arange(len(stream.tokens)) + rule.run_tokens <= stream.page_ends
    )
    fingerprints = np.sort(
        _compute_fingerprints(
            shard, np.append(0, stream.hashes_at(starts, rule.run_tokens))
        )
    )
    buckets, fingerprints = np.divmod(
        fingerprints[batches.changes(fingerprints)], FINGERPRINTS_PER_BUCKET
    )
    fingerprints, pages = _partition_by_bucket(
        fingerprints, buckets
    ), _partition_by_bucket(page_keys, page_keys % shard["buckets"][0].as_py())
    shard_key = _get_shard_key(shard)
    empty = page_keys[:0]
    rows = [
        {
            "bucket": bucket,
            "marks": _compress_sorted_ints(fingerprints.get(bucket, empty)),
            "pages": pages.get(bucket, empty),
        }
        for bucket in fingerprints | pages
    ]
    return pa.Table.from_pylist([shard_key | row for row in rows], CONTENTS_SCHEMA)


def _deduplicate_across_shards(contents: pa.Table) -> pa.Table:
    """Assign each page to the first shard containing it, and build each shard's fingerprint bitmap.

    A bit is set if the fingerprint also occurs in another shard. An unset bit guarantees that the
    shingle occurs in no other shard.
    """
    contents = contents.sort_by("part")
    fingerprints = list(map(_decompress_sorted_ints, contents["marks"].to_pylist()))
    sorted_fingerprints = np.sort(np.concatenate(fingerprints))
    # Append a sentinel larger than any fingerprint so searchsorted stays in bounds.
    duplicates = np.append(
        sorted_fingerprints[~batches.changes(sorted_fingerprints)],
        FINGERPRINTS_PER_BUCKET,
    )
    duplicates = duplicates[batches.changes(duplicates)]
    seen_pages = set()
    results = []
    for row, shard_fingerprints in zip(
        contents.drop_columns("marks").to_pylist(), fingerprints
    ):
        bitmap = np.packbits(
            duplicates[np.searchsorted(duplicates, shard_fingerprints)]
            == shard_fingerprints
        )
        pages = sorted(set(row["pages"]) - seen_pages)
        results.append(
            row | {"marks": zstandard.compress(bitmap.tobytes()), "pages": pages}
        )
        seen_pages.update(pages)
    return pa.Table.from_pylist(results, CONTENTS_SCHEMA)


def _count_shingles(shard: pa.Table, deduped: pa.Table, rule: TemplateRule) -> pa.Table:
    """Compute each shingle's document frequency over the pages assigned to this shard."""
    if not _is_split_host(shard):
        return SHINGLES_SCHEMA.empty_table()
    shard = _sort_shard(shard)
    index = _ShingleIndex(shard, _TokenStream(_unpack(shard)), rule)
    fingerprints, inverse = np.unique(
        _compute_fingerprints(shard, index.hashes), return_inverse=True
    )
    bitmaps = dict(zip(deduped["bucket"].to_pylist(), deduped["marks"].to_pylist()))
    bits = [
        np.unpackbits(
            np.frombuffer(zstandard.decompress(bitmaps[bucket]), np.uint8),
            count=len(values),
        )
        for bucket, values in _partition_by_bucket(
            fingerprints, fingerprints // FINGERPRINTS_PER_BUCKET
        ).items()
    ]
    is_shared = np.concatenate(bits).view(bool)[inverse]
    page_keys = pc.list_flatten(deduped["pages"]).to_numpy()
    is_shared = is_shared[index.put_first(index.doubtful(page_keys, is_shared))]
    counts = index.counts(page_keys)
    return index.send(
        SHINGLES_SCHEMA,
        is_shared,
        counts=counts,
        leaders=index.leaders(),
        hashes=index.hashes,
    )


def _count_votes(shard: pa.Table, host_stats: pa.Table, rule: TemplateRule) -> pa.Table:
    """Confirm near-duplicates using host-level statistics and emit negative votes for their shingles."""
    candidate_indices = pc.list_flatten(host_stats["doubtful"])
    if not len(candidate_indices):
        return VOTES_SCHEMA.empty_table()
    shard = _sort_shard(shard).take(candidate_indices)
    index = _ShingleIndex(shard, _TokenStream(_unpack(shard)), rule)
    original_keys = index.originals(
        index.receive(host_stats, "counts"), index.receive(host_stats, "leaders")
    )
    duplicate_keys = np.setdiff1d(index.keys, original_keys)
    return index.send(
        VOTES_SCHEMA, _get_sent_mask(host_stats), counts=-index.counts(duplicate_keys)
    )


def _aggregate_host_frequencies(shingles: pa.Table) -> pa.Table:
    """Return host-level counts and leaders for the shingles that each shard requested."""
    ids_by_shard = _assign_shingle_ids(shingles)
    requests = shingles.filter(pc.greater(shingles["asked"], 0))
    request_sizes = zip(requests["part"].to_pylist(), requests["asked"].to_pylist())
    requested_ids = [ids_by_shard[shard_id][:size] for shard_id, size in request_sizes]
    results = requests.select(HEADER_SCHEMA.names)
    for column, agg_func in (("counts", np.add), ("leaders", np.maximum)):
        totals = _aggregate_by_shingle(shingles, column, ids_by_shard, agg_func)
        packed = pa.array(
            [_compress_ints(totals[ids]) for ids in requested_ids], pa.binary()
        )
        results = results.append_column(column, packed)
    return results


def _aggregate_host_votes(shingles: pa.Table, retractions: pa.Table) -> pa.Table:
    """Return host-level counts for each shard's shingles in a bucket, excluding near-duplicates."""
    ids_by_shard = _assign_shingle_ids(shingles)
    totals = _aggregate_by_shingle(
        shingles, "counts", ids_by_shard
    ) + _aggregate_by_shingle(retractions, "counts", ids_by_shard)
    packed = pa.array([_compress_ints(totals[ids]) for ids in ids_by_shard.values()])
    return shingles.select(HEADER_SCHEMA.names).append_column("counts", packed)


def _assign_shingle_ids(shingles: pa.Table) -> dict[int, np.ndarray]:
    """Map each shard to the ids of its shingles in one bucket. Identical shingles share an id."""
    shard_ids = shingles["part"].to_pylist()
    if shingles["bucket"][0].as_py() < 0:
        return {shard_ids[0]: np.arange(len(_get_local_stats(shingles, "counts")))}
    hashes = list(map(_decompress_ints, shingles["hashes"].to_pylist()))
    _, shingle_ids = np.unique(np.concatenate(hashes), return_inverse=True)
    return dict(
        zip(shard_ids, np.split(shingle_ids, np.cumsum(list(map(len, hashes)))[:-1]))
    )


def _aggregate_by_shingle(
    figures: pa.Table,
    column: str,
    numbers: dict[int, np.ndarray],
    agg_func: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate a statistic by shingle in a bucket. A shard may report only its leading shingles."""
    totals = np.zeros(1 + max(map(np.max, numbers.values())), np.int64)
    for shard_id, values in zip(
        figures["part"].to_pylist(), map(_decompress_ints, figures[column].to_pylist())
    ):
        agg_func.at(totals, numbers[shard_id][: len(values)], values)
    return totals


def _remove_template(
    shard: pa.Table, host_stats: pa.Table, rule: TemplateRule
) -> pa.Table:
    """Remove the text covered by the host's template and join each page's remaining blocks."""
    shard = _sort_shard(shard)
    pages = _unpack(shard)
    block_texts = [block.text for page in pages for block in page]
    if block_texts and shard["host"][0].as_py():
        index = _ShingleIndex(shard, _TokenStream(pages), rule)
        if _is_split_host(shard):
            index.put_first(pc.list_flatten(host_stats["doubtful"]).to_numpy())
            votes = index.receive(host_stats, "counts")
        else:
            votes = index.counts(
                index.originals(index.counts(index.keys), index.leaders())
            )
        num_originals = votes[0]
        support = votes[index.numbers]
        min_support = max(rule.min_pages, rule.min_share * num_originals)
        min_article_support = max(
            rule.min_pages_in_article, rule.min_share_in_article * num_originals
        )

        stream = index.stream
        starts = index.starts
        length = rule.run_tokens
        long_span_starts = _filter_consecutive_starts(
            starts[support >= rule.min_pages], rule.long_tokens - length + 1
        )
        is_covered = np.where(
            stream.marked[stream.is_word],
            stream.covered_words(starts[support >= min_article_support], length),
            stream.covered_words(
                np.union1d(starts[support >= min_support], long_span_starts), length
            ),
        )
        block_texts = stream.block_texts_without(is_covered, length)

    page_texts, block_texts = [], iter(block_texts)
    for page in pages:
        has_article = any(block.marked for block in page)
        lines = [
            text
            for block, text in zip(page, block_texts)
            if text and block.marked == has_article
        ]
        page_texts.append("\n".join(lines))
    return shard.select(["id", "url"]).append_column(
        "text", pa.array(page_texts, shard["host"].type)
    )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort rows so shingle ids match across passes, since shuffle order is nondeterministic."""
    return shard.sort_by("blocks")


def _is_split_host(shard: pa.Table) -> bool:
    return bool(shard["host"][0].as_py()) and shard["shards"][0].as_py() > 1


def _get_shard_key(shard: pa.Table) -> dict[str, object]:
    return {"site": shard["host"][0].as_py(), "part": shard["shard"][0].as_py()}


def _get_local_stats(stats: pa.Table, column: str) -> np.ndarray:
    return _decompress_ints(
        stats[column].filter(pc.less(stats["bucket"], 0))[0].as_py()
    )


def _get_sent_mask(stats: pa.Table) -> np.ndarray:
    return _get_local_stats(stats, "counts") < 0


def _compute_fingerprints(shard: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Reduce shingle hashes to short fingerprints. Each bucket covers one contiguous range."""
    return hashes % (shard["buckets"][0].as_py() * FINGERPRINTS_PER_BUCKET)


def _page_keys(shard: pa.Table, stream: _TokenStream) -> np.ndarray:
    """Return a content-based key for each page that sorts by word count. Empty pages get 0."""
    keys = np.zeros(len(shard), np.int64)
    word_counts = np.bincount(
        stream.pages[stream.is_word], minlength=len(shard)
    ).tolist()
    for i, (word_count, packed) in enumerate(
        zip(word_counts, shard["blocks"].to_pylist())
    ):
        if word_count:
            keys[i] = (
                min(word_count, 2**23 - 1) << 40
                | xxhash.xxh3_64_intdigest(packed) >> 24
            )
    return keys


def _compress_ints(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype(np.int64).tobytes())


def _decompress_ints(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def _compress_sorted_ints(marks: np.ndarray) -> bytes:
    """Delta-encode sorted integers and compress by byte plane, so zero high bytes compress away."""
    planes = np.diff(marks, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def _decompress_sorted_ints(packed: bytes) -> np.ndarray:
    planes = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    deltas = np.frombuffer(planes, np.uint8).reshape(4, -1).T.flatten().view("<u4")
    return np.cumsum(deltas, dtype=np.int64)


def _filter_consecutive_starts(starts: np.ndarray, links: int) -> np.ndarray:
    """Keep the start positions that belong to a run of at least `links` consecutive positions."""
    run_ids = np.cumsum(batches.changes(starts - np.arange(len(starts))))
    return starts[np.bincount(run_ids)[run_ids] >= links]


def _flagged_fraction_by_group(flags: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, flags) / np.maximum(np.bincount(group_ids), 1)


def _parse_and_compress(sources: pa.Array) -> pa.Array:
    """Parse each page into compressed, tab-separated block fields. Fields never contain tabs."""
    compress = zstandard.ZstdCompressor().compress
    packed = []
    for source in sources.to_pylist():
        blocks = parse_page(source.decode(errors="replace")).blocks
        fields = "\t".join(
            f"{markup}\t{text}\t{marked:d}" for markup, text, marked in blocks
        )
        packed.append(compress(fields.encode()))
    return pa.array(packed, pa.binary())


def _unpack(shard: pa.Table) -> list[list[Block]]:
    decompress = zstandard.ZstdDecompressor().decompress
    pages = []
    for packed in shard["blocks"].to_pylist():
        fields = decompress(packed).decode().split("\t")
        article_flags = (flag == "1" for flag in fields[2::3])
        pages.append(list(map(Block, fields[0::3], fields[1::3], article_flags)))
    return pages
