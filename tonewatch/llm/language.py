"""Language identification for web pages by Bayesian fusion of text, markup, URL and host signals.

    P(language | page) ~ P(text | language) P(declared | language) P(language | host)

The last two factors are estimated from the input pages by aggregating their text posteriors, so a
declaration that is equally common in every language carries no weight. Priors are smoothed
hierarchically: host toward domain, domain toward TLD, and TLD toward the whole crawl. Only a few
numbers per page are ever shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    greatest,
    lit,
    log,
    map_from_arrays,
    regexp_substr,
    transform,
    trim,
    when,
    zip_with,
)

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm import addresses, batches
from tonewatch.llm.html_blocks import parse_page
from tonewatch.llm.language_model import UNDETERMINED, LanguageModel
from tonewatch.operators.lookup import lookup_join
from tonewatch.sources.storage import materialize

# Pseudo-count, in pages, given to the parent level's estimate at every level.
SMOOTHING_PAGES = 5.0
# Priors that a declaration is correct, and that a page uses its country TLD's main language.
DECLARATION_TRUST = 0.8
SUFFIX_TRUST = 0.6

# The main language of selected country-code TLDs.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
HOST_HIERARCHY_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    pages: DataFrame,
    model: LanguageModel,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL, `language`, `confidence` and per-signal predictions for each input row.

    `text_language`, `declared_language` and `host_language` each give the prediction from that
    signal alone; the host prior is leave-one-out. Pages are parsed in full, without truncation.
    A page that is null or has no letters gets a null `text_language` and is classified from the
    other signals. A page without a host uses the crawl-wide prior. Ties are broken alphabetically.
    Duplicate rows are counted and returned separately. Ids are only passed through. Empty input
    returns no rows, and other columns are ignored.
    """
    require_columns(pages, id_column, url_column, html_column)
    signals_df = materialize(
        _extract_language_signals(pages, model, id_column, url_column, html_column)
    )
    languages = lit(list(model.languages))
    num_languages = len(model.languages)

    def sum_votes(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        votes = array(*(F.sum(col("votes")[i]) for i in range(num_languages)))
        return df.groupBy(*keys).agg(
            votes.alias("votes"), F.sum("pages").alias("pages")
        )

    declared_votes = np.zeros((num_languages + 1, num_languages))
    for row in sum_votes(signals_df, ("declaration",)).collect():
        declared_votes[row.declaration] = row.votes
    global_prior = (declared_votes.sum(axis=0) + 1 / num_languages) / (
        declared_votes.sum() + 1
    )

    hosts_df = materialize(
        sum_votes(signals_df.filter(col("host") != ""), HOST_HIERARCHY_LEVELS)
    )
    hierarchy_df = hosts_df.withColumnRenamed("votes", "host_votes")
    for level in HOST_HIERARCHY_LEVELS[:-1]:
        level_df = sum_votes(hosts_df, (level,)).toDF(
            level, f"{level}_votes", f"{level}_pages"
        )
        hierarchy_df = lookup_join(hierarchy_df, level_df, [level], f"{level}_pages")
    enriched_df = lookup_join(
        signals_df,
        hierarchy_df.drop(*HOST_HIERARCHY_LEVELS[:-1]),
        ["host"],
        "pages",
        "left",
    )

    declaration_probs = array(
        *map(lit, _declaration_likelihoods(declared_votes).tolist())
    )
    metadata_scores = zip_with(
        "prior", declaration_probs[col("declaration")], lambda p, d: log(p * d)
    )
    max_score = array_max("fused")
    sum_exp = aggregate(
        "fused", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return (
        enriched_df.withColumn(
            "prior", _host_prior(lit(global_prior.tolist()), languages)
        )
        .withColumn(
            "fused", zip_with(metadata_scores, "likelihoods", lambda a, b: a + b)
        )
        .select(
            col("id").alias(id_column),
            col("url").alias(url_column),
            _best(languages, "fused").alias("language"),
            (1 / sum_exp).alias("confidence"),
            when(array_max("votes") > 0, _best(languages, "votes")).alias(
                "text_language"
            ),
            "declared_language",
            _best(languages, "prior").alias("host_language"),
        )
    )


def _extract_language_signals(
    pages: DataFrame,
    model: LanguageModel,
    id_column: str,
    url_column: str,
    html_column: str,
) -> DataFrame:
    """Reduce each page to a narrow row of language signals.

    `votes` is the text-only posterior, or zeros if the text has no letters. `declaration` is the
    declared language's 1-based index, or 0 if none is declared. Unknown languages map to `und`.
    """

    def score_batch(sources: pa.Array) -> pa.Array:
        parsed = [
            parse_page(source.decode(errors="replace"))
            for source in sources.to_pylist()
        ]
        content = (
            [b for b in page.blocks if b.marked] or page.blocks for page in parsed
        )
        texts = pa.array(
            [" ".join(block.text for block in blocks) for blocks in content]
        )
        log_likelihoods = model.log_likelihoods(texts)
        votes = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        votes *= log_likelihoods.any(axis=1, keepdims=True) / votes.sum(
            axis=1, keepdims=True
        )
        declared = pa.array([page.declared_language for page in parsed], pa.string())
        fields = [
            batches.matrix_to_list_array(log_likelihoods),
            batches.matrix_to_list_array(votes),
            declared,
        ]
        return pa.StructArray.from_arrays(fields, ["likelihoods", "votes", "declared"])

    result_type = (
        "struct<likelihoods: array<double>, votes: array<double>, declared: string>"
    )
    host = col("host")
    declared = regexp_substr(trim("page.declared"), lit("^[a-z]{2,3}(?![a-z])"))
    language_code = when(declared.isin(*model.languages), declared).otherwise(
        UNDETERMINED
    )
    language_index = array_position(lit(list(model.languages)), language_code).cast(
        "int"
    )
    return pages.select(
        named(id_column).alias("id"),
        named(url_column).alias("url"),
        addresses.extract_host(named(url_column)).alias("host"),
        batches.map_texts(named(html_column), lambda: score_batch, result_type).alias(
            "page"
        ),
    ).select(
        "id",
        "url",
        "host",
        addresses.extract_registered_domain(host).alias("domain"),
        addresses.extract_tld(host).alias("suffix"),
        "page.likelihoods",
        "page.votes",
        declared.alias("declared_language"),
        when(declared.isNull(), 0).otherwise(language_index).alias("declaration"),
        lit(1).alias("pages"),
    )


def _declaration_likelihoods(votes: np.ndarray) -> np.ndarray:
    """Estimate P(declaration | language) from the pages that declare a language.

    A missing declaration is uninformative: its likelihood is 1 for every language.
    """
    num_languages = votes.shape[1]
    prior = (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    smoothed_counts = votes[1:] + SMOOTHING_PAGES * prior
    return np.vstack(
        [np.ones(num_languages), smoothed_counts / smoothed_counts.sum(axis=0)]
    )


def _host_prior(global_prior: Column, languages: Column) -> Column:
    """Refine the global prior by TLD, domain and host using hierarchical smoothing.

    The current page is excluded, and every other page counts at one level only.
    """
    tld_languages = map_from_arrays(
        lit([*SUFFIX_LANGUAGES]), lit([*SUFFIX_LANGUAGES.values()])
    )
    tld_language = tld_languages[col("suffix")]
    boost = SUFFIX_TRUST / (1 - SUFFIX_TRUST)
    initial = zip_with(
        global_prior,
        languages,
        lambda p, lang: p + when(lang == tld_language, boost).otherwise(0),
    )
    vote_columns = [*(f"{level}_votes" for level in HOST_HIERARCHY_LEVELS), "votes"]
    sibling_votes = [
        zip_with(parent, child, lambda total, own: greatest(total - own, lit(0.0)))
        for parent, child in zip(vote_columns, vote_columns[1:])
    ]

    def smooth(weights: Column, votes: Column) -> Column:
        return zip_with(
            _normalize_weights(weights),
            votes,
            lambda p, vote: SMOOTHING_PAGES * p + vote,
        )

    smoothed = aggregate(
        array(*sibling_votes), initial.cast("array<double>"), smooth, _normalize_weights
    )
    return when(col("host_votes").isNull(), global_prior).otherwise(smoothed)


def _normalize_weights(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def _best(languages: Column, scores: str) -> Column:
    return element_at(languages, array_position(scores, array_max(scores)).cast("int"))
