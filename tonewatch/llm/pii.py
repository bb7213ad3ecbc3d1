"""Detect and mask personal data (PII) with weak supervision, using only native Spark functions.

Regex, gazetteer and context labelers vote on candidate spans. One aggregation counts the
combinations of votes and span features in the corpus; there are at most 7,776 at any corpus size.
From these counts, expectation-maximisation estimates how reliable each labeler is (Dawid and
Skene, 1979), and its soft labels train the logistic classifier that selects the spans.

Span detection needs no shuffle and never truncates a text. A null text is treated as empty and
has no spans. Identical texts get identical spans, and spans of different entity types may overlap.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    exp,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tonewatch.functions.columns import named, require_columns
from tonewatch.llm.logistic import fit_logistic, sigmoid
from tonewatch.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    SPAN_FEATURES,
    find_candidate_spans,
    let,
)

EM_ROUNDS = 200
# Priors, weighted as `PRIOR_PSEUDOCOUNT` candidates per entity type: the probability that each
# labeler votes negative, abstains or votes positive, first for non-PII and then for PII.
PRIOR_VOTE_PROBS = (
    ((0.40, 0.01, 0.59), (0.03, 0.01, 0.96)),
    ((0.20, 0.77, 0.03), (0.02, 0.48, 0.50)),
    ((0.15, 0.83, 0.02), (0.01, 0.59, 0.40)),
)
PRIOR_PII_RATE = 0.3
PRIOR_PSEUDOCOUNT = 20
# This fraction of the candidate count is added to the pseudocount, so that the priors prevent
# label switching between the two latent classes at any corpus size.
PRIOR_SHARE = 0.05
CLASSIFIER_REG_PARAM = 0.05


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and span classifier weights fitted on one corpus.

    `reliabilities[kind, labeler, is_pii, vote + 1]` is the probability of a vote. `weights[kind]`
    holds the classifier coefficients: intercept, positive votes, negative votes, span features.
    """

    reliabilities: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str = "text") -> PiiModel:
        """Fit the model on all candidate spans in the documents, without labels.

        Falls back to the priors if the input is empty or has no candidates. Duplicate rows are
        counted each time they occur, and other columns are ignored.
        """
        require_columns(documents, text_column)
        pattern_counts = (
            documents.select(
                inline(find_candidate_spans(_null_to_empty(named(text_column))))
            )
            .groupBy("kind", "votes", "traits")
            .count()
            .collect()
        )
        patterns = sorted(
            [kind, count, *votes, *span_features]
            for kind, votes, span_features, count in pattern_counts
        )
        pattern_matrix = np.array(patterns, np.int64).reshape(
            -1, 2 + len(LABELERS) + len(SPAN_FEATURES)
        )
        fitted_params = [
            _fit_entity_type(pattern_matrix[pattern_matrix[:, 0] == index, 1:])
            for index in range(len(ENTITY_TYPES))
        ]
        return cls(*map(np.array, zip(*fitted_params)))

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """Return an array of (kind, start, end, certain, score), sorted by type index and start.

        Offsets are 0-based code points with exclusive ends. Well-formed emails, IP addresses, card
        numbers and international phone numbers are `certain` and always reported. Other entity
        types need a score of at least `threshold` and a positive gazetteer or context vote.
        """
        type_names = lit([entity_type.name for entity_type in ENTITY_TYPES])
        certain_flags = lit([entity_type.certain for entity_type in ENTITY_TYPES])
        weights = array(*(lit(row) for row in self.weights.tolist()))

        def classify_candidate(candidate: Column) -> Column:
            kind = candidate["kind"]
            votes = candidate["votes"]
            features = concat(
                array(lit(1)),
                transform(votes, lambda vote: (vote > 0).cast("int")),
                transform(votes, lambda vote: (vote < 0).cast("int")),
                candidate["traits"],
            )
            terms = zip_with(
                features, weights[kind], lambda feature, weight: feature * weight
            )
            score = 1 / (
                1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term))
            )
            has_supporting_vote = array_contains(F.slice(votes, 2, len(LABELERS)), 1)
            is_pii = when(certain_flags[kind], votes[0] > 0).otherwise(
                has_supporting_vote & (score >= threshold)
            )
            span = struct(
                type_names[kind].alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                certain_flags[kind].alias("certain"),
                score.alias("score"),
            )
            return when(is_pii, span)

        return array_compact(
            transform(find_candidate_spans(_null_to_empty(text)), classify_candidate)
        )

    def redact(self, text: Column) -> Column:
        """Mask the PII in a text. Nulls and texts without PII are returned unchanged."""
        return let(self.spans(text), lambda spans: mask_spans(text, spans))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged under the first span's type."""
    # UTF-32 is fixed width, so slices can seek to a byte offset instead of scanning from the start.
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def apply_masks(mask_inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = substring(
                mask_inputs["text"], 4 * start + 1, 4 * (end - start)
            )
            return decode(concat(byte_order_mark, encoded_slice), "UTF-32")

        # Starts and ends are sorted separately: a span opens a new mask if all earlier spans ended.
        def render_gap_and_mask(span: Column, index: Column) -> Column:
            prev_end = mask_inputs["ends"][index]
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                prev_end <= span["start"],
                concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(array_max(mask_inputs["ends"]), length(text))
        return concat(
            array_join(transform(mask_inputs["starts"], render_gap_and_mask), ""),
            suffix,
        )

    starts = transform(spans, lambda span: struct(span["start"], span["kind"]))
    mask_inputs = struct(
        encode(make_valid_utf8(text), "UTF-32").alias("text"),
        sort_array(starts).alias("starts"),
        array_prepend(sort_array(spans["end"]), 0).alias("ends"),
    )
    return when(size(spans) > 0, let(mask_inputs, apply_masks)).otherwise(text)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Estimate the vote probabilities per labeler and class, and the PII rate, using EM."""
    one_hot_votes = np.eye(3)[votes + 1]
    pseudocount = PRIOR_PSEUDOCOUNT + PRIOR_SHARE * counts.sum()
    reliabilities = np.array(PRIOR_VOTE_PROBS)
    pii_rate = PRIOR_PII_RATE
    for _ in range(EM_ROUNDS):
        pii_counts = counts * sigmoid(
            _vote_features(votes) @ _vote_weights(reliabilities, pii_rate)
        )
        vote_counts = np.einsum(
            "cp,plv->lcv", np.array([counts - pii_counts, pii_counts]), one_hot_votes
        )
        vote_counts += pseudocount * np.array(PRIOR_VOTE_PROBS)
        reliabilities = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        pii_rate = (pii_counts.sum() + pseudocount * PRIOR_PII_RATE) / (
            counts.sum() + pseudocount
        )
    return reliabilities, pii_rate


def _fit_entity_type(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit one entity type's reliabilities and classifier from (count, votes, features) rows."""
    counts, (votes, span_features) = patterns[:, 0], np.split(
        patterns[:, 1:], [len(LABELERS)], axis=1
    )
    reliabilities, pii_rate = fit_label_model(votes, counts)
    vote_weights = _vote_weights(reliabilities, pii_rate)
    soft_labels = sigmoid(_vote_features(votes) @ vote_weights)
    features = np.hstack([_vote_features(votes), span_features])
    prior = np.append(vote_weights, np.zeros(len(SPAN_FEATURES)))
    return reliabilities, fit_logistic(
        features, soft_labels, counts, prior, CLASSIFIER_REG_PARAM
    )


def _vote_features(votes: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(votes), 1)), votes > 0, votes < 0])


def _vote_weights(reliabilities: np.ndarray, pii_rate: float) -> np.ndarray:
    """Express the label model's log-odds as coefficients of `_vote_features`."""
    negative, abstain, positive = np.log(reliabilities[:, 1] / reliabilities[:, 0]).T
    intercept = np.log(pii_rate / (1 - pii_rate)) + abstain.sum()
    return np.concatenate([[intercept], positive - abstain, negative - abstain])


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
