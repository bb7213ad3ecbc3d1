r"""Candidate PII spans and the weak labelers that vote on them, as native Spark expressions.

The patterns use possessive quantifiers and match only at the start of a run. They match the same
text as their plain forms, but take linear time and no stack on a long run of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARACTERS = 40
PREFIX_SUM_BLOCK_SIZE = 256

# Gazetteers: common entries, not complete lists.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Barbara Carlos Carmen Charles Claire Daniel David Elena "
    "Elizabeth Emily Emma Fatima Francisco Hans James Jane Jean Jennifer Jessica John José Joseph "
    "Juan Julia Karen Klaus Laura Linda Luis Maria María Marie Mary Michael Mohammed Olivia "
    "Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas Wei William"
)
FAMILY_NAMES = (
    "Bernard Brown Chen Davis Dubois Dupont Fernández Fischer García González Johnson Jones Khan "
    "Kim López Martin Martínez Miller Müller Nguyen Patel Rodríguez Schmidt Schneider Singh Smith "
    "Taylor Wang Weber Williams Wilson"
)
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
NON_PII_WORDS = (
    "a and company copyright corporation das de der die el for foundation in inc institute la le "
    "les license los ltd noreply of on public software the this to university"
)
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"
SECRET_CONTEXT_WORDS = "api_key apikey credential key passwd password pwd secret token"
NEGATIVE_CONTEXT_WORDS = (
    "build checksum commit digest invoice isbn md5 model order release revision section serial "
    "sha sha1 sha256 version"
)


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        _array_sum(transform(split(reverse(_extract_digits(value)), ""), luhn_term))
        % 10
        == 0
    )


def _make_full_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"^(?:{pattern})\z")


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one PII entity type.

    `pattern` finds candidates and runs only on texts that contain one of the `triggers`. The
    labelers check whether a candidate is `well_formed`, matches the `listed` gazetteer pattern
    or is preceded by one of the `cues`. If the type is `certain`, every well-formed candidate
    is reported regardless of the other votes.
    """

    name: str
    triggers: tuple[str, ...]
    pattern: str
    well_formed: Callable[[Column], Column]
    listed: str
    cues: str
    certain: bool = False


DIGITS = tuple("0123456789")
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+(?![\p{L}\p{N}])"

ENTITY_TYPES = (
    EntityType(
        "email",
        ("@",),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)\z",
        "contact e-mail email mail mailto write",
        certain=True,
    ),
    EntityType(
        "ip",
        DIGITS,
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _make_full_matcher(rf"(?>{OCTET}\.){{3}}{OCTET}"),
        r"^(?:10|172|192)\.",
        "address addr client host ip server",
        certain=True,
    ),
    EntityType(
        "card",
        DIGITS,
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        _passes_luhn,
        "^(?:3[47]|4|5[1-5]|6011|65)",
        "amex card carte credit karte mastercard tarjeta visa",
        certain=True,
    ),
    EntityType(
        "phone",
        DIGITS,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)",
        "call fax mobile phone tel telefon teléfono téléphone",
        certain=True,
    ),
    EntityType(
        "local_phone",
        DIGITS,
        r"(?<![\w+(])(?<![0-9)][ .-])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        _make_full_matcher(r"\(?(?:[2-9][0-9]{2}|0[1-9][0-9]{0,2})[) .-].*"),
        r"^\(?(?:020|030|202|212|213|305|312|415|617|718)\D",
        "call cell fax mobile phone tel telefon teléfono téléphone",
    ),
    EntityType(
        "national_id",
        DIGITS,
        r"(?<![\w+-])(?<![0-9] )[0-9]{3}-[0-9]{2}-[0-9]{4}(?![ -]?[0-9])",
        _make_full_matcher("(?!000|666|9)...-(?!00)..-(?!0000)...."),
        "(?!)",
        "insurance security ssn tax taxpayer",
    ),
    EntityType(
        "address",
        DIGITS,
        rf"(?<![\w.,-])[0-9]{{1,5}}+(?: {NAME_WORD}){{1,3}} {_build_alternation(STREET_TYPES)}\b",
        _make_full_matcher("[1-9].*"),
        r" (?:Avenue|Boulevard|Lane|Road|Street)\z",
        "address deliver live lives resides ship",
    ),
    EntityType(
        "secret",
        ("=", ":", "AKIA", *DIGITS),
        r"(?<![\w-])(?:(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9]|AKIA)(?=[0-9_-]*+[A-Za-z])[\w-]++"
        rf"|(?<=[=:\"']|[=:] )(?<=(?i:{_build_alternation(SECRET_CONTEXT_WORDS)}) ?[=:] ?[\"']?)[^\s\"']{{6,}}+)",
        _make_full_matcher(r"(?=.*[0-9]).*|[A-Z]{20}"),
        f"^{_build_alternation(KEY_PREFIXES)}",
        f"bearer {SECRET_CONTEXT_WORDS}",
    ),
    EntityType(
        "name",
        (" ",),
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_build_alternation(TITLES)}\b)"
        rf"(?:{NAME_WORD}(?: {NAME_WORD}){{1,2}}+|(?<=\b{_build_alternation(TITLES)}\.? ){NAME_WORD})",
        _make_full_matcher(r"\p{L}{2,15}(?: \p{L}{3,15}){0,2}"),
        rf"(?:^| ){_build_alternation(f'{GIVEN_NAMES} {FAMILY_NAMES}')}(?: |\z)",
        f"author dear name named regards signed sincerely {TITLES}",
    ),
)

LABELERS = ("regex", "gazetteer", "context")
SPAN_FEATURES = ("opens_sentence", "quoted", "assigned", "glued", "monotonous")


def find_candidate_spans(text: Column) -> Column:
    """Return an array of (kind, start, end, votes, traits), by `ENTITY_TYPES` index and start.

    Offsets are 0-based code points with exclusive ends. `votes` has one entry per labeler in
    `LABELERS`: 1 (positive), -1 (negative) or 0 (abstain). `traits` holds `SPAN_FEATURES` as 0/1.
    """
    trigger_sets = list(
        dict.fromkeys(entity_type.triggers for entity_type in ENTITY_TYPES)
    )

    def match_patterns(trigger_flags: Column) -> Column:
        return array(
            *(
                when(
                    trigger_flags[trigger_sets.index(entity_type.triggers)],
                    _split_matches_and_gaps(text, entity_type.pattern),
                )
                for entity_type in ENTITY_TYPES
            )
        )

    trigger_flags = array(
        *(reduce(or_, map(text.contains, triggers)) for triggers in trigger_sets)
    )
    return flatten(
        array_compact(transform(let(trigger_flags, match_patterns), _annotate_matches))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would recompute it per element in array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def _split_matches_and_gaps(text: Column, pattern: str) -> Column:
    """Return (matches, gaps), or null if nothing matches, so most texts are scanned only once."""

    def with_gaps(matches: Column) -> Column:
        matches_and_gaps = struct(
            matches.alias("matches"), split(text, pattern).alias("gaps")
        )
        return when(size(matches) > 0, matches_and_gaps)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _annotate_matches(found: Column, kind: Column) -> Column:
    """Build one entity type's candidates, with offsets and context from the gaps around matches."""
    matches, gaps = found["matches"], found["gaps"]

    def build_candidates(end_offsets: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            left_context = right(gaps[index], lit(CONTEXT_CHARACTERS))
            return struct(
                kind.alias("kind"),
                (end_offsets[index] - length(value)).alias("start"),
                end_offsets[index].alias("end"),
                _apply_labelers(kind, value, left_context).alias("votes"),
                _extract_span_features(
                    value, left_context, left(gaps[index + 1], lit(1))
                ).alias("traits"),
            )

        return transform(matches, build_candidate)

    segment_lengths = transform(
        matches, lambda value, index: length(gaps[index]) + length(value)
    )
    return when(
        found.isNotNull(), let(let(segment_lengths, _prefix_sums), build_candidates)
    )


def _apply_labelers(kind: Column, value: Column, left_context: Column) -> Column:
    def dispatch_by_type(predicate: Callable[[EntityType], Column]) -> Column:
        return coalesce(
            *(
                when(kind == index, predicate(entity_type))
                for index, entity_type in enumerate(ENTITY_TYPES)
            )
        )

    def has_cue(cues: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}}){_build_alternation(cues)}(?:\W++\w++){{0,2}}\W*\z"
        )

    has_non_pii_word = value.rlike(
        rf"(?iu)(?:^| ){_build_alternation(NON_PII_WORDS)}(?:[ @]|\z)"
    )
    return array(
        when(
            dispatch_by_type(lambda entity_type: entity_type.well_formed(value)), 1
        ).otherwise(-1),
        when(dispatch_by_type(lambda entity_type: value.rlike(entity_type.listed)), 1)
        .when(has_non_pii_word, -1)
        .otherwise(0),
        when(dispatch_by_type(lambda entity_type: has_cue(entity_type.cues)), 1)
        .when(has_cue(NEGATIVE_CONTEXT_WORDS), -1)
        .otherwise(0),
    )


def _extract_span_features(
    value: Column, left_context: Column, next_char: Column
) -> Column:
    features = (
        left_context.rlike(r"(?:^|\n|[.!?] )\z"),
        left_context.rlike(r"[\"']\z"),
        left_context.rlike(r"[=:] ?[\"']?\z"),
        concat(right(left_context, lit(1)), next_char).rlike(r"[\p{L}\p{N}/]"),
        value.rlike(r"(.)\1{5}|123456"),
    )
    return array(*(feature.cast("int") for feature in features))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in blocks, as a quadratic sum is too slow for texts with many matches."""

    def sum_block(block: Column, count: Column | int) -> Column:
        return _array_sum(F.slice(numbers, block * PREFIX_SUM_BLOCK_SIZE + 1, count))

    def accumulate(block_totals: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            block = (index / PREFIX_SUM_BLOCK_SIZE).cast("int")
            preceding_total = _array_sum(F.slice(block_totals, 1, block))
            return preceding_total + sum_block(block, index % PREFIX_SUM_BLOCK_SIZE + 1)

        return transform(numbers, prefix_sum_at)

    blocks = sequence(lit(0), (size(numbers) / PREFIX_SUM_BLOCK_SIZE).cast("int"))
    return let(
        transform(blocks, lambda block: sum_block(block, PREFIX_SUM_BLOCK_SIZE)),
        accumulate,
    )
