"""DuckDB fragments shared by the SQL definitions of the queries."""

from __future__ import annotations

from tonewatch.sources.csv_files import NULL_MARKERS

LABEL = "CASE sentiment WHEN 1 THEN 'negative' WHEN 2 THEN 'positive' END"
MESSAGES = "(SELECT DISTINCT * FROM new_reviews)"
SERVING_MODEL_TERMS = "(SELECT term FROM model_terms WHERE model_version = 'v2')"
IS_LATEST_MESSAGE = """row_number() OVER (
    PARTITION BY review_id ORDER BY written_at DESC NULLS LAST, message_id DESC) = 1"""

HOUSE_FLOAT_COLUMNS = (
    "lot_area",
    "lot_frontage",
    "basement_area",
    "energy_score",
    "sale_price",
)
HOUSE_NUMERIC_COLUMNS = (
    "overall_qual",
    "year_built",
    "gr_liv_area",
    "lot_area",
    "lot_frontage",
    "basement_area",
    "garage_cars",
    "dwellings",
    "energy_score",
)
HOUSE_CATEGORICAL_COLUMNS = (
    "neighborhood",
    "house_style",
    "garage_type",
    "fireplace_type",
    "pool_type",
)
HOUSES = "(SELECT * REPLACE ({}) FROM houses)".format(
    ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in HOUSE_FLOAT_COLUMNS
    )
)


def clean_text_expr(text: str, tag_char_pattern: str = r"[\p{L}\p{N}_]") -> str:
    """Build SQL that lowercases text and strips URLs, mentions, hashtags and non-letters."""
    sql = f"lower(replace({text}, chr(304), 'i' || chr(775)))"
    for pattern in (
        r"http[^\t-\r\x1c-\x1f\x85\p{Z}]+",
        f"@{tag_char_pattern}+",
        f"#{tag_char_pattern}+",
    ):
        sql = f"regexp_replace({sql}, '{pattern}', '', 'g')"
    return f"trim(regexp_replace({sql}, '[^a-z]+', ' ', 'g'))"


WORDS = f"regexp_extract_all({clean_text_expr('review_text')}, '[a-z]+')"
LABELLED = f"""(
    SELECT *, {LABEL} AS label FROM reviews
    WHERE sentiment IN (1, 2) AND review_text IS NOT NULL)"""


def round_half_even(value: str, decimals: int) -> str:
    """Build SQL that rounds a value to `decimals` places using half-even rounding."""
    return f"round_even(({value}) * 1e{decimals}, 0) / 1e{decimals}"


def percent_expr(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, rounded half-even to one decimal place."""
    return f"round_even(1e3 * ({numerator}) / nullif({denominator}, 0), 0) / 10"


def status_expr(
    alert_condition: str, warning_condition: str = "false", alert_label: str = "alert"
) -> str:
    """Build a CASE expression that maps alert and warning conditions to a status."""
    return f"CASE WHEN {alert_condition} THEN '{alert_label}' WHEN {warning_condition} THEN 'warning' ELSE 'ok' END"


def split(source: str, key: str) -> str:
    """Build a subquery that adds a deterministic train/test `split_name` to each row."""
    return f"""(
        SELECT *, CASE WHEN 5 * (row_number() OVER (ORDER BY md5('42:' || {key}), {key}) - 1)
                            < count(*) OVER () THEN 'test' ELSE 'train' END AS split_name
        FROM {source})"""


def term_counts_query(source: str, key: str, text_column: str = "review_text") -> str:
    """Build a subquery of 1- to 3-grams per key, with length (`term_words`) and count (`uses`)."""
    return f"""(
        SELECT {key}, term, len(string_split(term, ' '))::INT AS term_words, count(*) AS uses
        FROM (SELECT {key}, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS term
              FROM (SELECT {key}, unnest(w) AS w1, unnest(w[2:]) AS w2, unnest(w[3:]) AS w3
                    FROM (SELECT {key}, regexp_extract_all({clean_text_expr(text_column)}, '[a-z][a-z]+') AS w
                          FROM {source})))
        WHERE term IS NOT NULL GROUP BY ALL)"""


def tfidf_ctes(max_terms: int) -> str:
    """Build CTEs for the train/test split (`sides`), the `vocabulary` and the TF-IDF `weights`."""
    return f"""
    sides AS {split(LABELLED, "review_id")},
    uses AS (SELECT * FROM {term_counts_query("sides", "review_id")} JOIN sides USING (review_id)),
    vocabulary AS (
        SELECT term, row_number() OVER (ORDER BY sum(uses) DESC, term)::INT AS term_rank,
               sum(uses)::BIGINT AS occurrences, count(*) AS review_count,
               ln((SELECT 1 + count(*) FROM sides WHERE split_name = 'train') / (1 + count(*))) + 1
                   AS idf
        FROM uses WHERE split_name = 'train' AND term_words <= 2
        GROUP BY term QUALIFY term_rank <= {max_terms}),
    weights AS (
        SELECT review_id, split_name, label, term,
               uses * idf / sqrt(sum((uses * idf) ^ 2) OVER (PARTITION BY review_id)) AS weight
        FROM uses JOIN vocabulary USING (term))"""


def scoring_query(
    source: str,
    text_column: str = "review_text",
    versions: str = "model_version = 'v2'",
) -> str:
    """Build a subquery adding `prediction`, `certainty` and rounded `confidence` per row and model."""
    distinct_texts = f"(SELECT DISTINCT {text_column} AS scored_text FROM {source})"
    return f"""(
        SELECT r.*, v.model_version, v.intercept + coalesce(e.evidence, 0) AS z,
               CASE WHEN z > 0 THEN 'positive' ELSE 'negative' END AS prediction,
               1 / (1 + exp(-abs(z))) AS certainty, {round_half_even("certainty", 4)} AS confidence
        FROM {source} r
        JOIN model_versions v ON {versions}
        LEFT JOIN (
            SELECT scored_text, model_version,
                   sum(uses * idf * weight) / sqrt(sum((uses * idf) ^ 2)) AS evidence
            FROM {term_counts_query(distinct_texts, "scored_text", "scored_text")}
            JOIN model_terms USING (term) JOIN model_versions USING (model_version)
            WHERE term_words <= max_ngram GROUP BY ALL
        ) e ON e.scored_text = r.{text_column} AND e.model_version = v.model_version)"""


def csv_records_query(files_table: str, content_expr: str) -> str:
    """Build a subquery that parses CSV records into file position (`place`) and nullable `fields`."""
    null_literals = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return rf"""(
        SELECT place, list_transform(
            list_transform(
                regexp_extract_all(regexp_replace(record, '\r$', '') || ',',
                                   '((?:"[^"]*"|[^",])*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END),
            lambda f: CASE WHEN f NOT IN ({null_literals}) THEN f END) AS fields
        FROM (SELECT unnest(records) AS record, generate_subscripts(records, 1) AS place
              FROM (SELECT regexp_extract_all({content_expr}, '(?:"[^"]*"|[^"\n])+') AS records
                    FROM {files_table}))
        WHERE record <> chr(13))"""


LATIN_1_CONTENT = """array_to_string(list_transform(
    regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INT)), '')"""
ACCEPTED_RECORDS = f"""(
    SELECT try_cast(fields[1] AS BIGINT) AS sentiment, fields[2] AS title, fields[3] AS review_text
    FROM {csv_records_query("review_files", LATIN_1_CONTENT)}
    WHERE len(fields) <= 3 AND (fields[1] IS NULL
        OR regexp_full_match(fields[1], '[+-]?[0-9]+') AND sentiment IS NOT NULL))"""

# DuckDB accepts trailing commas in JSON, so check for them outside string literals.
VALIDATED_REQUESTS = r"""(
    SELECT request_id, endpoint,
           CASE WHEN endpoint NOT IN ('/predict', '/predict_batch') THEN 'other_endpoint'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document, member) IS NULL THEN 'missing_field'
                WHEN endpoint = '/predict' AND json_type(document, member) = 'VARCHAR' THEN 'ok'
                WHEN endpoint = '/predict_batch' AND json_type(document, member) = 'ARRAY'
                     AND list_has_all(['VARCHAR'], json_type(document, '$.texts[*]')) THEN 'ok'
                ELSE 'wrong_type' END AS verdict,
           CASE WHEN verdict <> 'ok' THEN NULL
                WHEN endpoint = '/predict' THEN [json_extract_string(document, '$.text')]
                ELSE json_extract_string(document, '$.texts[*]') END AS texts
    FROM (SELECT DISTINCT request_id, endpoint,
                 CASE WHEN json_valid(body) AND NOT regexp_matches(
                     regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]')
                 THEN body END AS document,
                 CASE endpoint WHEN '/predict' THEN '$.text' ELSE '$.texts' END AS member
          FROM predict_requests))"""
REQUEST_TEXTS = f"""(
    SELECT request_id, endpoint, unnest(texts) AS text,
           (generate_subscripts(texts, 1) - 1)::INT AS text_index
    FROM {VALIDATED_REQUESTS})"""
RESPONSES = f"""(
    SELECT request_id, text_index, endpoint, prediction, confidence,
           left(text, CASE endpoint WHEN '/predict' THEN 100 ELSE 80 END) AS preview
    FROM {scoring_query(REQUEST_TEXTS, "text")})"""

POSITIVE_COUNT = "count(*) FILTER (prediction = 'positive')"
PREDICTION_STATUS = status_expr(
    "positive_pct > 90 OR positive_pct < 10", "positive_pct > 70"
)
VOCABULARY_STATUS = status_expr("unknown_pct > 50", "unknown_pct > 35")
CONFIDENCE_STATUS = status_expr("mean_confidence < 0.7", "mean_confidence < 0.8")
CONFIDENCE_METRICS = f"""
    {round_half_even("avg(certainty)", 4)} AS mean_confidence, min(confidence) AS min_confidence,
    {percent_expr("count(*) FILTER (certainty < 0.7)", "count(*)")} AS low_confidence_pct"""
LENGTH_CHANGE = """CASE WHEN baseline_length > 0
    THEN round_even(round(1e3 * abs(current_length - baseline_length) / baseline_length, 9), 0) / 10
    ELSE 0 END"""


def drift_report_query(
    current_group: str,
    baseline_group: str = "0",
    join_condition: str = "true",
    feed: str = "new_reviews",
) -> str:
    """Build a subquery of the four drift checks per feed group `g`, against its baseline reviews."""
    return f"""(
        SELECT c.g, coalesce(baseline_rows, 0) AS baseline_rows, current_rows, positive_pct,
               {PREDICTION_STATUS} AS prediction_status, baseline_length, current_length,
               {LENGTH_CHANGE} AS length_change_pct,
               {status_expr("length_change_pct > 20")} AS length_status,
               coalesce(seen, 0) AS words, coalesce(unseen, 0) AS unknown_words,
               coalesce({percent_expr("unseen", "seen")}, 0) AS unknown_pct,
               {VOCABULARY_STATUS} AS vocabulary_status, mean_confidence, min_confidence,
               low_confidence_pct, {CONFIDENCE_STATUS} AS confidence_status
        FROM (SELECT {current_group} AS g, count(*) AS current_rows,
                     1e2 * {POSITIVE_COUNT} / count(*) AS positive_pct,
                     avg(length(review_text)) AS current_length, {CONFIDENCE_METRICS}
              FROM {scoring_query(feed)} GROUP BY g) c
        LEFT JOIN (SELECT {baseline_group} AS g, count(*) AS baseline_rows,
                          avg(length(review_text)) AS baseline_length
                   FROM reviews GROUP BY g) b ON {join_condition}
        LEFT JOIN (SELECT g, count(DISTINCT word) AS seen,
                          count(DISTINCT word) FILTER (word NOT IN {SERVING_MODEL_TERMS}) AS unseen
                   FROM (SELECT {current_group} AS g, unnest({WORDS}) AS word FROM {feed})
                   GROUP BY g) w ON w.g = c.g)"""
