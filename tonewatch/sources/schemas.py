"""Input schemas as Spark DDL strings."""

REVIEW_RECORD_SCHEMA = "sentiment bigint, title string, review_text string"

FEED_MESSAGE_SCHEMA = (
    "message_id bigint, review_id bigint, product_id bigint, channel string, "
    f"written_at timestamp_ntz, received_at timestamp_ntz, {REVIEW_RECORD_SCHEMA}"
)

REQUEST_SCHEMA = "request_id bigint, caller_id bigint, received_at timestamp_ntz, endpoint string, body string"

MODEL_VERSION_SCHEMA = "model_version string, max_ngram int, intercept double"

MODEL_TERM_SCHEMA = "model_version string, term string, idf double, weight double"
