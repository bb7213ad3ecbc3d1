"""Readers for folders of CSV exports: headerless review files and tables with a header."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    left,
    length,
    lit,
    octet_length,
    replace,
    struct,
    to_csv,
    when,
    xxhash64,
)

from tonewatch.functions.columns import (
    NUMERIC,
    columns_with_role,
    named,
    quoted,
    require_columns,
)
from tonewatch.session import create_local_dataframe
from tonewatch.sources.storage import iter_child_names

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The parser fails on records with more fields than this. It preallocates that many for every file,
# and a limit of one million makes a folder of small files ten times slower to read.
MAX_FIELDS = 250_000

# Quotes are escaped by doubling, backslashes are literal and fields may span lines. The line
# separator is fixed to LF, as auto-detection fails when a file's first line break is in a field.
# The parser drops NUL characters unless `charToEscapeQuoteEscaping` is a Unicode noncharacter.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": chr(0xFFFF),
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark fills the corrupt record column `RAW` only when a record does not match the schema. Every
# schema ends in a dummy boolean field to force a mismatch for almost all records, because only
# the raw text distinguishes a quoted CR from the CR of a line ending.
SPARE, RAW = "_spare", "_raw"
SCHEMA_SUFFIX = f"{SPARE} boolean, {RAW} string"
SCAN_OPTIONS = {
    **CSV_DIALECT,
    "columnNameOfCorruptRecord": RAW,
    "columnPruning": "false",
    "maxColumns": MAX_FIELDS,
}

# Read fields as strings so that invalid values are rejected instead of silently becoming null.
REVIEW_FIELDS = ("sentiment", "title", "review_text")
REVIEW_FILE_SCHEMA = (
    f"sentiment string, title string, review_text string, {SCHEMA_SUFFIX}"
)
REVIEW_FILE_OPTIONS = {**SCAN_OPTIONS, "encoding": "ISO-8859-1"}
RECORD_KEY = ["source_file", "place"]

# Inferred types, most specific first, mapped to their regex pattern and Spark type.
INTEGER_PATTERN = r"[+-]?[0-9]+"
VALUE_TYPES = {
    "integer": (INTEGER_PATTERN, "bigint"),
    "number": (r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", "double"),
    "boolean": (r"(?i:true|false)", "boolean"),
}
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
COLUMN_REPORT_SCHEMA = "column_name string, column_index int, inferred_type string, row_count bigint, missing bigint"


@dataclass(frozen=True)
class ReviewRecords:
    """Parsed review records. A non-null `reason` marks a record as rejected."""

    parsed: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid records, with typed columns."""
        return self.parsed.filter(col("reason").isNull()).select(*REVIEW_FIELDS)

    @property
    def keyed(self) -> DataFrame:
        """The valid records, with a `RECORD_KEY` that is independent of partitioning."""
        accepted_df = self.parsed.filter(col("reason").isNull())
        return accepted_df.select(
            *REVIEW_FIELDS, "source_file", _row_position_in_file().alias("place")
        )

    @property
    def rejected(self) -> DataFrame:
        """The invalid records, with their source file and rejection reason."""
        rejected_df = self.parsed.filter(col("reason").isNotNull())
        return rejected_df.select("source_file", "reason", "record")


def read_review_folder(
    spark: SparkSession, folder: str, max_fields: int = MAX_FIELDS
) -> ReviewRecords:
    """Read headerless Latin-1 files of sentiment, title and text."""
    reader = spark.read.options(**REVIEW_FILE_OPTIONS).option("maxColumns", max_fields)
    return parse_review_records(reader.csv(folder, REVIEW_FILE_SCHEMA))


def parse_review_records(raw_df: DataFrame) -> ReviewRecords:
    """Validate and cast the fields of a batch or streaming scan of review files.

    Absent trailing fields are null. A record is rejected if it has extra fields or a sentiment
    that is neither missing nor a 64-bit integer.
    """
    raw = col(RAW)
    values = [col(name) for name in REVIEW_FIELDS]
    # Commas inside extra fields count as delimiters, but such a record has too many fields anyway.
    field_count = (
        coalesce(
            _count_commas(raw) - _count_commas(concat_ws("", *values)), lit(len(values))
        )
        + 1
    )
    serialized_record = to_csv(struct(*values, SPARE), CSV_DIALECT)
    fields_df = raw_df.filter(~_is_blank_line(values[0])).select(
        *(
            _normalize_field(col(name), ends_record=field_count == position).alias(name)
            for position, name in enumerate(REVIEW_FIELDS, start=1)
        ),
        field_count.alias("width"),
        coalesce(raw, serialized_record).alias("record"),
        col("_metadata.file_name").alias("source_file"),
    )
    raw_sentiment = col("sentiment")
    sentiment = when(
        _matches_pattern(raw_sentiment, INTEGER_PATTERN),
        raw_sentiment.try_cast("bigint"),
    )
    reason = when(col("width") > len(REVIEW_FIELDS), "too_many_fields").when(
        raw_sentiment.isNotNull() & sentiment.isNull(), "bad_sentiment"
    )
    record = when(reason.isNotNull(), col("record"))
    return ReviewRecords(
        fields_df.withColumns(
            {"sentiment": sentiment, "reason": reason, "record": record}
        )
    )


def read_text_fields(
    spark: SparkSession, folder: str, max_fields: int = MAX_FIELDS
) -> DataFrame:
    """Read UTF-8 files that share a header into string columns, with missing values as null."""
    visible_files = (
        name for name in iter_child_names(spark, folder) if name[0] not in "._"
    )
    if (first_file := next(visible_files, None)) is None:
        return spark.range(0).select()
    options = {**SCAN_OPTIONS, "header": "true", "maxColumns": max_fields}
    column_names = spark.read.options(**options).csv(f"{folder}/{first_file}").columns
    schema = (
        "".join(f"{quoted(name)} string, " for name in column_names) + SCHEMA_SUFFIX
    )
    raw_df = spark.read.options(**options).csv(folder, schema)
    return raw_df.filter(~_is_blank_line(named(column_names[0]))).select(
        *(
            _normalize_field(named(name), lit(name == column_names[-1])).alias(
                name.removesuffix("\r")
            )
            for name in column_names
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the most specific type of each string column and count its missing values.

    The types are 'empty', 'integer', 'number', 'boolean' and 'text'. Every value is examined.
    """
    if not df.columns:
        return create_local_dataframe(df.sparkSession, [], COLUMN_REPORT_SCHEMA)
    reports = []
    for index, name in enumerate(df.columns):
        column = named(name)
        inferred_type = when(count(column) == 0, "empty")
        for type_name, (pattern, _) in VALUE_TYPES.items():
            inferred_type = inferred_type.when(
                bool_and(_matches_pattern(column, pattern)), type_name
            )
        reports.append(
            struct(
                lit(name).alias("column_name"),
                lit(index).alias("column_index"),
                inferred_type.otherwise("text").alias("inferred_type"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("missing"),
            )
        )
    return df.agg(array(*reports).alias("reports")).select(inline("reports"))


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read files that share a header, casting each column to its inferred type.

    An integer column remains a string column if any value overflows 64 bits.
    """
    df = read_text_fields(spark, folder)
    casts = {
        row.column_name: named(row.column_name).try_cast(
            VALUE_TYPES[row.inferred_type][1]
        )
        for row in infer_types(df).collect()
        if row.inferred_type in VALUE_TYPES
    }
    if not casts:
        return df
    is_castable = df.agg(
        *((count(casts[n]) == count(named(n))).alias(n) for n in casts)
    ).first()
    return df.withColumns(
        {name: expr for name, expr in casts.items() if is_castable[name]}
    )


def read_as(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to 'double', 'bigint' or 'date'. Invalid values become null."""

    def cast_column(name: str, type_name: str) -> Column:
        text = named(name).cast("string")
        pattern = DATE_PATTERN if type_name == "date" else VALUE_TYPES["number"][0]
        value = named(name) if name in columns_with_role(df, NUMERIC) else text
        valid_value = when(
            _matches_pattern(text, pattern), text if type_name == "date" else value
        )
        return valid_value.try_cast(type_name)

    require_columns(df, *column_types)
    return df.withColumns(
        {name: cast_column(name, type_name) for name, type_name in column_types.items()}
    )


def _normalize_field(field: Column, ends_record: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending and convert null markers to null."""
    without_cr = left(field, length(field) - 1)
    is_quoted = col(RAW).endswith('\r"').eqNullSafe(True)
    value = when(field.endswith("\r") & ~is_quoted & ends_record, without_cr).otherwise(
        field
    )
    return when(~value.isin(*NULL_MARKERS), value)


def _is_blank_line(first_field: Column) -> Column:
    """Detect blank CRLF lines, which Spark reads as a lone CR. It already skips blank LF lines."""
    return first_field.eqNullSafe("\r") & col(RAW).eqNullSafe("")


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))


def _row_position_in_file() -> Column:
    """Return each row's zero-based position within its source file.

    Relies on a single task reading each file in order. Only the file name hash leaves the JVM.
    """

    def assign_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_file_hash, next_position = 0, 0
        for batch in batches:
            file_hashes = batch.to_numpy()
            indices = np.arange(len(batch))
            is_file_start = file_hashes != np.append(last_file_hash, file_hashes[:-1])
            positions = indices - np.maximum.accumulate(
                np.where(is_file_start, indices, -next_position)
            )
            last_file_hash = file_hashes[-1]
            next_position = positions[-1] + 1
            yield pa.array(positions)

    return arrow_udf(assign_positions, "bigint").asNondeterministic()(
        xxhash64("source_file")
    )


def _matches_pattern(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A{pattern}\z")
