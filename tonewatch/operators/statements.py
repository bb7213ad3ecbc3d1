"""Execution of user-supplied SQL.

The dialect is Spark SQL with three relational database conventions: double quotes delimit
identifiers, casts to a bare `numeric` or `decimal` use a scale of 15 instead of 0, and nulls sort
as the largest value.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tonewatch.functions.columns import nan_to_null, quoted
from tonewatch.operators.profiling import get_first_rows
from tonewatch.session import session_settings

DOUBLE_QUOTED_IDENTIFIERS_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

DECIMAL_PRECISION_SCALE = "(38, 15)"
COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"[^"]*+"|`[^`]*+`"""
TOKEN_RE = re.compile(
    rf"(?P<comment>{COMMENT_PATTERN})|{QUOTED_PATTERN}|\w+|\S", re.DOTALL
)
# Match quoted text and comments first so that their contents are never rewritten.
DIALECT_REWRITE_RE = re.compile(
    rf"{QUOTED_PATTERN}|{COMMENT_PATTERN}"
    r"|(?P<bare>::\s*+(?:numeric|decimal)\b(?!\s*+\()|\bas\s++(?:numeric|decimal)(?=\s*+\)))"
    rf"|(?P<end>;(?:\s|{COMMENT_PATTERN})*+\Z)",
    re.IGNORECASE | re.DOTALL,
)
# Keywords that end an ORDER BY clause when they follow a complete sort key.
ORDER_BY_TERMINATORS = (
    "cluster",
    "distribute",
    "limit",
    "offset",
    "range",
    "rows",
    "sort",
    "window",
)


def run_statement(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query against the named tables.

    The tables are bound as common table expressions around the query. This leaves the session's
    views and settings unchanged and rejects any statement that is not a query.
    """
    table_args = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = [
        f"{_escape_braces(quoted(name))} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, table_args)
    ]
    with_clause = "WITH " + ", ".join(ctes) if ctes else ""
    query = _add_null_ordering(f"(\n{_adapt_dialect(statement)}\n)")
    if table_args:
        query = _escape_braces(query)
    with session_settings(spark, DOUBLE_QUOTED_IDENTIFIERS_CONF):
        return spark.sql(f"{with_clause} {query}", **table_args)


def find_anomalies(
    df: DataFrame, rules: Sequence[str], key: str | None = None
) -> DataFrame:
    """Return the rows matching any SQL predicate in `rules`, treating NaN as null.

    If there are no rules, return a preview of the table instead.
    """
    return (
        split_by_rules(df, rules)[0] if rules else get_first_rows(nan_to_null(df), key)
    )


def split_by_rules(df: DataFrame, rules: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching any SQL predicate and the rest, treating NaN as null."""
    df = nan_to_null(df)
    with session_settings(df.sparkSession, DOUBLE_QUOTED_IDENTIFIERS_CONF):
        is_flagged = reduce(
            operator.or_, (expr(_adapt_dialect(rule)) for rule in rules), lit(False)
        )
        return df.filter(is_flagged), df.filter(~is_flagged.eqNullSafe(True))


def _adapt_dialect(sql: str) -> str:
    """Add precision and scale to bare numeric casts; strip a final semicolon and comments after it."""

    def rewrite_match(match: re.Match) -> str:
        return (
            ""
            if match["end"]
            else match[0] + (DECIMAL_PRECISION_SCALE if match["bare"] else "")
        )

    return DIALECT_REWRITE_RE.sub(rewrite_match, sql)


def _add_null_ordering(query: str) -> str:
    """Add NULLS FIRST or NULLS LAST to ORDER BY keys that lack it. `query` must be parenthesized."""
    tokens = [token for token in TOKEN_RE.finditer(query) if not token["comment"]]
    order_by_stack, fragments, cursor = [False], [], 0
    for prev_token, token in pairwise(tokens):
        prev_text = prev_token[0].lower()
        text = token[0].lower()
        follows_key = prev_text != "by" and re.fullmatch(
            r"""[\w)\]'"`]""", prev_text[-1]
        )
        if order_by_stack[-1] and (
            text in (",", ")") or text in ORDER_BY_TERMINATORS and follows_key
        ):
            if not re.search(
                r"(?i)\bnulls\s+(first|last)\Z", query[cursor : prev_token.end()]
            ):
                null_order = " NULLS FIRST" if prev_text == "desc" else " NULLS LAST"
                fragments.append(query[cursor : prev_token.end()] + null_order + " ")
                cursor = prev_token.end()
            order_by_stack[-1] = text == ","
        if text in ("(", ")"):
            order_by_stack = (
                [*order_by_stack, False]
                if text == "("
                else order_by_stack[:-1] or [False]
            )
        order_by_stack[-1] |= (prev_text, text) == ("order", "by")
    return "".join(fragments) + query[cursor:]


def _escape_braces(sql: str) -> str:
    return sql.replace("{", "{{").replace("}", "}}")
