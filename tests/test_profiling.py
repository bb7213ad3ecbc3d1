import math

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.operators import profiling
from tonewatch.operators.frames import build_modelling_frame, prepare_training_rows
from tonewatch.operators.statements import find_anomalies, run_statement
from tonewatch.session import session_settings


def test_missing_value_severity_uses_rounded_percentage(spark):
    expected = {
        400: (20.0, "ok"),
        401: (20.0, "ok"),
        402: (20.1, "warning"),
        403: (20.2, "warning"),
        1201: (60.0, "warning"),
        1202: (60.1, "critical"),
    }
    row_id = col("id")
    df = spark.range(2000).select(
        *(when(row_id >= n, 1).alias(f"gaps.{n}") for n in expected)
    )
    assert_same_rows(
        profiling.profile_missing_values(df),
        [
            (f"gaps.{n}", 2000, n, *pct_and_status)
            for n, pct_and_status in expected.items()
        ],
    )


def test_group_statistics_round_half_away_from_zero(frame):
    rows = [("a", 1.005), ("b", -1.005), ("c", 100.01), ("c", 100.02), ("d", 1e30)]
    rows += [(None, math.nan), (None, None)]
    assert_same_rows(
        profiling.group_statistics(frame(rows, "g string, x double"), "g", "x"),
        [
            ("a", 1, 1.01, 1.01, 1.01),
            ("b", 1, -1.01, -1.01, -1.01),
            ("c", 2, 100.02, 100.01, 100.02),
            ("d", 1, 1e30, 1e30, 1e30),
            (None, 2, None, None, None),
        ],
    )


def test_value_counts_rank_ties_equally_and_exclude_nulls_from_proportions(frame):
    df = frame([(v,) for v in [None] * 3 + [1, 1, 2, 2, 3]], "v int")
    expected = [(None, 3, None, 1), (1, 2, 0.4, 2), (2, 2, 0.4, 2), (3, 1, 0.2, 4)]
    assert_same_rows(profiling.value_counts(df, "v"), expected)
    assert_same_rows(profiling.value_counts(df.filter("v IS NULL"), "v"), expected[:1])


def test_modelling_frame_drops_columns_before_rows(frame):
    df = frame(
        [(1.0, None, ""), (math.nan, 1, "a"), (2.0, 1, None)],
        "y double, z int, s string",
    )
    prepared = build_modelling_frame(df, "y", ["z", "absent"])
    assert prepared.rows.columns == ["s", "target"] and collect_sorted_rows(
        prepared.rows
    ) == [("", 1.0)]
    assert (prepared.features, prepared.rows_kept, prepared.rows_dropped) == (
        ["s"],
        1,
        2,
    )

    unfiltered = build_modelling_frame(df, "absent", drop_incomplete=False)
    assert (
        unfiltered.rows.columns == unfiltered.features == df.columns
        and unfiltered.rows.count() == 3
    )


def test_prepare_training_rows_logs_remaining_row_count(frame, caplog):
    rows = [(1, 1, ""), (2, 3, "a"), (3, 2, None), (4, None, "a")]
    with caplog.at_level("INFO", "tonewatch"):
        train_df = prepare_training_rows(
            frame(rows, "review_id int, sentiment int, review_text string")
        )
    assert (
        collect_sorted_rows(train_df) == [(1, "negative", "")]
        and "1 labelled reviews" in caplog.text
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_run_statement_preserves_session_state(spark, frame, ansi, request):
    spark.range(1).createOrReplaceTempView("t")
    request.addfinalizer(lambda: spark.catalog.dropTempView("t"))
    df = frame([(2,), (1,)], "`Unit Price` int")
    statement = (
        """WITH u AS (FROM t SELECT "Unit Price", '{x}') SELECT * FROM u ORDER BY 1; """
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        settings = spark.conf.getAll
        views = spark.sql("SHOW VIEWS").collect()
        result = run_statement(spark, statement, {"t": df})
        with pytest.raises(ParseException):
            run_statement(spark, "DROP VIEW t", {"t": df})
        assert (spark.conf.getAll, spark.sql("SHOW VIEWS").collect()) == (
            settings,
            views,
        )
        assert result.collect() == [(1, "{x}"), (2, "{x}")]
    assert spark.table("t").columns == ["id"]
    assert run_statement(spark, "SELECT '{}' -- no tables", {}).first()[0] == "{}"


def test_anomalies_appear_once_and_ignore_nan(frame):
    df = frame(
        [(1, 9.0), (2, math.nan), (3, None), (-4, 9.0), (-5, None)], "id int, x double"
    )
    anomalies_df = find_anomalies(df, ['"x" > 5', '"id" < 0'])
    assert_same_rows(anomalies_df, [(1, 9.0), (-4, 9.0), (-5, None)])


def test_find_anomalies_without_rules_returns_first_ten_rows(spark):
    assert_same_rows(
        find_anomalies(spark.range(99), [], "id"), [(n,) for n in range(10)]
    )


def test_run_statement_supports_postgres_style_casts_and_trailing_comments(
    spark, frame
):
    tables = {"t": frame([(1.567,)], "x double")}
    statement = """SELECT ROUND(AVG("x")::numeric, 2)::double, MAX(CAST(x AS DECIMAL))::double,
        MIN(x::numeric(3, 1))::double, '::numeric; --' AS numeric FROM t; -- it's a note
        /* and; another */"""
    assert_same_rows(
        run_statement(spark, statement, tables), [(1.57, 1.567, 1.6, "::numeric; --")]
    )


@pytest.mark.parametrize(
    ("ending", "expected"),
    [
        ('"rows"', [1, 2, None]),
        ("rows DESC LIMIT 2", [None, 2]),
        ("t.rows /* , */ nulls first", [None, 1, 2]),
        ("nullif(1, 2), -rows -- order by )", [2, 1, None]),
        ("place DESC", [None, 2, 1]),
    ],
)
def test_nulls_sort_highest_by_default(spark, frame, ending, expected):
    tables = {"t": frame([(2,), (None,), (1,)], "rows int")}
    rank_expr = "count(*) OVER (ORDER BY rows ROWS UNBOUNDED PRECEDING) AS place"
    result = run_statement(
        spark, f"SELECT rows, {rank_expr} FROM t ORDER BY {ending}", tables
    )
    assert [row[0] for row in result.collect()] == expected
