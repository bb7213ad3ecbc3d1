"""Check that queries that do not fit a model handle empty tables."""

import pytest

from tests.compare import collect_sorted_rows
from tonewatch.plans import monitoring, profiling, regression, scoring, text

EMPTY_DRIFT_REPORT = (
    0,
    0,
    None,
    "ok",
    None,
    None,
    0.0,
    "ok",
    0,
    0,
    0.0,
    "ok",
    None,
    None,
    None,
    "ok",
)


@pytest.mark.parametrize(
    ("query", "rows", "ending"),
    [
        (profiling.table_shape, 32, (0,)),
        (profiling.null_profile, 18, (0, 0, 0.0, "ok")),
        (profiling.describe_numeric_columns, 10, (0, *[None] * 8)),
        (profiling.approx_quartiles, 30, (0, None)),
        (regression.fit_tabular_preprocessing, 14, (0, None, None, None, 0, 0)),
        (scoring.evaluate_models, 3, (0, 0, 0, 0, 0, None, 0.0)),
        (monitoring.monitoring_report, 1, EMPTY_DRIFT_REPORT),
        (monitoring.sampled_monitoring_report, 1, EMPTY_DRIFT_REPORT),
        (monitoring.retrain_on_drift, 1, (0.0, "ok", False, *[None] * 6)),
    ],
)
def test_reports_handle_empty_tables(spark, empty_dir, query, rows, ending):
    assert [
        row[-len(ending) :] for row in collect_sorted_rows(query(spark, empty_dir))
    ] == [ending] * rows
