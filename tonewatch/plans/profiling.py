"""Queries that profile, search, sort and sample tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonewatch.functions.columns import NUMERIC, columns_with_role, nan_to_null
from tonewatch.jobs.audit import audit
from tonewatch.operators import outliers, profiling, quantiles
from tonewatch.operators.feed import received_day
from tonewatch.operators.frames import build_modelling_frame
from tonewatch.operators.ranking import sort_order, with_row_number
from tonewatch.operators.sampling import sample_by_key
from tonewatch.operators.statements import find_anomalies, run_statement
from tonewatch.plans import sql_parts as sql
from tonewatch.session import map_concurrently
from tonewatch.sources.tables import Warehouse

PROFILED_TABLES = ("reviews", "new_reviews", "houses")
SAMPLE_SEEDS = (42, 99)
SAMPLE_SIZE = 1000

HOUSE_ANOMALY_RULES = (
    '"sale_price" <= 1',
    '"gr_liv_area" <= 0',
    '"overall_qual" < 1 OR "overall_qual" > 10',
    '"year_built" > year("listed_on")',
)
ROWS_PER_SENTIMENT_STATEMENT = (
    'SELECT "sentiment", count(*) AS "total" FROM reviews GROUP BY "sentiment"'
)

# Pre-aggregate the feed so that reviews with many messages do not skew the join.
EDITS_PER_CHANNEL_STATEMENT = """
    SELECT "channel", "sentiment", sum("messages") AS "total", count(*) AS "edited_reviews"
    FROM (SELECT "review_id", "channel", count(*) AS "messages"
          FROM new_reviews GROUP BY "review_id", "channel") AS edits
    JOIN reviews USING ("review_id")
    GROUP BY "channel", "sentiment"
"""


def _read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("houses")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("reviews")


def _missing_values_sql(source: str, group_expr: str) -> str:
    return f"""(
        SELECT g, column_name, row_count, row_count - filled AS missing,
               coalesce({sql.percent_expr("missing", "row_count")}, 0) AS missing_pct,
               {sql.status_expr("missing_pct > 60", "missing_pct > 20", "critical")} AS status
        FROM (UNPIVOT (SELECT {group_expr} AS g, count(*) AS row_count, count(COLUMNS(*))
                       FROM {source} GROUP BY ALL)
              ON COLUMNS(* EXCLUDE (g, row_count)) INTO NAME column_name VALUE filled))"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, types, feature roles and row counts of the three main tables."""
    source = Warehouse(spark, data_dir)
    shapes = (
        profiling.shape(source.read(name)).select(lit(name).alias("table_name"), "*")
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, shapes)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, cid AS column_index,
               replace(lower(type), 'varchar', 'string') AS data_type,
               CASE WHEN type IN ('BIGINT', 'DOUBLE') THEN 'numeric'
                    WHEN type = 'VARCHAR' THEN 'categorical' ELSE 'other' END AS feature_role,
               (SELECT count(*) FROM {table}) AS row_count
        FROM pragma_table_info('{table}')""" for table in PROFILED_TABLES
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten reviews in load order (by `review_id`)."""
    return profiling.get_first_rows(_read_reviews(spark, data_dir), "review_id")


FIRST_REVIEWS_SQL = (
    "SELECT * FROM reviews QUALIFY rank() OVER (ORDER BY review_id) <= 10"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of `houses` and assign a severity status."""
    return profiling.profile_missing_values(_read_houses(spark, data_dir))


MISSING_VALUES_SQL = f"SELECT * EXCLUDE (g) FROM {_missing_values_sql(sql.HOUSES, '0')}"


def daily_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in the live feed per day to show when a field stopped being populated."""
    feed = Warehouse(spark, data_dir).read("new_reviews")
    return profiling.profile_missing_values(feed, [received_day()])


DAILY_MISSING_VALUES_SQL = f"""
    SELECT g AS received_day, * EXCLUDE (g)
    FROM {_missing_values_sql("new_reviews", "received_at::DATE")}"""


def audit_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored reviews: usable rows, missing values, class statistics and an ad hoc query."""
    source = Warehouse(spark, data_dir)
    return audit(
        source,
        "reviews",
        "sentiment",
        ["title"],
        "sentiment",
        ROWS_PER_SENTIMENT_STATEMENT,
    )


REVIEW_AUDIT_SQL = f"""
    SELECT 'quality' AS section, column_name AS item, unnest(['missing', 'missing_pct']) AS metric,
           unnest([missing, missing_pct]) AS metric_value, status
    FROM {_missing_values_sql("reviews", "0")}
    UNION ALL
    SELECT 'ml_frame', 'all', unnest(['rows_kept', 'rows_dropped']),
           unnest([count(whole), count(*) - count(whole)]), NULL
    FROM (SELECT review_id || product_id || sentiment || review_text AS whole FROM reviews)
    UNION ALL
    SELECT unnest(['sql', 'groups', 'groups', 'groups', 'groups']),
           coalesce(sentiment::VARCHAR, 'null'), unnest(['total', 'total', 'mean', 'min', 'max']),
           unnest([total, total, sentiment, sentiment, sentiment]), NULL
    FROM ({ROWS_PER_SENTIMENT_STATEMENT})"""


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example ad hoc query that counts review edits per channel and stored rating."""
    source = Warehouse(spark, data_dir)
    tables = {name: source.read(name) for name in ("reviews", "new_reviews")}
    return run_statement(spark, EDITS_PER_CHANNEL_STATEMENT, tables)


EDITS_PER_CHANNEL_SQL = """
    SELECT channel, r.sentiment, count(*) AS total, count(DISTINCT review_id) AS edited_reviews
    FROM new_reviews JOIN reviews r USING (review_id) GROUP BY ALL"""


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the house count and the mean, min and max price per neighborhood."""
    statistics = profiling.group_statistics(
        _read_houses(spark, data_dir), "neighborhood", "sale_price"
    )
    prices = statistics.withColumnsRenamed(
        {stat: f"{stat}_price" for stat in ("mean", "min", "max")}
    )
    return prices.orderBy(sort_order("neighborhood"))


PRICES_PER_NEIGHBORHOOD_SQL = f"""
    SELECT neighborhood, count(*) AS total,
           round(avg(sale_price)::DECIMAL(18, 8), 2)::DOUBLE AS mean_price,
           round(min(sale_price)::DECIMAL(18, 8), 2)::DOUBLE AS min_price,
           round(max(sale_price)::DECIMAL(18, 8), 2)::DOUBLE AS max_price
    FROM {sql.HOUSES} GROUP BY neighborhood"""


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per product, with each product's share and rank."""
    return profiling.value_counts(_read_reviews(spark, data_dir), "product_id")


REVIEWS_PER_PRODUCT_SQL = """
    SELECT product_id, count(*) AS total,
           nullif(count(product_id), 0) / sum(count(product_id)) OVER () AS row_share,
           rank() OVER (ORDER BY count(*) DESC) AS count_rank
    FROM reviews GROUP BY product_id"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `sentiment`, `channel` and `title` values in the live feed."""
    feed = Warehouse(spark, data_dir).read("new_reviews")
    return profiling.distinct_values(feed, ["sentiment", "channel", "title"])


DISTINCT_FEED_VALUES_SQL = """
    SELECT DISTINCT unnest(['sentiment', 'channel', 'title']) AS column_name,
           unnest([sentiment::VARCHAR, channel, title]) AS value_text
    FROM new_reviews"""


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the numeric house columns."""
    houses = _read_houses(spark, data_dir)
    return quantiles.describe(houses, columns_with_role(houses, NUMERIC, ["house_id"]))


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
               stddev_samp(x) AS sd_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
               median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
               q3 - q1 AS iqr
        FROM (SELECT {name}::DOUBLE AS x FROM {sql.HOUSES})"""
    for name in (*sql.HOUSE_NUMERIC_COLUMNS, "sale_price")
)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for the numeric house columns in a single scan."""
    houses = _read_houses(spark, data_dir)
    numeric_cols = columns_with_role(houses, NUMERIC, ["house_id"])
    return quantiles.estimate_column_quartiles(houses, numeric_cols)


def rule_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the houses with an invalid price, living area, quality rating or year built."""
    return find_anomalies(
        _read_houses(spark, data_dir), HOUSE_ANOMALY_RULES, "house_id"
    )


HOUSE_ANOMALIES_SQL = (
    f"SELECT * FROM {sql.HOUSES} WHERE {' OR '.join(HOUSE_ANOMALY_RULES)}"
)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the houses whose price is an IQR outlier, ranked by descending price."""
    return outliers.find_outliers(
        _read_houses(spark, data_dir), "sale_price", "house_id"
    )


PRICE_OUTLIERS_SQL = f"""
    SELECT * EXCLUDE (q), row_number() OVER (ORDER BY sale_price DESC, house_id) AS outlier_rank
    FROM (SELECT *, quantile_cont(sale_price, [0.25, 0.75]) OVER () AS q FROM {sql.HOUSES})
    WHERE sale_price NOT BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])"""


def iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the houses whose living area is missing or an extreme IQR outlier."""
    return outliers.trim_extremes(_read_houses(spark, data_dir), "gr_liv_area")


TRIMMED_HOUSES_SQL = f"""
    SELECT * EXCLUDE (q)
    FROM (SELECT *, quantile_cont(gr_liv_area, [0.25, 0.75]) OVER () AS q FROM {sql.HOUSES})
    WHERE gr_liv_area BETWEEN q[1] - 3 * (q[2] - q[1]) AND q[2] + 3 * (q[2] - q[1])"""


def text_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews whose length is an outlier for their product, which can indicate spam."""
    reviews = _read_reviews(spark, data_dir)
    return outliers.find_length_outliers(
        reviews, "review_id", "product_id", "review_text"
    )


TEXT_LENGTH_OUTLIERS_SQL = """
    SELECT *, CASE WHEN text_length < q1 THEN 'short' ELSE 'long' END AS side
    FROM (SELECT review_id, product_id, length(review_text) AS text_length,
                 quantile_cont(length(review_text), 0.25) OVER (PARTITION BY product_id) AS q1,
                 quantile_cont(length(review_text), 0.75) OVER (PARTITION BY product_id) AS q3
          FROM reviews WHERE product_id IS NOT NULL)
    WHERE text_length NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""


def approx_outliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low and high price outliers per neighborhood using approximate quartiles."""
    houses = _read_houses(spark, data_dir)
    counts = outliers.count_outliers_by_group(houses, "neighborhood", "sale_price")
    return counts.withColumnRenamed("value_count", "prices")


def load_complete_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the houses with price as the target, dropping sparse columns and then incomplete rows."""
    excluded_cols = ["fireplace_type", "pool_type", "energy_score", "agent_name"]
    return build_modelling_frame(
        _read_houses(spark, data_dir), "sale_price", excluded_cols
    ).rows


COMPLETE_HOUSES_SQL = f"""
    SELECT *
    FROM (SELECT * EXCLUDE (fireplace_type, pool_type, energy_score, sale_price),
                 sale_price AS target FROM {sql.HOUSES})
    WHERE COLUMNS(*) IS NOT NULL"""


def rank_houses_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the houses by price in both ascending and descending order."""
    prices = nan_to_null(_read_houses(spark, data_dir).select("house_id", "sale_price"))
    for rank_col, descending in (
        ("place_ascending", False),
        ("place_descending", True),
    ):
        prices = with_row_number(
            prices, rank_col, [sort_order("sale_price", descending), "house_id"]
        )
    return prices


PRICE_RANKS_SQL = f"""
    SELECT house_id, sale_price,
           row_number() OVER (ORDER BY sale_price NULLS LAST, house_id) AS place_ascending,
           row_number() OVER (ORDER BY sale_price DESC NULLS FIRST, house_id) AS place_descending
    FROM {sql.HOUSES}"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two seeded samples of exactly 1,000 reviews each."""
    reviews = _read_reviews(spark, data_dir)

    def sample_with_seed(seed: int) -> DataFrame:
        sample = sample_by_key(reviews, ["review_id"], SAMPLE_SIZE, seed)
        return sample.select(lit(seed).alias("seed"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, sample_with_seed, SAMPLE_SEEDS)
    )
