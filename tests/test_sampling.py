import re
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows
from tonewatch.operators import sampling
from tonewatch.plans import profiling
from tonewatch.session import session_settings
from tonewatch.sources.csv_files import RECORD_KEY, read_review_folder
from tonewatch.sources.schemas import REVIEW_RECORD_SCHEMA


@pytest.mark.parametrize("size", [0, 1, 5, 15, 20_001])
def test_split_holds_out_20_percent_rounded_up(spark, size):
    split = sampling.split_rows(spark.range(-3, size - 3), "id")
    expected = brute_force.held_out(range(-3, size - 3))
    assert {row.id for row in split.test.collect()} == expected
    assert (split.train_rows, split.test_rows) == (split.train.count(), len(expected))


def test_split_and_sample_sizes_are_exact_with_position_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "POSITION_BITS", 4)
    df = spark.range(1000)
    test_ids = {row.id for row in sampling.split_rows(df, "id").test.collect()}
    assert test_ids == brute_force.held_out(range(1000))
    assert sampling.sample_by_key(df, ["id"], 137, seed=1).count() == 137


@pytest.mark.parametrize("size", [0, 1, 400, 1000, 1001])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, size):
    df = spark.range(1000)
    sampled_rows = collect_sorted_rows(sampling.sample_by_key(df, ["id"], size, 42))
    shuffled_df = df.orderBy(desc("id")).repartition(3)
    assert len(set(sampled_rows)) == min(size, 1000)
    assert (
        collect_sorted_rows(sampling.sample_by_key(shuffled_df, ["id"], size, 42))
        == sampled_rows
    )


def test_seeds_produce_different_unbiased_samples(spark, medium_dir):
    reviews = set(
        collect_sorted_rows(spark.read.parquet(f"{medium_dir}/reviews.parquet"))
    )
    median_id = sorted(review[0] for review in reviews)[len(reviews) // 2]
    sampled_rows = collect_sorted_rows(profiling.sample_exact(spark, medium_dir))
    samples = [{row[1:] for row in sampled_rows if row[0] == seed} for seed in (42, 99)]
    assert len(sampled_rows) == 2000 and 100 < len(samples[0] & samples[1]) < 300
    for sample in samples:
        assert len(sample) == 1000 and sample <= reviews
        assert 440 < sum(review[0] < median_id for review in sample) < 560


def test_duplicate_records_are_sampled_individually(frame, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 70)
    records = [("same", None)] * 2000 + [(None, "same")] * 1000
    records += [(str(n), "") for n in range(3000)]
    df = frame(records, "a string, b string")
    sampled_rows = collect_sorted_rows(sampling.sample_records(df, 1500, 42))
    counts = Counter(sampled_rows)
    assert len(sampled_rows) == 1500 and counts <= Counter(records)
    assert 440 < counts["same", None] < 560 and 200 < counts[None, "same"] < 300
    assert (
        collect_sorted_rows(sampling.sample_records(df.repartition(5), 1500, 42))
        == sampled_rows
    )
    assert_same_rows(sampling.sample_records(df, 10_000, 42), records)


def test_sample_is_unchanged_above_sort_threshold(spark, monkeypatch):
    expected = collect_sorted_rows(
        sampling.sample_by_key(spark.range(5000), ["id"], 700, 42)
    )
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 10)
    assert (
        collect_sorted_rows(sampling.sample_by_key(spark.range(5000), ["id"], 700, 42))
        == expected
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_records_are_sampled_by_file_position(
    spark, frame, tmp_path, plan_of, file_format
):
    records = [(1, "same", "same")] * 2000 + [(2, "other", str(n)) for n in range(4000)]
    input_dir = str(tmp_path / "files")
    frame(records, REVIEW_RECORD_SCHEMA).write.save(input_dir, file_format)

    def sample_files():
        if file_format == "parquet":
            return sampling.sample_by_file_position(
                spark.read.parquet(input_dir), ["review_text"], 1500, 42
            )
        keyed_df = read_review_folder(spark, input_dir).keyed
        return sampling.sample_by_key(keyed_df, RECORD_KEY, 1500, 42).select(
            "review_text"
        )

    sampled_rows = collect_sorted_rows(sample_files())
    plan_tree = plan_of(sample_files()).partition("\n\n")[0]
    assert len(sampled_rows) == 1500 and 440 < sampled_rows.count(("same",)) < 560
    assert re.search("(?s)TakeOrderedAndProject.*Filter.*Scan", plan_tree)
    assert not re.search("Exchange|Join|InMemory|ExistingRDD", plan_tree)
    single_partition_conf = {"spark.sql.files.maxPartitionNum": "1"}
    with session_settings(
        spark,
        single_partition_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"},
    ):
        assert collect_sorted_rows(sample_files()) == sampled_rows


def test_derived_keys_are_unique_and_deterministic(frame):
    records = [("a", None)] * 3 + [(None, "a"), (None, None), ("", "a")]
    df = frame(records, "a string, b string")
    keyed_df = sampling.with_derived_key(df, "key")
    assert_same_rows(keyed_df.drop("key"), records)
    assert keyed_df.select("key").distinct().count() == len(records)
    assert collect_sorted_rows(
        sampling.with_derived_key(df.repartition(4), "key")
    ) == collect_sorted_rows(keyed_df)
