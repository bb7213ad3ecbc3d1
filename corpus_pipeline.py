"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes all rows of `docs`. The `sf_dir` directory
contains the standard tables used to train the two classifiers. Every stage except the last
preserves its input columns, including extra columns with any name. Texts are never truncated,
null text is treated as empty, and every stage accepts an empty DataFrame.

Stages send documents to Python workers in small Arrow batches. Because results are evaluated
lazily, a stage leaves `spark.sql.execution.arrow.maxBytesPerBatch` set if the session had no
value; `run` restores the original setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tonewatch.llm import batches, packing, quality, queries, simhash, toxicity
from tonewatch.llm.drawing import ensure_parallelism
from tonewatch.llm.pii import PiiModel
from tonewatch.session import session_settings
from tonewatch.sources.storage import scratch_folder, repartition_small_scan
from tonewatch.sources.tables import Warehouse


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set(batches.BATCH_SETTING, batches.batch_bytes(spark))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score < 0.5. Duplicate rows are all kept or all dropped."""
    _use_small_batches(spark)
    model = queries.fit_toxicity(Warehouse(spark, sf_dir))
    return repartition_small_scan(docs).filter(
        model.score(col("text")) < toxicity.THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score >= 0.7. Duplicate rows are all kept or all dropped."""
    _use_small_batches(spark)
    model = queries.fit_quality(Warehouse(spark, sf_dir))
    return repartition_small_scan(docs).filter(
        model.score(col("text")) >= quality.THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster and drop duplicate rows."""
    _use_small_batches(spark)
    return simhash.drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]` and recompute `n_chars` if present.

    No rows are dropped. Null text stays null and has a null length.
    """
    docs = ensure_parallelism(docs)
    masked_df = docs.withColumn("text", PiiModel.fit(docs).redact(col("text")))
    if "n_chars" in docs.columns:
        return masked_df.withColumn("n_chars", length("text").cast("long"))
    return masked_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its `tokens` and position in a 2,048-token sequence.

    Each input row is a separate document. Use `packing.assemble_sequences` to concatenate pieces.
    """
    _use_small_batches(spark)
    return packing.pack_pieces(
        queries.build_training_pieces(repartition_small_scan(docs))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = Warehouse(spark, sf_dir).read("documents")
    with session_settings(spark, {batches.BATCH_SETTING: batches.batch_bytes(spark)}):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
