"""Predefined queries that apply each corpus operator to its standard table.

Each takes `(spark, data_dir)` and returns a DataFrame. Large outputs are reduced to digests for
comparison across runs or systems; call the operator directly for the ids, spans or tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tonewatch.llm import packing, pii_labelers, quality, simhash, toxicity
from tonewatch.llm.bpe import BytePairEncoding, vocabulary_path
from tonewatch.llm.drawing import ensure_parallelism
from tonewatch.llm.embedding_dedup import find_near_duplicate_vectors
from tonewatch.llm.language import identify_languages
from tonewatch.llm.language_model import LanguageModel
from tonewatch.llm.main_text import extract_main_text
from tonewatch.llm.neighbours import NeighbourIndex
from tonewatch.llm.pii import PiiModel
from tonewatch.sources.tables import Warehouse

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
QUERY_ID_MODULUS = 100
# (number of folds, held-out fold)
TOXICITY_FOLDS = (5, 0)
QUALITY_FOLDS = (4, 2)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity 0.95, its component and its keep flag."""
    return find_near_duplicate_vectors(Warehouse(spark, data_dir).read("embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding.load(spark, vocabulary_path(MULTILINGUAL_RANKS))
    documents = Warehouse(spark, data_dir).read_texts("documents")
    return documents.select(
        "doc_id", encoding.round_trip(col("text")).alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(Warehouse(spark, data_dir).read_texts("pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page, using a text model fitted on the documents table."""
    tables = Warehouse(spark, data_dir)
    model = LanguageModel.fit(tables.read_texts("documents"))
    return identify_languages(tables.read_texts("pages"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    tables = Warehouse(spark, data_dir)
    score = fit_toxicity(tables).score(col("text"))
    return _classify_documents(tables, score, toxicity.THRESHOLD, TOXICITY_FOLDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        Warehouse(spark, data_dir).read_texts("documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each id divisible by 100."""
    embeddings = Warehouse(spark, data_dir).read("embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return NeighbourIndex.build(embeddings).search(queries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the `certain` spans."""
    documents = ensure_parallelism(Warehouse(spark, data_dir).read("documents"))
    pii_spans = PiiModel.fit(documents).spans(col("text"))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(type_name: str) -> Column:
        return size(F.filter("found", lambda span: span["kind"] == type_name)).cast(
            "long"
        )

    return documents.select("doc_id", pii_spans.alias("found")).select(
        "doc_id",
        *(
            count_spans(entity_type.name).alias(f"n_{entity_type.name}")
            for entity_type in pii_labelers.ENTITY_TYPES
            if entity_type.certain
        ),
        sha2(format_spans(F.filter("found", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    tables = Warehouse(spark, data_dir)
    score = fit_quality(tables).score(col("text"))
    return _classify_documents(tables, score, quality.THRESHOLD, QUALITY_FOLDS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2,048-token sequences, with a checksum."""
    chunks = build_training_pieces(Warehouse(spark, data_dir).read_texts("documents"))
    return packing.pack_pieces(chunks.drop("tokens"))


def fit_toxicity(tables: Warehouse) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the standard tables, excluding the held-out labels."""
    labels = tables.read("labels").filter(~held_out(*TOXICITY_FOLDS))
    return toxicity.ToxicityModel.fit(tables.read("documents"), labels)


def fit_quality(tables: Warehouse) -> quality.QualityModel:
    """Fit the quality model on the standard tables, excluding the held-out labels."""
    labels = tables.read("labels").filter(~held_out(*QUALITY_FOLDS))
    return quality.QualityModel.fit(tables.read("documents"), labels)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenise and chunk documents for training, adding the CRC-32 of each chunk's token ids."""
    encoding = BytePairEncoding.load(
        documents.sparkSession, vocabulary_path(TRAINING_TOKENIZER)
    )
    chunks = packing.tokenize_and_chunk(documents, encoding, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("tokens"))


def held_out(num_folds: int, fold: int) -> Column:
    """Flag the documents in `fold`, using a CRC-32 of the id that any system can reproduce."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _classify_documents(
    tables: Warehouse, score: Column, threshold: float, fold_spec: tuple[int, int]
) -> DataFrame:
    return (
        tables.read_texts("documents")
        .select("doc_id", held_out(*fold_spec).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )
