import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import plain
from tonewatch.llm import batches, queries
from tonewatch.session import session_settings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def default_batch_size(spark):
    yield
    spark.conf.unset(batches.BATCH_SETTING)


def test_every_stage_takes_effect(spark, tables, monkeypatch, tmp_path):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    pieces = corpus_pipeline.run(spark, tables.root).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == tables.read("documents").dtypes for df in stage_dfs)
    non_toxic, high_quality, deduplicated, masked = (
        dict(df["doc_id", "text"].collect()) for df in stage_dfs
    )

    toxic_ids, high_quality_ids = (
        {row.doc_id for row in query(spark, tables.root).collect() if row.predicted}
        for query in (queries.toxicity_scores, queries.quality_scores)
    )
    all_ids = {row.doc_id for row in tables.read("documents").collect()}
    assert toxic_ids and non_toxic.keys() == all_ids - toxic_ids
    assert (
        high_quality.keys() == non_toxic.keys() & high_quality_ids != non_toxic.keys()
    )
    clean_ids = {
        row.doc_id for row in tables.read("labels").filter("quality > toxic").collect()
    }
    assert len(clean_ids & high_quality.keys()) >= 0.98 * len(clean_ids)

    assert deduplicated.items() < high_quality.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    assert len(deduplicated) >= 0.99 * len(set(high_quality.values()))
    assert masked.keys() == deduplicated.keys() == {piece.doc_id for piece in pieces}
    assert any(map(plain.certain_spans, deduplicated.values()))
    assert not any(map(plain.certain_spans, masked.values()))
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    encode = plain.library_encoder(queries.TRAINING_TOKENIZER)
    assert sum(piece.length for piece in pieces) == sum(
        len(encode(t)) + 1 for t in masked.values()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(
    spark, small_dir, cluttered, odd_texts, name, stage
):
    documents_df = cluttered(
        [(*row, None, None, None) for row in odd_texts], DOCUMENT_SCHEMA
    )
    result_df = stage(spark, documents_df, small_dir)
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(odd_texts)
    else:
        output_rows = result_df.select("doc_id", "text").collect()
        assert result_df.dtypes == documents_df.dtypes and set(output_rows) <= set(
            odd_texts
        )
        assert name in ("quality", "simhash_dedup") or len(output_rows) == len(
            odd_texts
        )
    assert stage(spark, cluttered([], DOCUMENT_SCHEMA), small_dir).collect() == []


def test_token_ids_reach_python_in_small_batches(spark, small_dir):
    def measure_batch_sizes(record_batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in record_batches)

    documents_df = spark.range(1000).selectExpr(
        "id AS doc_id", "repeat(' a', 2000) AS text"
    )
    packed_df = corpus_pipeline.pack_sequences(spark, documents_df, small_dir)
    sizes = [
        size
        for (size,) in packed_df.mapInArrow(measure_batch_sizes, "bytes long").collect()
    ]
    assert sum(sizes) > 8_000_000 and max(sizes) < 2 * 2**20


def test_run_preserves_session_batch_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.run(spark, small_dir)
    assert spark.conf.get(batches.BATCH_SETTING, None) is None
    with session_settings(spark, {batches.BATCH_SETTING: "8m"}):
        corpus_pipeline.run(spark, small_dir)
        assert (
            spark.conf.get(batches.BATCH_SETTING) == batches.batch_bytes(spark) == "8m"
        )
