"""Test the five pipeline stages individually on synthetic cases and end to end."""

import pytest
from pyspark.sql.functions import arrays_zip, explode, inline

import corpus_pipeline
from monthwise.llm.tables import materialize
from tests.builders import make_df
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    prose,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def source(spark):
    return {
        "labels": make_df(spark, "doc_id long, quality int, toxic int", []),
        "benchmark": make_df(spark, "item_id long, text string", [(1, prose(500, 30))]),
    }


def stage_outputs(spark, docs, source):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, source))
    return outputs


def ids(df):
    return {row.doc_id for row in df.collect()}


def test_each_stage_removes_only_expected_documents(spark, source):
    clean_texts = {n: prose(n, 100) for n in range(20)} | {20: prose(20, 30_000)}
    clean_texts[21] = f"{prose(21, 50)}{' ' * 2_000_000}{prose(22, 50)}"
    # Synthetic toxic text, exact and near duplicates, and a benchmark leak.
    bad_texts = {
        30: "you stupid idiot",
        31: clean_texts[1],
        32: f"{clean_texts[2]} more",
        33: prose(500, 90),
    }
    texts = clean_texts | bad_texts | {40: None, 41: ""}
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs = with_colliding_columns(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*rows, rows[0], (None, "no id", "en", "a", 5)]
        )
    )
    outputs = stage_outputs(spark, docs, source)

    assert ids(outputs["toxicity"]) == {*texts, None} - {30}
    assert ids(outputs["near_duplicates"]) == {*clean_texts, 33, 40, 41}
    assert ids(outputs["decontamination"]) == {*clean_texts, 40, 41}
    assert ids(outputs["mixing"]) == {*clean_texts}
    assert ids(outputs.pop("packing").select(explode("doc_ids").alias("doc_id"))) == {
        *clean_texts
    }
    for output_df in outputs.values():
        assert output_df.dtypes == docs.dtypes
        assert_colliding_columns_preserved(output_df)


def test_pipeline_handles_empty_table(spark, source):
    assert corpus_pipeline.run(
        spark, source | {"documents": make_df(spark, DOCUMENTS_SCHEMA, [])}
    ).isEmpty()


def test_packing_preserves_file_write_order(spark, source):
    docs = spark.range(0, 40, numPartitions=4).selectExpr(
        "id AS doc_id", "repeat('w ', int(id)) AS text"
    )
    sequences = corpus_pipeline.pack(spark, materialize(docs), source).orderBy(
        "part", "block", "row"
    )
    assert [min(row.doc_ids) for row in sequences.collect()] == [0, 10, 20, 30]


def test_packs_every_document_copy_from_mixing_stage(spark, sample_dir):
    outputs = stage_outputs(
        spark, spark.read.parquet(f"{sample_dir}/documents.parquet"), sample_dir
    )
    counts = [
        outputs[name].count()
        for name in ("toxicity", "near_duplicates", "decontamination")
    ]
    assert counts == sorted(set(counts), reverse=True)
    chunks_df = outputs["packing"].select(inline(arrays_zip("doc_ids", "doc_offsets")))
    packed_ids = sorted(
        row.doc_ids for row in chunks_df.filter("doc_offsets = 0").collect()
    )
    assert packed_ids == sorted(row.doc_id for row in outputs["mixing"].collect())
    assert len(packed_ids) > len(set(packed_ids))
