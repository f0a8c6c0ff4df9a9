"""End-to-end tests of the five pipeline stages, from synthetic raw documents to token IDs."""

from random import Random

import pytest

import corpus_pipeline
from settlebook.sources.scratch import materialize
from tests.llm.support import library_encoding, random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

RNG = Random(1)
PASSAGE = random_text(RNG, 100)
ITEM = random_text(RNG, 20)
ORIGINAL = random_text(RNG, 5000)
REMAINING_TEXTS = {6: f"{random_text(RNG, 60)}((", 7: f")){random_text(RNG, 60)}"}
CLEAN = {doc_id: random_text(RNG, 60) for doc_id in range(20, 30)} | {
    30: random_text(RNG, 200_000),
    None: "no id",
}
TEXTS = CLEAN | {
    1: None,
    2: "1234 ?!",
    3: ORIGINAL,
    4: ORIGINAL.upper(),
    5: ORIGINAL + " more",
    6: REMAINING_TEXTS[6].replace("((", f"({PASSAGE}("),
    7: REMAINING_TEXTS[7].replace("))", f"){PASSAGE})"),
    8: PASSAGE,
    9: f"{random_text(RNG, 60)} {ITEM}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, doc_id and "en", None, text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:2], DOCUMENTS_SCHEMA)
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_or_updates_only_expected_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, expected = docs_df.dtypes, dict(TEXTS)
    expected_changes = [({1, 2}, {}), ({4, 5}, {}), ({8}, REMAINING_TEXTS), ({9}, {})]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in (expected | updated_texts).items()
            if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == input_dtypes
        rows = docs_df.collect()
        assert {row.doc_id: row.text for row in rows} == expected
        assert all(row.n_chars == len(row.text) for row in rows)

    encoded_rows = corpus_pipeline.encode_tokens(spark, docs_df, data_dir).collect()
    assert len(encoded_rows) == len(expected)
    assert {
        row.doc_id: library_encoding().decode(row.token_ids) for row in encoded_rows
    } == expected


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name, schema in ("documents", DOCUMENTS_SCHEMA), (
        "benchmark",
        "item_id long, text string",
    ):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
