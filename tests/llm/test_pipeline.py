"""Test the corpus pipeline stages and each operator's handling of empty input."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import queries
from starsift.llm.tokenizer_files import BYTE_LEVEL_VOCABULARY, resolve_vocabulary_path
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def lift_batch_limit(spark):
    yield
    spark.conf.unset(ARROW_MAX_BATCH_BYTES_KEY)


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The email address is fake.
    rows = [(n, generate_text(n, 200)) for n in range(10)] + [
        (10, generate_text(10, 50) + " Ask jo@example.org.")
    ]
    rows += [
        (20, rows[0][1].lower()),
        (21, rows[1][1] + " More."),
        (22, "BUY!! NOW!! " * 40),
    ]
    rows += [rows[2], (23, None), (30, rows[3][1])]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_LEVEL_VOCABULARY)))
    actual = [
        (piece.doc_id, tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1]))
        for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ]
    expected = [
        *rows[1:3],
        *rows[4:10],
        (30, rows[3][1]),
        (10, generate_text(10, 50) + " Ask <EMAIL>."),
    ]
    assert [row for row in sorted(actual) if row[0] not in (0, 20)] == sorted(expected)
    assert len(actual) == len(expected) + 1


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, [0, 1, 4, 5]),
        (corpus_pipeline.drop_copies, [1, 3, 5]),
        (corpus_pipeline.drop_near_copies, [3]),
    ],
)
def test_filters_handle_edge_case_rows_and_column_name_collisions(
    spark, stage, dropped
):
    rows = make_edge_case_rows()
    if stage is corpus_pipeline.filter_quality:
        rows = [row for row in rows if row[0] != -6]
    filtered_df = stage(spark, create_documents_df(spark, rows), "unused")
    expected_df = create_documents_df(
        spark, [row for i, row in enumerate(rows) if i not in dropped]
    )
    assert filtered_df.dtypes == expected_df.dtypes
    assert sort_rows(filtered_df.collect()) == sort_rows(expected_df.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_limits_arrow_batch_size_without_truncating_text(spark, stage):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    stage(spark, create_documents_df(spark, [(1, generate_text(1, 50))]), "unused")
    texts_df = spark.range(0, 201, 1, 1).selectExpr(
        "repeat('a', if(id = 0, 9e6, 1e5)) AS text"
    )
    first_size, *other_sizes = (
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    )
    assert (
        first_size == 9_000_000
        and sum(other_sizes) == 20_000_000
        and max(other_sizes) < 4_000_000
    )


@pytest.mark.parametrize("own_limit", [None, "1m"])
def test_run_restores_arrow_batch_limit(spark, empty_data, own_limit):
    if own_limit:
        spark.conf.set(ARROW_MAX_BATCH_BYTES_KEY, own_limit)
    corpus_pipeline.run(spark, empty_data)
    assert spark.conf.get(ARROW_MAX_BATCH_BYTES_KEY, None) == own_limit


@pytest.fixture(scope="module")
def empty_data(spark, small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{small_data}/{name}").limit(0).write.parquet(
            str(data_dir / name)
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.piece_ids,
        queries.personal_data,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.language_scores,
        queries.toxicity_scores,
        queries.exact_duplicates,
        queries.repeated_passages,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_data, query):
    result_df = query(spark, empty_data)
    assert result_df.collect() == [] and result_df.columns[0] == "doc_id"
