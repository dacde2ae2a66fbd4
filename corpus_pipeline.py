"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including any extra ones. Nulls, duplicate rows
and empty tables are handled as documented by the operators in ``starsift.llm``.

The stages limit the Arrow batch size used to send text to Python. Because results are evaluated
lazily, calling a stage directly leaves that limit set on the session; ``run`` resets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starsift.llm import exact_dedup, jaccard, packing, pii, quality
from starsift.llm.documents import limit_arrow_batch_size, limited_batches
from starsift.llm.tokenizer_files import BYTE_LEVEL_VOCABULARY, resolve_vocabulary_path
from starsift.plans.workspace import TempTableManager
from starsift.sources.tables import read_named_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop low-quality, null and blank texts."""
    limit_arrow_batch_size(spark)
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    limit_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Texts are clustered at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, including obfuscated forms, with placeholders. No rows are dropped."""
    limit_arrow_batch_size(spark)
    return pii.redact_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, checksum and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    chunks_df = packing.split_documents(
        docs, resolve_vocabulary_path(BYTE_LEVEL_VOCABULARY)
    )
    return packing.pack_pieces(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = read_named_table(spark, sf_dir, "documents")
    with limited_batches(spark), TempTableManager(spark, "corpus") as temp_tables:
        for name, stage in STAGES:
            docs = temp_tables.table(
                stage(spark, docs, sf_dir), name, keep=name == STAGES[-1][0]
            )
    return docs
