"""Report queries that run the corpus operators on a directory of tables and summarize the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from starsift.llm import (
    exact_dedup,
    jaccard,
    language_model,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
    sentence_pieces,
    toxicity,
)
from starsift.llm.documents import in_fold, lowercase_text
from starsift.llm.piece_vocabulary import PieceVocabulary
from starsift.llm.tokenizer_files import (
    BYTE_LEVEL_VOCABULARY,
    PIECE_VOCABULARY,
    resolve_vocabulary_path,
)
from starsift.sources.tables import read_named_table

NEIGHBOURS = 5
QUERY_ID_MODULUS = 50


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and whether the text round-trips."""
    vocabulary = PieceVocabulary.load(resolve_vocabulary_path(PIECE_VOCABULARY))
    encoded = sentence_pieces.encode_documents(
        _read_documents(spark, data_dir), vocabulary
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return pii.find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.find_near_duplicates(_read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_named_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(
        neighbours.build_index(vectors, NEIGHBOURS), queries, NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    vocabulary_path = resolve_vocabulary_path(BYTE_LEVEL_VOCABULARY)
    pieces = packing.split_documents(_read_documents(spark, data_dir), vocabulary_path)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    return language_model.score_language(
        _read_documents(spark, data_dir), held_out=in_fold(5, 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = read_named_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id kept from each document's duplicate group, and its lowercased text's digest."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(lowercase_text(), 256)
    )
    return exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarize the result for each document.

    Reports the number of bytes and spans removed, and a digest of the remaining text.
    """
    return repeats.remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a weakly supervised model."""
    docs = _read_documents(spark, data_dir)
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_table(spark, data_dir, "documents")
