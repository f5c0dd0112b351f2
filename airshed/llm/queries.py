"""Predefined corpus queries, each callable as ``query(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, quality, toxic),
``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id, embedding, label). Each
query applies one operator to a full table and replaces large outputs with digests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from airshed.llm import (
    embedding_duplicates,
    language_model,
    neighbours,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
)
from airshed.llm.byte_bpe import BytePairCodec
from airshed.llm.encoding import resolve_vocabulary_path
from airshed.llm.frames import held_out
from airshed.llm.secrets import ENTROPY_KIND, SECRET_PATTERNS, SecretScanner
from airshed.queries.inputs import AS_OF
from airshed.sources.scratch import create_scratch_dir

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label``, excluding the 20% of documents held out for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_test_document())
    return labels.select("doc_id", col(label_col).alias("label"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents, append an end token and split them to fit a training sequence."""
    path = resolve_vocabulary_path(TRAINING_TOKENIZER_FILE, tokenizer_dir)
    return packing.tokenize_and_split(docs, path, END_OF_DOCUMENT_ID)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    model = language_model.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.from_rank_file(
        resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality.train(docs, load_training_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, classifier.score(), quality.QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read_table(spark, data_dir, "documents")
    classifier = toxicity.train(docs, load_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(docs, classifier.score(), toxicity.TOXICITY_THRESHOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: pattern match counts and digest, plus all spans as text."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != ENTROPY_KIND)
    findings = SecretScanner().scan(read_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in SECRET_PATTERNS],
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read the records back."""
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/pages"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=as_of
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label, with counts, clusters and which to keep."""
    return embedding_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed training sequences and its token id checksum."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


QUERIES = {
    query.__name__: query
    for query in (
        language_model_scores,
        byte_bpe_round_trip,
        quality_scores,
        toxicity_scores,
        simhash_groups,
        secret_findings,
        warc_round_trip,
        embedding_groups,
        nearest_neighbours,
        packed_pieces,
    )
}


def _is_test_document() -> Column:
    return held_out(folds=5, fold=0)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_test_document().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
