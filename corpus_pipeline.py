"""Build packed training data from raw documents.

The pipeline drops low-quality and toxic documents, removes near duplicates, masks secrets, then
tokenises and packs the result. Each stage's output is written as Parquet to the shared checkpoint
directory and read by the next stage, so losing an executor never recomputes an earlier stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from airshed.llm import packing, quality, simhash, toxicity
from airshed.llm.queries import read_table, load_training_labels, build_training_pieces
from airshed.llm.secrets import SecretScanner
from airshed.session import build_session
from airshed.sources.scratch import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.train(
        docs, load_training_labels(spark, sf_dir, "quality")
    ).keep_good(docs)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that the toxicity classifier accepts."""
    return toxicity.train(
        docs, load_training_labels(spark, sf_dir, "toxic")
    ).keep_harmless(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return SecretScanner().redact(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a training sequence."""
    return packing.pack_pieces(build_training_pieces(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the padded sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    packing.build_sequences(run(spark, args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
