"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from airshed.llm.frames import deduplicate_by_key, sanitize_text
from airshed.sources.scratch import materialize

MAX_EXAMPLES = 30_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are
    ids that are null, match no document or have conflicting labels. The remaining ids are sampled
    deterministically by smallest hash. Duplicate ids keep their first text in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .filter(col("label").cast("double").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .filter(col("label").isin(0.0, 1.0))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    return materialize(
        deduplicate_by_key(
            texts.join(broadcast(sampled_labels), "doc_id"), "doc_id", "text"
        )
    )
