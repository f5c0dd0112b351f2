"""Near-duplicate embedding detection using Euclidean p-stable LSH and exact cosine verification.

Unit vectors are projected onto random Gaussian directions, and the quantised projections determine
a bucket in each of several hash tables (Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive
hashing scheme based on p-stable distributions", SoCG 2004).

Identical vectors are first deduplicated into one weighted point. Singleton buckets are dropped, and
oversized buckets are split into tiles. Each candidate pair is verified only in the first table
where it collides, so tiles can return link counts and one edge per point, and the pairs themselves
are never shuffled.

Near-duplicates collide in most tables. Tiles from buckets with the same minimum point id are
therefore batched together, and each vector is shuffled once per batch rather than once per tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, erf, exp, log, log1p, pi, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    signum,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from airshed.llm.arrays import (
    to_list_array,
    iter_matching_key_pairs,
    list_sizes,
    segment_ids,
    splitmix64,
)
from airshed.llm.frames import Batches, hash_bucket, deduplicate_by_key
from airshed.llm.vectors import (
    to_scaled_matrix,
    split_by_dimension,
    cosine_similarities,
    is_valid_embedding,
    l2_normalize,
)
from airshed.operators.components import connected_components, union_find
from airshed.operators.joins import lookup_join
from airshed.sources.scratch import materialize

MIN_COSINE = 0.98
TARGET_MISS_RATE = 1e-7

_POINT_BATCH_SIZE = 512
_FULL_TILES_PER_BATCH = 8
_LINK_SUMMARY_SCHEMA = "point bigint, leader bigint, links bigint"


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each using ``projections`` projections binned by ``width``."""

    projections: int
    tables: int
    width: float = 2.0
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float = TARGET_MISS_RATE
    ) -> Self:
        """Choose enough projections to keep false positives rare and tables to meet ``miss_rate``.

        The miss rate applies to pairs exactly at ``min_cosine`` and is far lower for closer pairs.
        """
        p_unrelated, p_similar = (
            collision_probability(cosine, cls.width) for cosine in (0, min_cosine)
        )
        projections = ceil(log(10 * max(num_vectors, 1)) / -log(p_unrelated))
        return cls(projections, ceil(log(miss_rate) / log1p(-(p_similar**projections))))

    def buckets(self, matrix: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Different ``scopes`` never collide."""
        rng = np.random.RandomState(self.seed)
        num_projections = self.tables * self.projections
        directions = rng.normal(size=(matrix.shape[1], num_projections))
        quantised = np.floor(
            l2_normalize(matrix) @ directions / self.width + rng.random(num_projections)
        )
        terms = quantised.astype(np.int64) * rng.randint(
            2**63, size=num_projections, dtype=np.int64
        )
        hashes = terms.reshape(len(matrix), self.tables, -1).sum(axis=2) + np.arange(
            self.tables
        )
        return splitmix64((hashes + scopes[:, None]).view(np.uint64)).view(np.int64)


def collision_probability(cosine: float, width: float) -> float:
    """Return the probability that two unit vectors collide on one quantised projection."""
    ratio = width / sqrt(max(2 - 2 * cosine, 1e-12))
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    hashing: PStableLSH | None = None,
    tile_points: int = 256,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component)
    and ``kept``. Vectors that have a null label or fail :func:`is_valid_embedding` get no links,
    and vectors of different dimensions are never linked. Rows with a null id are dropped. Duplicate
    ids keep their first row, ordered by label and embedding.
    """
    df = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    df = deduplicate_by_key(df, "vec_id", "label", "embedding")
    is_valid = col("label").isNotNull() & is_valid_embedding()
    df = materialize(df.select("*", is_valid.alias("usable"), _label_vector_hash()))
    hashing = hashing or PStableLSH.sized_for(df.count(), min_cosine)
    points = materialize(_deduplicate_points(df.filter("usable")))
    link_summaries = materialize(
        _find_links_in_buckets(points, hashing, min_cosine, tile_points)
    )

    link_counts = link_summaries.groupBy("point").agg(F.sum("links").alias("links"))
    edges = link_summaries.filter(col("point") != col("leader")).select(
        "point", "leader"
    )
    components = connected_components(edges).toDF("point", "component")
    linked_points = materialize(link_counts.join(components, "point"))
    point_stats = points.select("identity", "point", "copies").join(
        linked_points, "point", "left"
    )
    valid_df = lookup_join(df.filter("usable"), point_stats, "identity").select(
        "vec_id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("component", "point").alias("component_id"),
    )
    invalid_df = df.filter(~col("usable")).select("vec_id", lit(0), "vec_id")
    return valid_df.union(invalid_df).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _label_vector_hash() -> Column:
    """Hash the label and embedding into a 128-bit join key, to avoid joining on the vector."""
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("low", "high")
    )
    return struct(*hashes).alias("identity")


def _deduplicate_points(df: DataFrame) -> DataFrame:
    """Return one ``point`` per distinct label and embedding, with its row count in ``copies``."""
    return (
        df.groupBy("identity", "label", "embedding")
        .agg(F.min("vec_id").alias("point"), count("*").alias("copies"))
        .withColumn("scope", xxhash64("label", size("embedding")))
    )


def _assign_buckets(points: DataFrame, hashing: PStableLSH) -> DataFrame:
    """Return each point's ``bucket`` in each ``table``.

    The bucket ids take more space than the vector, so they are not materialized.
    """

    def hash_points(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _POINT_BATCH_SIZE):
                for chunk in split_by_dimension(batch.slice(start, _POINT_BATCH_SIZE)):
                    matrix = to_scaled_matrix(chunk["embedding"])
                    scopes = chunk["scope"].to_numpy()
                    buckets = hashing.buckets(matrix, scopes)
                    bucket_lists = to_list_array(
                        buckets.ravel(), np.full(len(chunk), hashing.tables)
                    )
                    yield pa.record_batch(
                        {"point": chunk["point"], "buckets": bucket_lists}
                    )

    return (
        points.select("point", "scope", "embedding")
        .mapInArrow(hash_points, "point bigint, buckets array<bigint>")
        .select("point", posexplode("buckets").alias("table", "bucket"))
    )


def _assign_tiles(point_buckets: DataFrame, tile_points: int) -> DataFrame:
    """Split non-singleton buckets into blocks and assign each point to every tile of its block.

    A tile pairs two blocks, distinguished by ``side``, or one block with itself (side 0).
    Tiles in a ``family`` are likely to hold the same points; a family has at most one per table.
    """
    sizes = point_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("point").alias("first")
    )
    num_blocks = F.ceil(col("size") / tile_points)
    block = col("own")
    other_block = col("other")
    block_pair = least(block, other_block), greatest(block, other_block)
    return (
        lookup_join(point_buckets, materialize(sizes.filter(col("size") > 1)), "bucket")
        .withColumn("own", hash_bucket(num_blocks, "point"))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "point",
            "table",
            signum(block - other_block).cast("tinyint").alias("side"),
            xxhash64("first", *block_pair).alias("family"),
        )
    )


def _find_links_in_buckets(
    points: DataFrame, hashing: PStableLSH, min_cosine: float, tile_points: int
) -> DataFrame:
    """Return the link count and local component root of each linked point in each batch."""

    def verify_batch(batch: pa.Table) -> pa.Table:
        chunks = split_by_dimension(batch)
        return pa.concat_tables(
            _find_links_in_tiles(chunk, hashing, min_cosine) for chunk in chunks
        )

    point_tiles = materialize(
        _assign_tiles(_assign_buckets(points, hashing), tile_points)
    )
    # Most tiles hold only two points, so batch them to amortise the Python call overhead.
    batch_id = hash_bucket(
        1 + point_tiles.count() // (_FULL_TILES_PER_BATCH * tile_points), "family"
    )
    assignments = point_tiles.groupBy("point", batch_id.alias("batch")).agg(
        collect_list(struct("family", "table", "side")).alias("seats")
    )
    batched_points = lookup_join(assignments, points.drop("identity", "label"), "point")
    return batched_points.groupBy("batch").applyInArrow(
        verify_batch, _LINK_SUMMARY_SCHEMA
    )


def _find_links_in_tiles(
    batch: pa.Table, hashing: PStableLSH, min_cosine: float
) -> pa.Table:
    point, copies, scope = (
        batch[name].to_numpy() for name in ("point", "copies", "scope")
    )
    family, table, side = (
        field.to_numpy() for field in pc.list_flatten(batch["seats"]).flatten()
    )
    row_idx = segment_ids(list_sizes(batch["seats"]))
    tile_ids = family + table
    matrix = to_scaled_matrix(batch["embedding"])
    slices = (
        slice(n, n + _POINT_BATCH_SIZE)
        for n in range(0, len(matrix), _POINT_BATCH_SIZE)
    )
    buckets = np.vstack(
        [hashing.buckets(matrix[rows], scope[rows]) for rows in slices]
    ).T.copy()

    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for i, j in iter_matching_key_pairs(tile_ids[left], tile_ids[right]):
        is_canonical = (side[left[i]] < 0) | (left[i] < right[j])
        i = left[i[is_canonical]]
        j = right[j[is_canonical]]
        a, b = _filter_first_collisions(row_idx[i], row_idx[j], table[i], buckets)
        is_similar = cosine_similarities(matrix, a, matrix, b) >= min_cosine
        a, b = a[is_similar], b[is_similar]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_find(roots, a, b)
    return pa.table(
        {"point": point, "leader": point[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _filter_first_collisions(
    a: np.ndarray, b: np.ndarray, table: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop candidate pairs that already collided in an earlier hash table."""
    for prev_table in range(table.max(initial=0)):
        keep_mask = (buckets[prev_table][a] != buckets[prev_table][b]) | (
            table <= prev_table
        )
        a = a[keep_mask]
        b = b[keep_mask]
        table = table[keep_mask]
    return a, b
