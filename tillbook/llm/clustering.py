"""Centroid clustering of vectors with the dimensions dealt over tasks.

Vectors are stored as blocks of columns: one matrix holds some dimensions of a
run of vectors. A task adds up squared distances over the dimensions of its
blocks and needs only that slice of the centroids. The partial distances of a
vector are summed over its blocks to choose its centroid, and every slice of the
centroids is then moved by the blocks that hold its dimensions. All arithmetic
is on whole numbers, so the result does not depend on how the work is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import stored

#: Up to this value, components of any usual width keep squared distances within 64 bits.
LARGEST = 2**27
#: Partial distances that one run of vectors may have in memory.
RUN_DISTANCES = 1 << 18


def whole_components(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, x: array<bigint>) of the vectors that can be clustered: x holds floor(scale * component)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == width) & F.forall(
        "scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)
    )
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", scaled.alias("scaled"))
        .where(usable)
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("x"))
    )


def _column_blocks(width: int, block_width: int, run_rows: int):
    """Cut vectors into runs, and every run into matrices of ``block_width`` dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, flat = batch.column(0), batch.column(1).flatten().to_numpy()
            for first in range(0, batch.num_rows, run_rows):
                rows = flat.reshape(-1, width)[first : first + run_rows]
                kept = ids.slice(first, run_rows).to_pylist()
                blocks = [_packed(rows[:, at : at + block_width]) for at in range(0, width, block_width)]
                yield pa.record_batch(
                    [
                        pa.array([number] * len(blocks), pa.int64()),
                        pa.array(range(len(blocks)), pa.int32()),
                        pa.array([kept if b == 0 else None for b in range(len(blocks))], pa.list_(pa.int64())),
                        pa.array([kind for kind, _ in blocks]),
                        pa.array([data for _, data in blocks], pa.binary()),
                    ],
                    ["run", "block", "vec_ids", "kind", "cells"],
                )
                number += 1

    return run


def _packed(cells: np.ndarray) -> tuple[str, bytes]:
    """A matrix in the smallest type that holds its values."""
    kind = np.min_scalar_type(-1 - int(np.abs(cells).max()))
    return kind.str, cells.astype(kind).tobytes()


def _partial_distances(centroids: np.ndarray, block_width: int):
    """Squared distances of every vector to all centroids, over the dimensions of one block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block, kind, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                part = centroids[:, block * block_width : (block + 1) * block_width]
                cells = np.frombuffer(data, kind).reshape(-1, part.shape[1])
                # Doubles are exact, and much faster, while every sum stays below 2**53.
                largest = max(int(np.abs(part).max()), abs(int(cells.min())), abs(int(cells.max())))
                kind = np.float64 if 4 * part.shape[1] * largest**2 < 2**53 else np.int64
                x, c = cells.astype(kind), part.astype(kind)
                squares = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
                yield pa.record_batch(
                    [pa.array([number], pa.int64()), pa.array([_narrow(squares.astype(np.int64))], pa.binary())],
                    ["run", "squares"],
                )

    return run


def _narrow(squares: np.ndarray) -> bytes:
    """Distances with a leading byte for their width: four bytes each where they fit."""
    return b"\x04" + squares.astype(np.uint32).tobytes() if squares.max() < 2**32 else b"\x08" + squares.tobytes()


def _nearest(clusters: int):
    """Add the partial distances of a run of vectors and choose the smallest; ties go to the smaller number."""

    def run(key: tuple, parts: pa.Table) -> pa.Table:
        total = 0
        for part in parts.column("squares").to_pylist():
            kind = np.uint32 if part[0] == 4 else np.int64
            total = total + np.frombuffer(part, kind, offset=1).astype(np.int64).reshape(-1, clusters)
        nearest = total.argmin(1)
        distances = np.take_along_axis(total, nearest[:, None], 1)[:, 0]
        return pa.table({"run": [key[0].as_py()], "nearest": pa.array([nearest.tolist()], pa.list_(pa.int32())), "distances": pa.array([distances.tolist()], pa.list_(pa.int64()))})

    return run


def _slice_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block and cluster, the sum of the vectors that chose it: one row for every dimension."""
    for batch in batches:
        for block, kind, data, nearest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            cells = np.frombuffer(data, kind).reshape(len(nearest), -1).astype(np.int64)
            chosen = np.array(nearest)
            order = np.argsort(chosen, kind="stable")
            found, first, sizes = np.unique(chosen[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(cells[order], first)
            width = cells.shape[1]
            yield pa.record_batch(
                [
                    pa.array(np.full(sums.size, block, np.int32)),
                    pa.array(np.repeat(found, width).astype(np.int32)),
                    pa.array(np.tile(np.arange(width, dtype=np.int32), len(found))),
                    pa.array(np.repeat(sizes, width)),
                    pa.array(sums.ravel()),
                ],
                ["block", "cluster", "dimension", "size", "total"],
            )


def cluster_vectors(
    vectors: DataFrame, width: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1, block_width: int = 32
) -> DataFrame:
    """Cluster ``vectors`` (vec_id: bigint, embedding: array of numbers) around ``clusters`` centroids.

    Every component x counts as the whole number floor(scale * x). The first
    centroids are the vectors whose id, after ``seed`` and a colon, has the
    smallest SHA-256; each round assigns all vectors to their nearest centroid
    and moves the centroids to the means of their vectors, rounded down. A last
    assignment follows.

    Returns vec_id, cluster, distance (squared, in whole components), the sums
    of distance over the cluster and over everything as cluster_inertia and
    inertia, and centroid_sha256, the digest of the centroid's components.

    Left out are vectors that are NULL, of another width, or with a component
    that is NULL, not finite or beyond ``LARGEST`` after scaling. Repeated rows
    and ids are vectors of their own; among equal digests the smaller vector
    comes first. A centroid that no vector chose stays where it was. With fewer
    vectors than ``clusters`` each of them starts a cluster; none give an empty
    table. Sums beyond 64 bits are NULL. Other columns are ignored.

    The centroids pass through the driver: ``clusters * width`` numbers,
    whatever the data.
    """
    spark = vectors.sparkSession
    whole = whole_components(vectors, width, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(draw.asc_nulls_last(), "x").limit(clusters).collect()
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.array([r.x for r in first], np.int64)
    count = len(centroids)
    blocks = stored(
        whole.mapInArrow(
            _column_blocks(width, block_width, max(1, RUN_DISTANCES // count)),
            "run bigint, block int, vec_ids array<bigint>, kind string, cells binary",
        ),
        "vector-blocks",
    )

    def assign(centroids: np.ndarray) -> DataFrame:
        parts = blocks.select("run", "block", "kind", "cells").mapInArrow(_partial_distances(centroids, block_width), "run bigint, squares binary")
        chosen = parts.groupBy("run").applyInArrow(_nearest(count), "run bigint, nearest array<int>, distances array<bigint>")
        return stored(chosen, "vector-clusters")

    for _ in range(rounds):
        chosen = assign(centroids).select("run", "nearest")
        sums = blocks.join(chosen, "run").select("block", "kind", "cells", "nearest").mapInArrow(
            _slice_sums, "block int, cluster int, dimension int, size bigint, total bigint"
        )
        moved = sums.groupBy("block", "cluster", "dimension").agg(F.sum("size").alias("size"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for r in moved.collect():
            centroids[r.cluster, r.block * block_width + r.dimension] = int(r.total) // r.size

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = (
        blocks.where("block = 0").select("run", "vec_ids").join(assign(centroids), "run")
        .select(F.inline(F.arrays_zip("vec_ids", "nearest", "distances")))
        .toDF("vec_id", "cluster", "distance")
    )
    inertia = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    total = sum(r.own for r in inertia)
    described = spark.createDataFrame(
        [(r.cluster, r.own, total, digests[r.cluster]) for r in inertia],
        "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string",
    )
    sums = [F.col(c).try_cast("bigint").alias(c) for c in ("cluster_inertia", "inertia")]
    return rows.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *sums, "centroid_sha256")
