"""Centroid clustering against a plain version on small made-up vectors."""

import hashlib
import math
import random

import pytest

from tillbook.llm.clustering import cluster_vectors

VECTORS = "vec_id bigint, label int, embedding array<double>"


def plain_clusters(rows, width, clusters, rounds, scale):
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, _, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((square(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, chosen, strict=True) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    final = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in final)
    inertia = [sum(d for _, d, c in final if c == k) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], total, digests[c]) for i, d, c in final)


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_clusters_match_a_plain_version(spark, size):
    draw = random.Random(4)
    rows = [(k, k % 3, [draw.gauss(k % 5, 1) * size for _ in range(6)]) for k in range(300)]
    # Odd rows: a repeated one, a repeated id, and vectors that can't be clustered.
    rows += [rows[5], (7, 0, [0.0] * 6), (301, 0, None), (302, 0, []), (303, 0, [1.0] * 5), (304, 0, [None] + [1.0] * 5)]
    rows += [(305, None, [math.nan] * 6), (306, None, [math.inf] * 6), (307, None, [-0.001] * 6)]
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), 6, 8, 3, 64, block_width=4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 6, 8, 3, 64)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, 0, [0.5, 0.5]), (2, 0, [0.5, 0.5]), (3, 0, [-9.0, 2.0])]
    frame = spark.createDataFrame(rows, VECTORS)
    assert sorted(map(tuple, cluster_vectors(frame, 2).collect())) == plain_clusters(rows, 2, 16, 3, 64)
    empty = cluster_vectors(frame.limit(0), 2)
    assert empty.count() == 0 and empty.columns == cluster_vectors(frame, 2).columns
