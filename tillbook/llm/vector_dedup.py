"""Near-duplicate vectors: product quantisation with exact bounds.

Vectors fall into inverted lists by their nearest coarse centroid; what is left
of them is coded per subspace. A query looks into every list that can hold a
vector within reach, estimates distances from a lookup table, and computes the
exact cosine for what the estimate can't rule out. As the coding error of each
vector is stored, and both bounds follow from the triangle inequality, no link
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.sources.tables import stored

#: Subspaces and codewords in each.
SUBSPACES, CODES = 8, 64
#: Vectors of one side that are compared in one task at once.
BLOCK = 1024


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of each point's nearest centre, a block of points at a time."""
    norms = (centres**2).sum(1)
    blocks = [np.argmin(norms - 2 * points[a : a + BLOCK] @ centres.T, axis=1) for a in range(0, len(points), BLOCK)]
    return np.concatenate(blocks)


def k_means(points: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """Centroids of ``points``; starts from the first ``k`` of them."""
    centres = points[: min(k, len(points))].copy()
    for _ in range(turns):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width))
    for k, vector in enumerate(column.to_numpy(zero_copy_only=False)):
        out[k, : len(vector)] = vector
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _encode(lists: np.ndarray, books: np.ndarray, reach: float):
    """A row for every vector in its list, and one for every list that it must search.

    Of two vectors in different lists, the one in the lower list searches the other's.
    """
    norms = (lists**2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("embedding"), lists.shape[1])
            away = np.maximum((vectors**2).sum(1)[:, None] + norms - 2 * vectors @ lists.T, 0)
            own = np.argmin(away, axis=1)
            rest = (vectors - lists[own]).reshape(len(vectors), SUBSPACES, -1)
            codes = np.stack([np.argmin((books[m] ** 2).sum(1) - 2 * rest[:, m] @ books[m].T, axis=1) for m in range(SUBSPACES)], axis=1)
            error = np.linalg.norm(rest - np.stack([books[m][codes[:, m]] for m in range(SUBSPACES)], axis=1), axis=(1, 2))
            # Distance to the plane between two lists: nothing beyond it is nearer than that.
            between = np.sqrt(np.maximum(norms[own][:, None] + norms - 2 * lists[own] @ lists.T, 0))
            beyond = away - away[np.arange(len(own)), own][:, None] > reach * 2 * between + 1e-7
            searched, target = np.nonzero(~beyond & (np.arange(len(lists)) >= own[:, None]))
            index = np.concatenate([np.arange(len(own)), searched])
            member = np.arange(len(index)) < len(own)
            packed = [row.tobytes() for row in codes.astype(np.uint8)]
            yield pa.record_batch(
                [batch.column(c).take(pa.array(index)) for c in ("label", "node", "copies", "embedding")]
                + [pa.array(np.concatenate([own, target]).astype(np.int32)), pa.array(member), pa.array(np.concatenate([own, own[searched]]).astype(np.int32)), pa.array([packed[i] for i in index]), pa.array(error[index])],
                ["label", "node", "copies", "embedding", "list", "member", "home", "codes", "error"],
            )

    return run


def _compare(lists: np.ndarray, books: np.ndarray, least: float, reach: float):
    """Links between one block of queries and one block of a list."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        member = table.column("member").to_numpy()
        split = lambda name: (table.column(name).to_numpy()[~member], table.column(name).to_numpy()[member])
        nodes, others = split("node")
        vectors = _matrix(table.column("embedding").combine_chunks(), lists.shape[1])
        queries, held = vectors[~member], vectors[member]
        codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(-1, SUBSPACES)[member]
        rest = (queries - lists[table.column("list")[0].as_py()]).reshape(len(queries), SUBSPACES, -1)
        estimate = np.zeros((len(queries), len(held)))
        for m in range(SUBSPACES):
            lookup = (rest[:, m] ** 2).sum(1)[:, None] + (books[m] ** 2).sum(1) - 2 * rest[:, m] @ books[m].T
            estimate += lookup[:, codes[:, m]]
        q, x = np.nonzero(np.sqrt(np.maximum(estimate, 0)) <= reach + split("error")[1])
        cosine = np.zeros(len(q))
        for a in range(0, len(q), 65536):
            cosine[a : a + 65536] = np.einsum("ij,ij->i", queries[q[a : a + 65536]], held[x[a : a + 65536]])
        near = (cosine >= least) & (nodes[q] != others[x])
        q, x = q[near], x[near]
        copies, held_copies = split("copies")
        counts = np.bincount(q, held_copies[x], len(nodes)).astype(np.int64)
        # A vector from another list isn't searched for by this list's own, so it counts for both.
        visits = split("home")[0][q] != table.column("list")[0].as_py()
        others_counts = np.bincount(x[visits], copies[q[visits]], len(others)).astype(np.int64)
        # A forest is enough to say what hangs together in this block: follow the smallest linked node.
        joined: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := joined.get(node, node)) != node:
                joined[node] = node = joined.get(up, up)
            return node

        edges = []
        for a, b in zip(nodes[q].tolist(), others[x].tolist(), strict=True):
            if (ra := root(a)) != (rb := root(b)):
                joined[max(ra, rb)] = min(ra, rb)
                edges.append((a, b))
        linked = np.concatenate([nodes[counts > 0], others[others_counts > 0]]).tolist()
        counted = np.concatenate([counts[counts > 0], others_counts[others_counts > 0]]).tolist()
        a, b = (list(side) for side in zip(*edges, strict=True)) if edges else ([], [])
        return pa.table(
            {
                "a": pa.array(linked + a, pa.int64()),
                "b": pa.array([None] * len(linked) + b, pa.int64()),
                "n": pa.array(counted + [None] * len(a), pa.int64()),
            }
        )

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, sample: int = 16_384) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group them.

    ``vectors`` has vec_id, embedding (array of numbers) and label. Returns one
    row per row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable over links, itself included) and kept (whether
    it is that one).

    A vector that is NULL, empty, zero, or holds a NULL or non-finite number
    links with nothing, and so does one without a label. Vectors of different
    length are compared as if the shorter one ended in zeros. Repeated rows
    are links of each other. An empty table gives an empty one.

    The codebooks are learned from ``sample`` vectors; all vectors are indexed
    and searched. The lists grow in number with the vectors, up to a quarter of
    ``sample``: raise it beyond some hundred million vectors. Lists are cut into blocks, so a group of any size is compared
    in pieces of bounded memory, and only counts and a spanning forest leave
    a piece.
    """
    spark = vectors.sparkSession
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Single precision is kept as it is stored, and computed with in double.
    numbers = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast(numbers).alias("embedding")).withColumn(
        "node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))
    )
    # Equal vectors are one node, however many there are.
    nodes = stored(
        rows.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    width = nodes.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    width = -(-width // SUBSPACES) * SUBSPACES
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(sample).select("embedding").toArrow().column(0).combine_chunks()
    points = _matrix(drawn, width)
    lists = k_means(points, min(sample // 4, round(nodes.count() ** 0.5 / 4) + 1))
    rest = points - lists[_nearest(points, lists)]
    books = np.stack([k_means(part, CODES) for part in np.split(rest, SUBSPACES, axis=1)])

    reach = float(np.sqrt(2 - 2 * least)) + 1e-6
    kind = dict(vectors.dtypes)["label"]
    fields = f"label {kind}, node bigint, copies bigint, embedding {numbers}, list int, member boolean, home int, codes binary, error double"
    coded = stored(nodes.select("label", "node", "copies", "embedding").mapInArrow(_encode(lists, books, reach), fields), "codes")
    sizes = coded.groupBy("label", "list").agg(*[F.ceil(F.count_if(side) / BLOCK).cast("int").alias(name) for side, name in ((F.col("member"), "blocks"), (~F.col("member"), "turns"))])
    share = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    dealt = (
        coded.join(stored(sizes.where("blocks > 0 AND turns > 0"), "list-sizes"), ["label", "list"])
        .withColumn("block", F.explode(F.when(F.col("member"), F.array(share(F.col("blocks")))).otherwise(every(F.col("blocks")))))
        .withColumn("turn", F.explode(F.when(F.col("member"), every(F.col("turns"))).otherwise(F.array(share(F.col("turns"))))))
        .drop("blocks", "turns")
    )
    found = stored(dealt.groupBy("label", "list", "block", "turn").applyInArrow(_compare(lists, books, least, reach), "a bigint, b bigint, n bigint"), "links")
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))

    known = stored(
        nodes.select("node", "copies", "vec_id").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "nodes"
    )
    first = stored(known.groupBy("component").agg(F.min("vec_id").alias("component_id")), "first-ids")
    known = stored(known.join(first, "component").select("node", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "nodes")
    return (
        rows.select("vec_id", "node")
        .join(known, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
