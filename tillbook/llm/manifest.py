"""A Merkle tree over all documents, and a proof for each that it belongs to the dataset.

Every language has a tree over its documents, and one more tree joins their
roots. Documents are kept in blocks of neighbours. To prove its documents, a
block works out which nodes it can't derive itself, fetches just these once,
derives the inner nodes that its documents share, and takes every single proof
from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.tables import stored

#: Levels of the tree within a block of neighbouring leaves.
BLOCK_LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_BLOCK = "tree string, block bigint, leaves bigint, items array<string>, hashes array<string>, received array<string>, top string"
_NODE = "tree string, leaves bigint, level int, place bigint, hash string"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over all values: ``-`` for NULL, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _parents(nodes: list[str]) -> list[str]:
    """The next level: a digest for every two neighbours, and for a last node that is left over."""
    return [_digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]


def _height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with place (from 0, in ``order`` within their tree) and leaves (rows of the tree).

    Rows are dealt by ranges of (tree, order), so a large tree spreads over many
    tasks. Each task numbers its own rows; the rows before them follow from one
    count per task and tree.
    """
    ranges = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    dealt = rows.repartitionByRange(*ranges).sortWithinPartitions(*ranges).withColumn("row", F.monotonically_increasing_id())
    placed = stored(dealt.withColumn("task", F.shiftright("row", 33)), "manifest-leaves")
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("leaves")
    )
    return placed.join(runs, ["tree", "task"]).withColumn("place", F.col("row") - F.col("first") + F.col("before"))


def _block(key: tuple, rows: pa.Table) -> pa.Table:
    rows, leaves = rows.sort_by("place"), rows.column("leaves")[0].as_py()
    hashes = top = rows.column("leaf").to_pylist()
    for _ in range(min(BLOCK_LEVELS, _height(leaves))):
        top = _parents(top)
    values = [key[0].as_py(), key[1].as_py(), leaves, rows.column("item").to_pylist(), hashes, rows.column("received").to_pylist(), top[0]]
    names = ["tree", "block", "leaves", "items", "hashes", "received", "top"]
    lists = pa.list_(pa.string())
    types = [pa.string(), pa.int64(), pa.int64(), lists, lists, lists, pa.string()]
    return pa.table([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)


def _raise(key: tuple, rows: pa.Table) -> pa.Table:
    """All nodes above neighbouring ones, up to the next level at which blocks are formed."""
    rows = rows.sort_by("place")
    (leaves, level), place = (rows.column(c)[0].as_py() for c in ("leaves", "level")), rows.column("place")[0].as_py()
    nodes, found = rows.column("hash").to_pylist(), []
    for above in range(level + 1, min(level + BLOCK_LEVELS, _height(leaves)) + 1):
        nodes, place = _parents(nodes), place // 2
        found += [(key[0].as_py(), leaves, above, place + k, h) for k, h in enumerate(nodes)]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], ["tree", "leaves", "level", "place", "hash"])


def _upper_nodes(blocks: DataFrame) -> DataFrame:
    """The nodes from the top of the blocks up to the roots: (tree, leaves, level, place, hash)."""
    height = F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0)
    nodes = blocks.select("tree", "leaves", F.least(height, F.lit(BLOCK_LEVELS)).cast("int").alias("level"), F.col("block").alias("place"), F.col("top").alias("hash"))
    tallest = _height(blocks.agg(F.max("leaves")).first()[0] or 1)
    for level in range(BLOCK_LEVELS, tallest, BLOCK_LEVELS):
        below = nodes.where((F.col("level") == level) & (height > level))
        nodes = stored(nodes.unionByName(below.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block")).applyInArrow(_raise, _NODE)), "manifest-nodes")
    return nodes


def missing_nodes(first: int, last: int, leaves: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes from which, with the leaves ``first`` to ``last``, the root follows."""
    level = 0
    while leaves > 1:
        if first % 2:
            yield level, first - 1
        if last % 2 == 0 and last + 1 < leaves:
            yield level, last + 1
        first, last, leaves, level = first // 2, last // 2, -(-leaves // 2), level + 1


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for tree, block, leaves in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            first = block << BLOCK_LEVELS
            last = min(first + (1 << BLOCK_LEVELS), leaves) - 1
            rows += [(tree, block, level, place) for level, place in missing_nodes(first, last, leaves)]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["tree", "block", "level", "place"])


def _with_missing_nodes(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Blocks with the nodes that they can't derive themselves, fetched in one join."""
    wanted = blocks.select("tree", "block", "leaves").mapInArrow(_wanted, "tree string, block bigint, level int, place bigint")
    fetched = wanted.join(nodes.drop("leaves"), ["tree", "level", "place"]).groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "hash")).alias("fetched"))
    return blocks.drop("top").join(fetched, ["tree", "block"], "left")


def _proofs(block: dict) -> Iterator[tuple[str, str, str, list[tuple[bool, str]]]]:
    """Item, leaf, digest as received and siblings of every leaf in a block.

    Siblings go from the leaf up to the root, each with whether it stands to the
    left. An empty one stands for a node without a sibling.
    """
    fetched = {(n["level"], n["place"]): n["hash"] for n in block["fetched"] or []}
    first, nodes, leaves = block["block"] << BLOCK_LEVELS, block["hashes"], block["leaves"]
    levels, at = [], first
    for level in range(_height(leaves)):
        if at % 2:
            at, nodes = at - 1, [fetched[level, at - 1], *nodes]
        if len(nodes) % 2 and (level, at + len(nodes)) in fetched:
            nodes = [*nodes, fetched[level, at + len(nodes)]]
        levels.append((at, nodes))
        at, nodes = at // 2, _parents(nodes)
    for place, (item, leaf, received) in enumerate(zip(block["items"], block["hashes"], block["received"], strict=True), first):
        siblings = []
        for level, (at, nodes) in enumerate(levels):
            beside = (place >> level ^ 1) - at
            siblings.append((bool(place >> level & 1), nodes[beside] if beside < len(nodes) else ""))
        yield item, leaf, leaf if received is None else received, siblings


def _per_block(expand: Callable[[dict], Iterator[dict]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(expand(batch.slice(at, 1).to_pylist()[0])), schema)

    return run


def _tree_proofs(block: dict) -> Iterator[dict]:
    for item, leaf, _, siblings in _proofs(block):
        yield {"tree": item, "subroot": leaf, "above": [{"left": left, "hash": h} for left, h in siblings]}


def _document_proofs(block: dict) -> Iterator[dict]:
    above = [(n["left"], n["hash"]) for n in block["above"]]
    for item, leaf, received, siblings in _proofs(block):
        folded, siblings = received, siblings + above
        for left, sibling in siblings:
            folded = _digest(sibling + folded if left else folded + sibling)
        yield {
            "doc_id": None if item is None else int(item), "leaf": leaf, "subroot": block["subroot"], "root": block["root"],
            "proof_sha256": _digest("".join(h for _, h in siblings)), "folded_root": folded, "verified": folded == block["root"],
        }


_SIDED = pa.list_(pa.struct([("left", pa.bool_()), ("hash", pa.string())]))
_TREE_PROOF = pa.schema([("tree", pa.string()), ("subroot", pa.string()), ("above", _SIDED)])
_PROOF = pa.schema([("doc_id", pa.int64()), *((c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), ("verified", pa.bool_())])


def _blocks(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves (tree, item, leaf, received) in blocks of neighbours."""
    numbered = _numbered(leaves, order).select("tree", "leaves", "place", "item", "leaf", "received")
    return stored(numbered.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block")).applyInArrow(_block, _BLOCK), "manifest-blocks")


def prove_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Merkle proofs of all documents (doc_id, source, lang, n_chars, text).

    ``received`` is the digest of each document as it arrived somewhere else,
    over the columns of ``docs``; NULL, and the default, mean that it arrived
    as it was. Within a language the documents are ordered by doc_id, NULL
    first, and the languages by name, NULL first. Nodes of a level are joined
    in pairs; one left over goes up by itself.

    Returns doc_id, leaf (the document's digest), subroot (of its language),
    root, proof_sha256 (digest of all siblings on the way up), folded_root (the
    root that follows from what was received and the siblings) and verified
    (whether that is the root). Repeated rows and ids are leaves of their own.
    An empty table gives none. Other columns are ignored.
    """
    # A NULL language differs from every named one and comes first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaf = row_digest([F.col(c) for c in FIELDS])
    received = F.lit(None) if received is None else received
    leaves = stored(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("leaf"), received.cast("string").alias("received")), "manifest-digests")
    blocks = _blocks(leaves.withColumn("item", F.col("doc_id").cast("string")), ["doc_id", "leaf"])
    nodes = _upper_nodes(blocks)
    whole = nodes.where("level = CASE WHEN leaves > 1 THEN length(bin(leaves - 1)) ELSE 0 END")

    # The languages' roots are the leaves of one more tree.
    languages = whole.select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("hash").alias("leaf"), F.lit(None).cast("string").alias("received"))
    language_blocks = _blocks(languages, ["item"])
    language_nodes = _upper_nodes(language_blocks)
    proofs = _with_missing_nodes(language_blocks, language_nodes).mapInArrow(_per_block(_tree_proofs, _TREE_PROOF), "tree string, subroot string, above array<struct<left: boolean, hash: string>>")
    root = language_nodes.orderBy(F.desc("level")).limit(1).select(F.col("hash").alias("root"))
    above = stored(proofs.join(F.broadcast(root)), "manifest-languages")

    schema = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _with_missing_nodes(blocks, nodes).join(above, "tree").mapInArrow(_per_block(_document_proofs, _PROOF), schema)
