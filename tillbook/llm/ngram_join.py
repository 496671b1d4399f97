"""Near-duplicate texts: an exact Jaccard self-join on word n-grams.

The global order of n-grams is cut into fragments (vertical partitioning). Each
fragment sees every text's n-grams that fall into it, counts how many texts
hold each one, and throws away those of a single text, which no pair can share.
What is left of a text decides whether it can have a partner at all, and its
rarest n-grams name the candidates. A candidate pair's overlap is then counted
per fragment and summed.

Exact copies have one fingerprint and travel as one text. Within a group of
near copies only links to a few hubs are counted first; other pairs are looked
at only where they could still join two components. So no group is expanded
into all its pairs, and yet no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.components import connected_components
from tillbook.llm.text_arrays import mix, span_hashes, text_chunks, word_bounds
from tillbook.sources.tables import stored

#: An n-gram is known by its fragment and this many bits of its hash; the bits above 48 choose the fragment.
GRAM_BITS = 40
GRAM_MASK = np.uint64(2**GRAM_BITS - 1)
#: Parts into which a text's shared n-grams are cut for counting overlaps.
PARTS = 4
#: N-grams that one task holds at a time, on average.
FRAGMENT_GRAMS = 4_000_000


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word n-grams of every text: hashes, set sizes and set fingerprints (0: no words)."""
    starts, stops, words = word_bounds(data, offsets)
    hashes = span_hashes(data, starts, stops)
    # A text with fewer than n words has its whole sequence as its only n-gram.
    grams = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    first = np.cumsum(words) - words
    at = _ragged(first, grams)
    width = np.repeat(np.minimum(words, n), grams)
    combined = width.astype(np.uint64)
    for k in range(n):
        inside = k < width
        step = mix(combined * np.uint64(0x2545F4914F6CDD1D) + hashes[np.where(inside, at + k, at)])
        combined = np.where(inside, step, combined)
    out, sizes, prints, begin = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
    for row in np.flatnonzero(grams):
        own = np.unique(combined[begin : begin + grams[row]])
        begin += grams[row]
        out.append(own)
        sizes[row] = len(own)
        prints[row] = (mix(own).sum() ^ np.uint64(len(own))).astype(np.int64) or 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64), sizes, prints


def _first_copies(prints: np.ndarray) -> np.ndarray:
    """Positions of the first text of every fingerprint, empty texts left out."""
    _, first = np.unique(prints, return_index=True)
    return np.sort(first[prints[first] != 0])


def _survey(n: int, frequent: int):
    """Fingerprints of all texts, and the n-grams that repeat within a batch with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_chunks(batch.column(1)):
                grams, sizes, prints = gram_sets(data, offsets, n)
                rows = len(sizes)
                yield pa.record_batch(
                    [ids.slice(first, rows), pa.array(sizes), pa.array(prints, mask=prints == 0), pa.nulls(rows, pa.int64())],
                    ["doc_id", "n_shingles", "print", "gram"],
                )
                own = _first_copies(prints)
                begins = np.cumsum(sizes) - sizes
                values, counts = np.unique(grams[_ragged(begins[own], sizes[own])], return_counts=True)
                top = np.flatnonzero(counts > 1)
                top = top[np.argsort(-counts[top], kind="stable")[:frequent]]
                yield pa.record_batch(
                    [pa.nulls(len(top), pa.int64()), pa.array(counts[top]), pa.nulls(len(top), pa.int64()), pa.array(values[top].view(np.int64))],
                    ["doc_id", "n_shingles", "print", "gram"],
                )

    return run


def _packed(group: int, prints, sizes, counts, grams, fragment=None, seen=None) -> dict:
    """One row that holds the n-grams of many texts as plain arrays.

    Without ``fragment`` all n-grams are of the fragment ``group``.
    """
    return {
        "slot": group,
        "prints": prints.astype(np.int64).tobytes(),
        "sizes": sizes.astype(np.int32).tobytes(),
        "counts": counts.astype(np.int32).tobytes(),
        "low": (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(),
        "high": (grams >> np.uint64(32) & np.uint64(0xFF)).astype(np.uint8).tobytes(),
        "fragment": b"" if fragment is None else fragment.astype(np.int32).tobytes(),
        "seen": b"" if seen is None else np.minimum(seen, 2**31 - 1).astype(np.int32).tobytes(),
    }


PACKED = "slot int, prints binary, sizes binary, counts binary, low binary, high binary, fragment binary, seen binary"
PACKED_ARROW = pa.schema([("slot", pa.int32())] + [(c, pa.binary()) for c in ("prints", "sizes", "counts", "low", "high", "fragment", "seen")])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    read = lambda name, kind: np.frombuffer(b"".join(x.as_buffer() for x in table.column(name)), kind)
    grams = read("low", np.uint32).astype(np.uint64) | (read("high", np.uint8).astype(np.uint64) << np.uint64(32))
    fragment = read("fragment", np.int32)
    grams |= (fragment if len(fragment) else np.full(len(grams), table.column("slot")[0].as_py())).astype(np.uint64) << np.uint64(GRAM_BITS)
    return read("prints", np.int64), read("sizes", np.int32), read("counts", np.int32), grams, read("seen", np.int32)


def _split_by(slots: np.ndarray, prints, sizes, texts, grams, fragments: int, seen=None) -> Iterator[dict]:
    """Pack n-grams (with the position of their text) by slot, in the order of their texts."""
    order = np.lexsort((texts, slots))
    slots, texts, grams = slots[order], texts[order], grams[order]
    seen = None if seen is None else seen[order]
    edges = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own, counts = np.unique(texts[a:b], return_counts=True)
        implied = seen is None and slots[a] < fragments
        of = None if implied else (grams[a:b] >> np.uint64(GRAM_BITS)).astype(np.int64)
        yield _packed(int(slots[a]), prints[own], sizes[own], counts, grams[a:b], of, None if seen is None else seen[a:b])


def _gram_ids(grams: np.ndarray, fragments: int) -> np.ndarray:
    """Fragment and distinguishing bits of every n-gram, as one number."""
    return ((grams >> np.uint64(48)) * np.uint64(fragments) >> np.uint64(16)) << np.uint64(GRAM_BITS) | (grams & GRAM_MASK)


def _to_fragments(n: int, fragments: int, known: np.ndarray):
    """Deal every text's n-grams out to fragments of the global order.

    N-grams in ``known`` (sorted) are so frequent that their counts are known;
    they need not meet and go to a slot chosen by their text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                grams, sizes, prints = gram_sets(data, offsets, n)
                own = _first_copies(prints)
                begins = np.cumsum(sizes) - sizes
                grams = grams[_ragged(begins[own], sizes[own])]
                if not len(grams):
                    continue
                texts = np.repeat(np.arange(len(own)), sizes[own])
                grams = _gram_ids(grams, fragments)
                slots = (grams >> np.uint64(GRAM_BITS)).astype(np.int64)
                if len(known):
                    hot = known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams
                    slots[hot] = fragments + (prints[own] % fragments)[texts[hot]]
                rows = list(_split_by(slots, prints[own], sizes[own], texts, grams, fragments))
                yield pa.RecordBatch.from_pylist(rows, PACKED_ARROW)

    return run


def _shared_in_fragment(fragments: int, known: np.ndarray, known_counts: np.ndarray):
    """Keep a fragment's n-grams that at least two different texts hold, with their number of texts."""
    def run(table: pa.Table) -> pa.Table:
        prints, sizes, counts, grams, _ = _unpacked(table)
        own = _first_copies(prints)
        begins = np.cumsum(counts) - counts
        grams = grams[_ragged(begins[own], counts[own])]
        texts = np.repeat(np.arange(len(own)), counts[own])
        prints, sizes = prints[own], sizes[own]
        if table.column("slot")[0].as_py() >= fragments:
            # Above every count of other n-grams, so that the order is one for all texts.
            seen = known_counts[np.searchsorted(known, grams)] + 2**30
        else:
            _, which, seen = np.unique(grams, return_inverse=True, return_counts=True)
            seen = np.minimum(seen[which], 2**30 - 1)
        keep = seen > 1
        rows = list(_split_by((prints % fragments)[texts[keep]], prints, sizes, texts[keep], grams[keep], fragments, seen[keep]))
        return pa.Table.from_pylist(rows, PACKED_ARROW)

    return run


SHARED = "print bigint, n int, apart double, part int, grams array<bigint>, rarest array<struct<gram:bigint,at:int>>"
SHARED_ARROW = pa.schema(
    [("print", pa.int64()), ("n", pa.int32()), ("apart", pa.float64()), ("part", pa.int32()), ("grams", pa.list_(pa.int64())), ("rarest", pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int32())])))]
)


def _texts_with_partners(percent: int):
    """Put texts together from their fragments and drop those that share too little to have a partner."""

    def run(table: pa.Table) -> pa.Table:
        prints, sizes, counts, grams, seen = _unpacked(table)
        own, first, text = np.unique(prints, return_index=True, return_inverse=True)
        n, texts = sizes[first], np.repeat(text.astype(np.int32), counts)
        shared = np.bincount(texts, minlength=len(own))
        least = -(-n.astype(np.int64) * percent // 100)
        having = shared >= least
        held = having[texts]
        texts, grams, seen = texts[held], grams[held].astype(np.int64), seen[held]
        order = np.lexsort((grams, seen, texts))
        texts, grams, seen = texts[order], grams[order], seen[order]
        begins = np.cumsum(shared * having) - shared * having
        # The original of many edited copies holds their common n-grams and so is least apart.
        apart = np.zeros(len(own))
        for k in np.flatnonzero(having):
            apart[k] = -np.log(seen[begins[k] : begins[k] + shared[k]] % 2**30).sum() / n[k]
        # Of the n - least + 1 rarest n-grams, the first ones are held by no other text.
        turn = (np.arange(len(texts)) - begins[texts]).astype(np.int32)
        rare, at = turn <= (shared - least)[texts], turn + (n - shared).astype(np.int32)[texts]

        rows = texts.astype(np.int64) * PARTS + grams % PARTS
        order = np.argsort(rows, kind="stable")
        rows, grams, rare, at = rows[order], grams[order], rare[order], at[order]
        edges = np.append(np.flatnonzero(np.diff(rows, prepend=-1)), len(rows))
        k, part = np.divmod(rows[edges[:-1]], PARTS)
        rarest = pa.StructArray.from_arrays([grams[rare], at[rare]], ["gram", "at"])
        rare_edges = np.concatenate([[0], np.cumsum(rare)])[edges]
        lists = [pa.ListArray.from_arrays(pa.array(e, pa.int32()), v) for e, v in ((edges, pa.array(grams)), (rare_edges, rarest))]
        return pa.table([own[k], n[k], apart[k], part.astype(np.int32), *lists], SHARED_ARROW)

    return run


def _links(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough; overlaps are counted by part and summed."""
    side = lambda name: shared.select(F.col("print").alias(name), F.col("n").alias(f"n_{name}"), "part", F.col("grams").alias(f"grams_{name}"))
    return (
        pairs.join(side("b"), "b")
        .join(side("a"), ["a", "part"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).cast("long").alias("both"))
        .groupBy("a", "b")
        .agg(F.sum("both").alias("both"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
        .where((100 + percent) * F.col("both") >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, frequent: int = 65_536) -> DataFrame:
    """Group texts whose word n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id (bigint) and text (string); other columns are ignored.
    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set)
    and component_id (the smallest doc_id reachable over links, itself
    included).

    Words are separated by ASCII white space, and the case of A-Z is ignored.
    A text with fewer than ``n`` words has one n-gram, its whole sequence. A
    text without words, or NULL, has none and stands alone. Repeated rows are
    copies of each other. A NULL doc_id never names a component unless nothing
    else is in it. An empty table gives an empty table.

    ``frequent`` bounds the broadcast list of n-grams found most often; they
    come last in the global order and are never gathered in one place.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = stored(
        docs.mapInArrow(_survey(n, frequent // 4), "doc_id bigint, n_shingles bigint, print bigint, gram bigint"), "texts"
    )
    texts = survey.where("gram IS NULL").drop("gram")
    common = (
        survey.where("gram IS NOT NULL")
        .groupBy("gram")
        .agg(F.sum("n_shingles").alias("seen"))
        .orderBy(F.desc("seen"), "gram")
        .limit(frequent)
        .toPandas()
    )
    # A task loads one fragment at a time, so their number grows with the n-grams.
    grams = survey.where("gram IS NULL").agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), grams // FRAGMENT_GRAMS)
    known, first = np.unique(_gram_ids(common["gram"].to_numpy(np.int64).view(np.uint64), fragments), return_index=True)
    known_counts = common["seen"].to_numpy(np.int64)[first]

    shared = stored(
        docs.select("text")
        .mapInArrow(_to_fragments(n, fragments, known), PACKED)
        .repartition(2 * fragments, "slot")
        .groupBy("slot")
        .applyInArrow(_shared_in_fragment(fragments, known, known_counts), PACKED)
        .repartition(2 * fragments, "slot")
        .groupBy("slot")
        .applyInArrow(_texts_with_partners(percent), SHARED),
        "shared-grams",
    )
    rarest = shared.select(F.inline("rarest"), "print", "n", "apart")
    # Before the first n-gram that a pair shares, each text may hold only so many others.
    in_reach = " AND ".join(f"{100 + percent} * ({n} - {at}) >= {percent} * (n + n_a)" for n, at in (("n", "at"), ("n_a", "at_a")))

    # Each text is first compared with the most typical text that shares one of its rarest n-grams.
    hubs = stored(rarest.groupBy("gram").agg(F.min(F.struct("apart", F.col("print").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"))).alias("hub")).select("gram", "hub", "hub.*"), "hubs")
    best = rarest.drop("apart").join(hubs, "gram").where("print <> a").where(in_reach).groupBy(F.col("print").alias("b")).agg(F.min("hub")["a"].alias("a"))
    links = stored(_links(stored(best.select("a", "b"), "pairs"), shared, percent), "links")
    groups = connected_components(links)

    # Whatever pairs are left between different components are all compared.
    placed = rarest.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    ends = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(placed.join(stored(ends.where("low < high").select("gram"), "mixed"), "gram").select("gram", "print", "n", "at", "component"), "candidates")
    other = placed.toDF("gram", "a", "n_a", "at_a", "component_a")
    rest = placed.join(other, "gram").where("a < print AND component <> component_a").where(in_reach).select("a", F.col("print").alias("b")).distinct()
    more = stored(_links(stored(rest, "pairs"), shared, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    placed = stored(
        texts.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print")), "texts"
    )
    first = stored(placed.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id")), "first-ids")
    return placed.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one text of each group of near duplicates.

    Rows are told apart by their place and not by doc_id, which may be NULL or
    repeated: different texts under one doc_id are judged each for itself, and
    of repeated rows one stays. Texts without words have no partner and stay.
    """
    place = "row_place"
    while place in docs.columns:
        place += "_"
    placed = stored(docs.withColumn(place, F.monotonically_increasing_id()), "placed")
    groups = near_duplicates(placed.select(F.col(place).alias("doc_id"), "text"), n, percent)
    others = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(place)), "duplicates")
    return placed.join(others, place, "left_anti").select(*docs.columns)
