"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source is one long stream of words, cut into blocks. Every source has as
many slots in the mix as its target needs; each slot draws its output shard, so
a shard's counts by source are multinomial. Slots take a source's blocks in a
pseudorandom permutation, a new one each time all blocks have been used, and
find them by index. What remains of a source after its last full block comes at
the end of every turn, and the last slot takes only the words still missing, so
each source gives exactly its target. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.tables import stored


#: A word ends at ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Primes above any block count; one that does not divide it permutes the blocks.
STRIDES = [2147483647, 2147483629, 2147483587]


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Target of every source from ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and divide
    ``share`` times all sizes. None gets more than ``repeats`` times its size;
    what is left over is divided again by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "number")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of ``room``; the first that doesn't fixes the words per weight.
    rate = (share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("number", F.row_number().over(ordered) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", repeats * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("rate", rate)
        .withColumn("rate", F.min(F.when(F.col("rate") <= F.col("room"), F.struct("room", "number", "rate"))).over(every)["rate"])
        .select("source", "number", "source_size", F.least(F.coalesce(F.col("rate") * F.col("weight"), F.col("limit")), F.col("limit")).cast("double").alias("target"))
    )


def _permuted(index: Column, turn: Column, blocks: Column, number: Column) -> Column:
    """Position ``index`` of a source's pseudorandom block order in the given turn."""
    options = F.array_sort(F.transform(F.array(*map(F.lit, STRIDES)), lambda p: F.struct(F.xxhash64(p, number, turn).alias("rank"), p.cast("long").alias("p"))))
    # A single block has no stride, and needs none.
    stride = F.coalesce(F.get(F.filter(options, lambda o: o["p"] % blocks != 0), F.lit(0))["p"], F.lit(1))
    return (index * (stride % blocks) + F.pmod(F.xxhash64(number, turn), blocks)) % blocks


def drawn_blocks(docs: DataFrame, weights: tuple[int, ...], share: float, repeats: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their place in the mix, and the slots that draw each part of them.

    ``docs`` has row (unique), doc_id, source, size and a content key. The
    first result adds source_size and target; the second has row, first
    (word), words, shard and turn for every slot that takes words of the row.
    """
    targets = stored(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats), "targets")
    same = docs["source"].eqNullSafe(targets["source"])
    docs = docs.join(targets, same).drop(targets["source"])
    # Running word counts by source: within buckets first, then over the buckets' sums.
    buckets = -(-docs.count() // 2000) or 1
    in_bucket = Window.partitionBy("bucket").orderBy("number", "doc_id", "size", "key", "row")
    placed = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "key"), F.lit(buckets))).withColumn("start", F.sum("size").over(in_bucket) - F.col("size"))
    placed = stored(placed.withColumn("start", F.col("start") - F.min("start").over(Window.partitionBy("bucket", "number"))), "placed")
    sums = placed.groupBy("bucket", "number").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sums.select("bucket", "number", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")), "offsets")
    placed = placed.join(offsets, ["bucket", "number"]).withColumn("start", F.col("start") + F.col("offset"))

    spread = placed.where("size > 0").select("row", "number", "start", "size", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    parts = spread.select("row", "number", "block", first.alias("first"), (F.least((F.col("block") + 1) * block_words - F.col("start"), "size") - first).alias("words"), F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)).alias("at"))

    quotas = (
        targets.where("source_size > 0")
        .withColumn("wanted", F.round("target").cast("long"))
        .selectExpr("number", f"source_size div {block_words} AS full", f"ceil(source_size / {block_words}) AS blocks", "wanted div source_size AS turns", "wanted % source_size AS rest")
        .withColumn("slots", F.expr(f"turns * blocks + ceil(rest / {block_words})"))
    )
    chunk = 10_000
    shards = F.greatest(F.ceil(F.sum("slots").over(Window.partitionBy()) / chunk), F.lit(1))
    slots = (
        quotas.withColumn("shards", shards)
        .where("slots > 0")
        .withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {chunk})")))
        .repartition("number", "chunk")
        .withColumn("slot", F.explode(F.expr(f"sequence(chunk * {chunk}, least((chunk + 1) * {chunk}, slots) - 1)")))
        .withColumn("turn", F.expr("slot div blocks"))
        .withColumn("index", F.expr("slot % blocks"))
        .withColumn("room", F.expr(f"if(turn < turns, {block_words}, least({block_words}, rest - index * {block_words}))"))
        .withColumn("block", F.when(F.col("index") < F.col("full"), _permuted(F.col("index"), F.col("turn"), F.greatest("full", F.lit(1)), F.col("number"))).otherwise(F.col("full")))
        .select("number", "block", F.pmod(F.xxhash64("number", "slot"), "shards").alias("shard"), "turn", "room")
    )
    # Slots multiply out of a small table, which Spark would take for small; a merge join shuffles both sides.
    drawn = parts.join(slots.hint("merge"), ["number", "block"]).withColumn("words", F.least("words", F.col("room") - F.col("at"))).where("words > 0")
    return placed.drop("bucket", "start", "offset", "number"), drawn.select("row", "first", "words", "shard", "turn")


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumn("size", size).withColumn("key", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())


def mixture_plan(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, block_words: int = 128) -> DataFrame:
    """How many words of each text a mix takes, repeats counted.

    ``docs`` has doc_id, text and source. Returns per row: doc_id, size (its
    words), source_size, target (words wanted of its source), taken and
    shards (the output shards that get some of it, in ascending order). A source gives its target, rounded to whole words, and no text gives more than
    ``repeats`` times its words. Reruns over the same rows agree.

    NULL and empty texts have size 0 and give nothing. NULL is a source of its
    own. Repeated rows take their places one after another. An empty table
    gives an empty one.
    """
    rows, drawn = drawn_blocks(stored(_sized(docs.select("doc_id", "text", "source")).drop("text"), "sizes"), weights, share, repeats, block_words)
    taken = drawn.groupBy("row").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"))


def mixed_texts(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, block_words: int = 512, shard_column: str | None = None) -> DataFrame:
    """The mix itself: rows with the columns of ``docs`` that hold the words taken.

    A text that a turn takes whole stays as it is; otherwise each block's part
    of it becomes a row, with its own white space. ``n_chars``, if there, is
    set to the new length. Texts without words have nothing to mix and go.
    ``shard_column`` names a column to add: the output shard that the row's
    first block drew. ``docs`` may have columns of any other names.
    """
    own = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("own")
    named = stored(_sized(docs.select("doc_id", "text", "source", own)), "texts")
    _, drawn = drawn_blocks(named.select("row", "doc_id", "source", "size", "key"), weights, share, repeats, block_words)
    turns = drawn.groupBy("row", "turn").agg(F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("first", F.col("words").alias("n"), "shard"))).alias("parts"))
    taken = turns.groupBy("row").agg(F.collect_list(F.struct("words", "parts")).alias("turns"))
    words = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"))
    piece = lambda text, shard: F.struct(text.alias("text"), shard.alias("shard"))
    whole = F.transform(F.filter("turns", lambda t: t["words"] == F.col("size")), lambda t: piece(F.col("text"), t["parts"][0]["shard"]))
    cut = lambda t: F.transform(t["parts"], lambda p: piece(F.array_join(F.slice("words", (p["first"] + 1).cast("int"), p["n"].cast("int")), ""), p["shard"]))
    some = F.flatten(F.transform(F.filter("turns", lambda t: t["words"] < F.col("size")), cut))
    partly = F.exists("turns", lambda t: t["words"] < F.col("size"))
    none = F.array().cast("array<struct<text: string, shard: bigint>>")
    out = named.join(taken, "row").withColumn("words", F.when(partly, words)).withColumn("taken", F.explode(F.concat(whole, F.coalesce(F.when(partly, some), none))))
    text = F.col("taken")["text"]
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(dict(docs.dtypes)["n_chars"])
    shard = [] if shard_column is None else [F.col("taken")["shard"].alias(shard_column)]
    return out.select(*[changed.get(c, F.col("own")[c]).alias(c) for c in docs.columns], *shard)
