"""Pack tokenised texts into fixed-length training sequences.

A sum-of-squares rule picks the sequence for each piece: of all open sequences
with room, the one that leaves the smallest sum, over all gap sizes, of the
squared number of sequences with that gap. Gaps stay spread out, so later
pieces keep finding one that they fill. Longer pieces go first.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tokens import token_encoder

#: Bytes of token ids gathered before they leave a task.
BATCH_BYTES = 4 << 20


def _pieces(tokenizer_json: str, capacity: int, end_id: int, keep_ids: bool):
    """Tokenise texts, close each with ``end_id`` and cut the longer ones."""

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, size = token_encoder(tokenizer_json), [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                start, length = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    part = ids[start : start + length].tobytes()
                    rows.append((doc.as_py(), piece, start, length, zlib.crc32(part), part if keep_ids else None))
                    start, length = start + length, capacity
                size += ids.nbytes
                if size > BATCH_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    return run


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for every piece, given in the order in which they are placed."""
    with_gap, open_by_gap = np.zeros(capacity + 1, np.int64), defaultdict(list)
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        # Change of the sum if a sequence with gap size + i gets the piece; a full one no longer counts.
        change = 2 * (with_gap[: capacity + 1 - size] - with_gap[size:]) + 2
        change[0] = 1 - 2 * with_gap[size]
        fits = with_gap[size:] > 0
        if fits.any():
            gap = size + int(np.argmin(np.where(fits, change, np.iinfo(np.int64).max)))
            number = open_by_gap[gap].pop()
            with_gap[gap] -= 1
        else:
            number, gap, opened = opened, capacity, opened + 1
        sequence[k], offset[k] = number, capacity - gap
        if gap > size:
            with_gap[gap - size] += 1
            open_by_gap[gap - size].append(number)
    return sequence, offset


def _pack_shard(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
        sequence += table.column("shard")[0].as_py() << 32
        return table.drop_columns("shard").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack_texts(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, shard_texts: int = 1000, keep_ids: bool = False) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer's JSON file.
    Every text is closed by ``end_id``. One with more than ``capacity`` tokens
    is cut into pieces of that length, of which the first may be shorter.
    Returns a row per piece: doc_id, piece, start, length, ids_crc32 (checksum
    of its ids as little-endian unsigned 32-bit numbers), sequence_id, offset,
    and with ``keep_ids`` the ids in that form.

    A NULL or empty text is a piece with only ``end_id``. Repeated rows and
    NULL ids are packed like any other row. An empty table gives an empty one.

    Pieces are dealt by hash to shards of about ``shard_texts`` texts, packed
    independently: each shard can waste at most the end of its last few
    sequences, and none grows with the data.
    """
    shards = -(-docs.count() // shard_texts) or 1
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary"
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pieces(tokenizer_json, capacity, end_id, keep_ids), schema)
    if not keep_ids:
        pieces, schema = pieces.drop("ids"), re.sub(", ids binary", "", schema)
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).cast("long"))
        .groupBy("shard")
        .applyInArrow(_pack_shard(capacity), schema + ", sequence_id bigint, offset bigint")
    )
