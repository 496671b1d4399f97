"""Token ids of a corpus in compressed files that can be searched as they are.

Every file holds the ids of a run of documents as a wavelet matrix: one plane of
bits for each binary digit of the ids, the highest digit first. Before the next
plane is written, ids with a 0 in this digit move ahead of those with a 1. A
count of the ones before every block of a plane answers how many of them lie
before a place (rank) and where the n-th one lies (select). From these follow the
id at any place, how often an id occurs, and where.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.tokens import token_encoder

#: Bits between two counts of a plane, and the bytes that hold them.
BLOCK = 512
#: Occurrences looked up at once.
LOOKUPS = 1 << 14
FILE = "task int, before bigint, size bigint, doc_ids array<bigint>, lengths array<bigint>, zeros array<bigint>, planes array<binary>, ones array<binary>"


class WaveletMatrix:
    """Whole numbers in bit planes, with access by place and search by value."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        digits = int(values.max(initial=0)).bit_length()
        values = values.astype(np.min_scalar_type((1 << digits) - 1))
        zeros, planes, ones = [], [], []
        for digit in range(digits - 1, -1, -1):
            bits = (values >> digit & 1).astype(bool)
            packed = np.packbits(bits)
            packed = np.pad(packed, (0, -len(packed) % (BLOCK // 8)))
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1)
            planes.append(packed.tobytes())
            ones.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            low = values[~bits]
            zeros.append(len(low))
            values = np.concatenate([low, values[bits]])
        return cls(len(values), zeros, planes, ones)

    def _levels(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Digit, zeros, blocks of bytes and ones before each block, from the highest digit."""
        for at, (zeros, plane, ones) in enumerate(zip(self.zeros, self.planes, self.ones, strict=True)):
            yield len(self.planes) - 1 - at, zeros, np.frombuffer(plane, np.uint8).reshape(-1, BLOCK // 8), np.frombuffer(ones, "<u4")

    @staticmethod
    def _bits_and_rank(blocks: np.ndarray, ones: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bit at each place, and the number of ones before it."""
        # One block more stands for the place just behind the last value.
        padded = np.vstack([blocks, np.zeros((1, blocks.shape[1]), np.uint8)])
        total = int(ones[-1]) + int(np.bitwise_count(blocks[-1]).sum()) if len(ones) else 0
        bits = np.unpackbits(padded[places // BLOCK], axis=1)
        within = places % BLOCK
        before = np.where(np.arange(BLOCK) < within[:, None], bits, 0).sum(1, dtype=np.int64)
        return bits[np.arange(len(places)), within], np.append(ones, total)[places // BLOCK].astype(np.int64) + before

    @staticmethod
    def _select(blocks: np.ndarray, ones: np.ndarray, order: np.ndarray, bit: int) -> np.ndarray:
        """Place of the bits that have ``order`` equal ones before them."""
        found = []
        before = ones.astype(np.int64) if bit else np.arange(len(ones)) * BLOCK - ones
        for first in range(0, len(order), LOOKUPS):
            wanted = order[first : first + LOOKUPS]
            block = np.searchsorted(before, wanted, "right") - 1
            seen = np.cumsum(np.unpackbits(blocks[block], axis=1) == bit, axis=1)
            found.append(block * BLOCK + np.argmax(seen > (wanted - before[block])[:, None], axis=1))
        return np.concatenate(found) if found else order

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        if len(places) > LOOKUPS:
            return np.concatenate([self.at(places[k : k + LOOKUPS]) for k in range(0, len(places), LOOKUPS)])
        places, values = np.array(places, np.int64), np.zeros(len(places), np.int64)
        for digit, zeros, blocks, ones in self._levels():
            bit, rank = self._bits_and_rank(blocks, ones, places)
            values |= bit.astype(np.int64) << digit
            places = np.where(bit, zeros + rank, places - rank)
        return values

    def _range(self, value: int) -> tuple[int, int]:
        """Where a value's occurrences lie behind the last plane."""
        if value < 0 or value >> len(self.planes):
            return 0, 0
        ends = np.array([0, self.size])
        for digit, zeros, blocks, ones in self._levels():
            rank = self._bits_and_rank(blocks, ones, ends)[1]
            ends = zeros + rank if value >> digit & 1 else ends - rank
        return int(ends[0]), int(ends[1])

    def count(self, value: int) -> int:
        """How often a value occurs."""
        first, last = self._range(value)
        return last - first

    def places(self, value: int) -> np.ndarray:
        """Every place of a value, in ascending order."""
        places = np.arange(*self._range(value))
        for digit, zeros, blocks, ones in reversed(list(self._levels())):
            bit = value >> digit & 1
            places = self._select(blocks, ones, places - zeros if bit else places, bit)
        return np.sort(places)

    def all(self) -> np.ndarray:
        """All values in their order, plane by plane from the lowest digit."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for digit, zeros, blocks, _ in reversed(list(self._levels())):
            bits = np.unpackbits(blocks.ravel(), count=self.size).view(bool)
            above = np.empty_like(values)
            above[~bits], above[bits] = values[:zeros], values[zeros:] | values.dtype.type(1 << digit)
            values = above
        return values


def _files(tokenizer_json: str, end_id: int, file_tokens: int):
    """Encode documents in their order and close a file once it holds ``file_tokens`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, before = token_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0

        def closed() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids))
            row = {"task": task, "before": before, "size": size, "doc_ids": docs, "lengths": [len(i) for i in ids], "zeros": matrix.zeros, "planes": matrix.planes, "ones": matrix.ones}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                own = np.append(encode(text.as_py()), np.uint32(end_id))
                docs.append(doc.as_py())
                ids.append(own)
                size += len(own)
                if size >= file_tokens:
                    yield closed()
                    docs, ids, size, before = [], [], 0, before + size
        if docs:
            yield closed()

    whole = pa.list_(pa.int64())
    types = {"task": pa.int32(), "before": pa.int64(), "size": pa.int64(), "doc_ids": whole, "lengths": whole, "zeros": whole, "planes": pa.list_(pa.binary()), "ones": pa.list_(pa.binary())}
    schema = pa.schema(list(types.items()))
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, file_tokens: int = 4_000_000) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to files under ``path``, in ascending doc_id order.

    Every text is closed by ``end_id``; a NULL one is empty. NULL ids come
    first. Documents of one id are ordered by a hash of their text, and each
    counts for itself. A file is closed by the document that brings it to
    ``file_tokens`` ids, so only one document's ids can exceed that. ``path``
    must not exist yet. No documents give no files. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("same_id"))
    ordered = docs.repartitionByRange("doc_id", "same_id").sortWithinPartitions("doc_id", "same_id").select("doc_id", "text")
    files = ordered.mapInArrow(_files(tokenizer_json, end_id, file_tokens), FILE)
    files.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["size"], row["zeros"], row["planes"], row["ones"])


def _per_file(read, names: list[str]):
    """Apply ``read`` to every file; it returns arrays, or None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield pa.record_batch(read(row), names)

    return run


def _files_with_start(spark: SparkSession, path: str) -> DataFrame:
    """All files with the number of ids in those before them.

    A file knows the ids that its task wrote before it. So a total for every
    task that wrote files is all that needs to be gathered.
    """
    files = spark.read.schema(FILE).parquet(path)
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("size").alias("total")).select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return files.join(F.broadcast(tasks), "task").withColumn("start", F.col("first") + F.col("before")).drop("first")


def _documents(row: dict) -> list:
    ids, lengths = _matrix(row).all(), np.array(row["lengths"], np.int64)
    ends = np.cumsum(lengths)
    sums = [zlib.crc32(ids[b - n : b].astype("<u4")) for b, n in zip(ends.tolist(), row["lengths"], strict=True)]
    return [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``, from its decoded ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (checksum of its ids as little-endian unsigned 32-bit numbers).
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return _files_with_start(spark, path).mapInArrow(_per_file(_documents, names), ", ".join(f"{n} bigint" for n in names))


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often an id occurs in all files; no file is decoded."""
    count = lambda row: [pa.array([_matrix(row).count(token)], pa.int64())]
    return spark.read.schema(FILE).parquet(path).mapInArrow(_per_file(count, ["n"]), "n bigint").agg(F.sum("n")).first()[0] or 0


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, place) of every occurrence of an id; place counts from 0 in the document. No file is decoded."""

    def find(row: dict) -> list:
        places, ends = _matrix(row).places(token), np.cumsum(row["lengths"])
        doc = np.searchsorted(ends, places, "right")
        return [pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)), pa.array(places - (ends - row["lengths"])[doc], pa.int64())]

    return spark.read.schema(FILE).parquet(path).mapInArrow(_per_file(find, ["doc_id", "place"]), "doc_id bigint, place bigint")
