import tracemalloc

import numpy as np

from tillbook.llm.text_arrays import HASH_BYTES, span_hashes, word_bounds


def hashes_of(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    starts, stops, _ = word_bounds(data, np.array([0, len(data)]))
    return span_hashes(data, starts, stops)


def test_hashes_do_not_depend_on_the_place():
    long = b"x" * (2 * HASH_BYTES)
    a, b, c = hashes_of(b"some words " + long)
    found = hashes_of(b"some words " * 60_000 + long + b" WORDS")
    assert found.tolist() == [a, b] * 60_000 + [c, b]


def test_hashing_takes_memory_for_a_part_of_the_text_only():
    text = b"some words " * 190_000
    tracemalloc.start()
    try:
        hashes_of(text)
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    finally:
        tracemalloc.stop()
