"""Token files: exact round trips and searches against plain lists."""

import random
import zlib

import numpy as np
import pytest

from tillbook.llm.token_files import WaveletMatrix, count_token, find_token, read_documents, write_token_files
from tillbook.llm.tokens import default_tokenizer, token_encoder

DOCS = "doc_id bigint, source string, text string"


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (5, 1), (512, 2), (513, 7), (3000, 50_000)])
def test_wavelet_matrix_answers_like_a_list(size, top):
    values = np.random.default_rng(size).integers(0, top, size)
    matrix = WaveletMatrix.of(values)
    assert matrix.all().tolist() == values.tolist()
    assert matrix.at(np.arange(size)).tolist() == values.tolist()
    for value in [*values[:5].tolist(), top, 10**9]:
        assert matrix.count(value) == (values == value).sum()
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()


def test_long_runs_of_blanks_have_the_tokenizers_ids():
    tokenizers = pytest.importorskip("tokenizers")
    plain, encode = tokenizers.Tokenizer.from_str(default_tokenizer()), token_encoder(default_tokenizer())
    for text in (" " * 1_000_000 + "x", "a" * 50_000, "a<|endoftext|> b 　 ", ""):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_the_files(spark, scratch):
    draw, encode = random.Random(2), token_encoder(default_tokenizer())
    # Made-up texts, in no order, with odd ones among them.
    rows = [(k * 7 % 200, "s", " ".join(f"w{draw.randrange(50)}" for _ in range(draw.randrange(60)))) for k in range(200)]
    rows += [(-5, None, None), (None, None, "no id"), (900, "s", "word " * 5000), (901, "s", "é\n\n 漢字 <|endoftext|>"), rows[3]]
    write_token_files(spark.createDataFrame(rows, DOCS).repartition(5), f"{scratch}/ids", default_tokenizer(), file_tokens=700)
    want, start = [], 0
    for doc, _, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.append(encode(text), 0).astype("<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    key = lambda r: (r[0] is not None, r)
    assert sorted(map(tuple, read_documents(spark, f"{scratch}/ids").collect()), key=key) == sorted(want, key=key)

    token = int(encode(" word")[0])
    found = sorted(tuple(r) for r in find_token(spark, f"{scratch}/ids", token).collect())
    places = [(doc, int(p)) for doc, _, text in rows for p in np.flatnonzero(encode(text) == token)]
    assert len(places) == 4999 and found == sorted(places) and count_token(spark, f"{scratch}/ids", token) == len(places)


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], DOCS), f"{scratch}/none", default_tokenizer())
    assert read_documents(spark, f"{scratch}/none").count() == 0 and count_token(spark, f"{scratch}/none", 1) == 0
