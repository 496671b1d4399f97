"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

#: How byte-level BPE vocabularies of this family split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The tokenizer file's text, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_encoder(tokenizer_json: str) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids, given the text of a byte-level BPE tokenizer.json.

    A NULL text has no ids. The fast encoder gives up on runs of hundreds of
    thousands of blanks; such texts go to the tokenizer's own library, whose
    ids are the same.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Printable bytes stand for themselves; the others are written as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    exact = []

    def encode(text: str | None) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            if not exact:
                from tokenizers import Tokenizer

                exact.append(Tokenizer.from_str(tokenizer_json))
            return np.array(exact[0].encode(text, add_special_tokens=False).ids, np.uint32)

    return encode
