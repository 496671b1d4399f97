"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a labelled
sample. A text is parsed greedily into the longest phrases that the sample
contains; the closer the sample's language, the longer the phrases and the
fewer of them. The language that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.text_arrays import text_chunks

#: Texts are parsed in stretches of this many letters, many at a time.
STRETCH = 256

_LETTERS = np.zeros(256, np.uint8)  # lower-cased letters and all bytes beyond ASCII; 0: anything else
for _b in range(256):
    if chr(_b).isascii() and chr(_b).isalpha() or _b >= 0x80:
        _LETTERS[_b] = ord(chr(_b).lower()) if _b < 0x80 else _b


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the text and turn every run of other characters into one gap (0)."""
    folded = _LETTERS[data]
    keep = folded > 0
    keep[1:] |= folded[:-1] > 0
    return folded[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


class Moves:
    """Transitions of an automaton in little more memory than there are transitions.

    The rows of the table (state, symbol) lie in one array, each shifted so that
    its entries fall into free cells. A cell knows its state, so a symbol without
    a transition is seen by finding another state's cell.
    """

    def __init__(self, nexts: list[dict[int, int]], symbols: int) -> None:
        self.shift = np.zeros(len(nexts), np.int32)
        taken, first, crowded = bytearray(symbols), symbols, symbols
        for state in sorted(range(len(nexts)), key=lambda s: -len(nexts[s])):
            if not nexts[state]:
                break
            used = sorted(nexts[state])
            # Rows with one entry fill the gaps that longer rows left.
            at = first if len(used) == 1 else crowded
            while True:
                taken.extend(bytes(max(0, at + symbols + 1 - len(taken))))
                at = taken.find(0, at)
                if at < 0:
                    at = len(taken)
                elif at + symbols >= len(taken):
                    continue
                elif any(taken[at - used[0] + c] for c in used):
                    at += 1
                else:
                    break
            self.shift[state] = at - used[0]
            for c in used:
                taken[at - used[0] + c] = 1
            first, crowded = (at, crowded) if len(used) == 1 else (first, at)
        self.owner, self.target = np.full(len(taken) + symbols, -1, np.int32), np.zeros(len(taken) + symbols, np.int32)
        for state, moves in enumerate(nexts):
            for c, to in moves.items():
                self.owner[self.shift[state] + c], self.target[self.shift[state] + c] = state, to

    def after(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Next state for every state and symbol, -1 where there is none."""
        cell = self.shift[states] + symbols
        return np.where(self.owner[cell] == states, self.target[cell], -1)


def suffix_automaton(sample: np.ndarray, symbols: int) -> Moves:
    """Transitions of the automaton of all substrings. State 0 is the start."""
    nexts, link, length, last = [{}], [-1], [0], 0
    for c in sample.tolist():
        state, p = len(nexts), last
        nexts.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in nexts[p]:
            nexts[p][c] = state
            p = link[p]
        if p >= 0:
            q = nexts[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(nexts)
                nexts.append(dict(nexts[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and nexts[p].get(c) == q:
                    nexts[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return Moves(nexts, symbols)


def count_phrases(text: np.ndarray, offsets: np.ndarray, moves: Moves) -> np.ndarray:
    """Phrases that each row needs when parsed against an automaton, all stretches of all rows in step."""
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    row = np.repeat(np.arange(len(sizes)), stretches)
    begin = offsets[:-1][row] + STRETCH * (np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    left = np.minimum(offsets[1:][row] - begin, STRETCH)
    order = np.argsort(-left, kind="stable")
    row, begin, left = row[order], begin[order], left[order]
    state, phrases = np.zeros(len(row), np.int32), np.ones(len(row), np.int64)
    for step in range(int(left[0]) if len(left) else 0):
        active = int(np.searchsorted(-left, -step, "left"))
        symbol = text[begin[:active] + step]
        move = moves.after(state[:active], symbol)
        ended = np.flatnonzero(move < 0)
        phrases[ended] += 1
        move[ended] = np.maximum(moves.after(np.zeros(len(ended), np.int32), symbol[ended]), 0)
        state[:active] = move
    return np.bincount(row, phrases, len(sizes))


class Languages:
    """Automata by language, and the symbol of every byte."""

    def __init__(self, models: dict[str, Moves], symbol_of: np.ndarray) -> None:
        self.names, self.models, self.symbol_of = sorted(models), models, symbol_of

    def classify(self, texts: pa.Array, spoken: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text; ``spoken`` tells which have a letter."""
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, data, offsets in text_chunks(texts):
            text, edges = letters_only(data, offsets)
            rates = np.stack([count_phrases(self.symbol_of[text], edges, self.models[x]) for x in self.names]) / np.maximum(np.diff(edges), 1)
            ranked = np.sort(rates, axis=0)
            best.append(np.argmin(rates, axis=0))
            scores.append(1 - ranked[0] / np.maximum(ranked[1], 1e-12) if len(ranked) > 1 else np.ones(len(offsets) - 1))
        known = spoken.to_numpy(zero_copy_only=False).astype(bool)
        picked = np.array(self.names, object)[np.concatenate(best)]
        return np.where(known, picked, "und"), np.where(known, np.clip(np.concatenate(scores), 0, 1), 0.0)


def _predict(languages: Languages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, scores = languages.classify(batch.column(1), batch.column(2))
            yield pa.record_batch([batch.column(0), pa.array(picked, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def _relabel(languages: Languages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("lang")
            picked, _ = languages.classify(batch.column("text"), pa.array(np.ones(len(batch), bool)))
            yield batch.set_column(at, "lang", pa.array(picked, pa.string()))

    return run


def learn_languages(labelled: DataFrame, sample_texts: int = 40, sample_letters: int = 24_000) -> Languages:
    """Suffix automata by language, from ``labelled`` (doc_id, text, lang).

    The sample is bounded: per language the ``sample_texts`` texts that come
    first in a pseudorandom order, joined up to ``sample_letters`` letters.
    Texts of 100 to 10,000 characters go first, so that neither scraps nor a
    single long text speak for a language that has others.
    """
    typical = F.length("text").between(100, 10_000)
    turn = Window.partitionBy("lang").orderBy(F.desc("typical"), F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL").withColumn("typical", typical)
    picked = usable.select("doc_id", "lang", "typical").withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= sample_texts).select("doc_id")
    rows = usable.join(F.broadcast(picked.distinct()), "doc_id").select("doc_id", "lang", F.substring("text", 1, sample_letters).alias("text")).toPandas().sort_values(["lang", "doc_id", "text"])
    joined = {lang: "\n".join(own["text"]).encode() for lang, own in rows.groupby("lang")}
    samples = {k: letters_only(np.frombuffer(v, np.uint8), np.array([0, len(v)]))[0][:sample_letters] for k, v in joined.items()}
    symbol_of = np.zeros(256, np.uint8)
    used = np.unique(np.concatenate([*samples.values(), np.zeros(1, np.uint8)]))
    symbol_of[:] = len(used)  # never seen in any sample
    symbol_of[used] = np.arange(len(used))
    return Languages({k: suffix_automaton(symbol_of[v], len(used) + 1) for k, v in samples.items()}, symbol_of)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text) from ``labelled`` texts.

    Returns doc_id, lang_pred (one of the labels, or ``und``) and score: by
    which part the winner needs fewer phrases than the runner-up, 0 to 1.

    NULL texts and texts without any letter are ``und`` with score 0, and so
    are all texts if nothing is labelled. Equal phrase counts go to the first
    label by name. Repeated rows each get their prediction. Texts are parsed
    whole, however long.
    """
    ids = F.col("doc_id").cast("long").alias("doc_id")
    languages = learn_languages(labelled)
    if not languages.names:
        return docs.select(ids, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spoken")
    return docs.select(ids, "text", spoken).mapInArrow(_predict(languages), "doc_id bigint, lang_pred string, score double")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no language, and with ``lang`` set to the predicted one.

    NULL texts and texts without a letter go. The labels are those of ``docs``
    itself; if it has none, nothing can be predicted and ``lang`` stays.
    """
    spoken, languages = docs.where(F.col("text").rlike(r"\p{L}")), learn_languages(docs)
    return spoken.mapInArrow(_relabel(languages), docs.schema) if languages.names else spoken
