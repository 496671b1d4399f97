"""Find credentials in texts by rules and by learned formats.

Rules name the certain cases. The strings they find are labelled credentials;
from them a probabilistic automaton is inferred by merging the states of their
prefix tree that are statistically compatible. Every other string that could be
a credential is scored by how much likelier that automaton makes its format
than one inferred from ordinary strings. The automata see a sample. For formats
too rare for it, all strings are counted by format: those that the rules label
more often than not are formats of credentials too.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import stored


#: Kind, pattern, the group that holds the credential, and its least length.
RULES = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
KINDS = [kind for kind, *_ in RULES] + ["learned"]
#: Strings that are scored: long runs of credential characters with a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SHAPE = str.maketrans({c: "9" for c in "0123456789"} | {c: "f" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"} | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
PIECE = re.compile(r"[^_.-]+")
END = ""
#: Characters of an example from which a format is learned; what follows them in a longer one is scored like any text.
LEARNED_LENGTH = 512


def rule_spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """(start, kind, end, start and end of the credential) of every match of a rule."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(RULES):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), kind, m.end(), *m.span(group)))
    return sorted(found)


class FormatAutomaton:
    """A probabilistic automaton over character shapes, inferred from example strings."""

    def __init__(self, examples: list[str], certainty: float = 0.05) -> None:
        self.counts: list[dict[str, int]] = [{}]
        self.moves: list[dict[str, int]] = [{}]
        self.width = math.sqrt(0.5 * math.log(2 / certainty))
        for example in examples:
            state = 0
            for c in example[:LEARNED_LENGTH].translate(SHAPE):
                self.counts[state][c] = self.counts[state].get(c, 0) + 1
                if c not in self.moves[state]:
                    self.moves[state][c] = len(self.moves)
                    self.moves.append({})
                    self.counts.append({})
                state = self.moves[state][c]
            if len(example) <= LEARNED_LENGTH:
                self.counts[state][END] = self.counts[state].get(END, 0) + 1
        self._merge()
        self.totals = [sum(c.values()) for c in self.counts]

    def _merge(self) -> None:
        settled, waiting = [0], deque((0, c) for c in self.moves[0])
        while waiting:
            parent, c = waiting.popleft()
            state = self.moves[parent][c]
            if state in settled:
                continue
            for other in settled:
                if self._compatible(other, state):
                    self.moves[parent][c] = other
                    self._fold(other, state)
                    waiting.extend((s, x) for s in settled for x, to in self.moves[s].items() if to not in settled and (s, x) not in waiting)
                    break
            else:
                settled.append(state)
                waiting.extend((state, x) for x in self.moves[state])

    def _compatible(self, a: int, b: int) -> bool:
        """Whether no frequency of the two states, or of those after them, differs by more than chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            # Nothing is known of what follows the learned part of a long example.
            n, m = sum(self.counts[a].values()) or 1, sum(self.counts[b].values()) or 1
            bound = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > bound for c in self.counts[a].keys() | self.counts[b].keys()):
                return False
            # Rare continuations can't differ significantly.
            pairs += [(self.moves[a][c], to) for c, to in self.moves[b].items() if c in self.moves[a] and self.counts[b][c] > 4]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for c, n in self.counts[b].items():
                self.counts[a][c] = self.counts[a].get(c, 0) + n
            for c, to in self.moves[b].items():
                if c in self.moves[a]:
                    pairs.append((self.moves[a][c], to))
                else:
                    self.moves[a][c] = to

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of the string's shape; unseen steps get a small one."""
        state, total = 0, 0.0
        for c in [*text.translate(SHAPE), END]:
            n = self.totals[state] if state >= 0 else 0
            total += math.log((self.counts[state].get(c, 0) + 0.01 if n else 0.01) / (n + 1))
            state = self.moves[state].get(c, -1) if state >= 0 else -1
        return total


FOUND = (
    "doc_id bigint, text_key string, spans array<struct<start:int,kind:int,end:int>>, secrets array<struct<tag:int,shape:string,format:string>>, "
    "others array<struct<start:int,end:int,tag:int,shape:string,format:string>>"
)
_SHAPED = [("tag", pa.int32()), ("shape", pa.string()), ("format", pa.string())]
FOUND_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_key", pa.string()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("secrets", pa.list_(pa.struct(_SHAPED))),
        ("others", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), *_SHAPED]))),
    ]
)


def string_format(shape: str) -> str:
    """The separators of a string, and of every piece between them the kinds of its characters and its length."""
    return PIECE.sub(lambda m: "".join(sorted(set(m[0]))) + f"{{{len(m[0])}}}", shape)


def _shaped(string: str) -> dict:
    """What may be stored of a credential: its shape and format, and 16 bits that tell most strings of one shape apart."""
    shape = string.translate(SHAPE)
    return {"tag": zlib.crc32(string.encode()) & 0xFFFF, "shape": shape, "format": string_format(shape)}


def scan_text(text: str) -> dict:
    """Spans of the rules' matches, the shapes of the credentials in them, and of other strings that could be one."""
    found = rule_spans(text)
    others = [
        {"start": m.start(), "end": m.end()} | _shaped(m[0])
        for m in CANDIDATE.finditer(text)
        if re.search("[0-9]", m[0]) and not any(a < m.end() and m.start() < b for a, _, b, *_ in found)
    ]
    return {"spans": [{"start": a, "kind": k, "end": b} for a, k, b, *_ in found], "secrets": [_shaped(text[a:b]) for *_, a, b in found], "others": others}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, keys = (column.to_pylist() for column in batch.columns)
        yield pa.RecordBatch.from_pylist([{"doc_id": i, "text_key": k} | scan_text(t or "") for i, t, k in zip(ids, texts, keys, strict=True)], FOUND_ARROW)


class SecretFormats:
    """Tells credentials from ordinary strings by the automata of both."""

    def __init__(self, credentials: list[str], ordinary: list[str], margin: float) -> None:
        self.credentials = FormatAutomaton(credentials) if credentials else None
        self.ordinary = FormatAutomaton(ordinary) if ordinary else None
        self.margin = margin

    def fits(self, text: str) -> bool:
        if not self.credentials:
            return False
        against = self.ordinary.log_likelihood(text) if self.ordinary else len(text) * math.log(0.25)
        return self.credentials.log_likelihood(text) - against > self.margin

    def all_spans(self, found: dict, formats: list[str] | None) -> list[tuple[int, int, int]]:
        """(start, kind, end) of rule matches and learned ones, in order; strings of the given formats are credentials in any case."""
        more = [(o["start"], len(RULES), o["end"]) for o in found["others"] if o["format"] in (formats or ()) or self.fits(o["shape"])]
        return sorted([(s["start"], s["kind"], s["end"]) for s in found["spans"]] + more)


RESULT = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_learned bigint, base_sha256 string, spans string"
RESULT_ARROW = pa.schema([("doc_id", pa.int64())] + [(f"n_{k}", pa.int64()) for k in KINDS] + [("base_sha256", pa.string()), ("spans", pa.string())])


def _describe(formats: SecretFormats):
    written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in batch.to_pylist():
                spans = formats.all_spans(found, found["formats"])
                base = written([s for s in spans if s[1] < len(RULES)])
                counts = {f"n_{kind}": sum(k == i for _, k, _ in spans) for i, kind in enumerate(KINDS)}
                rows.append({"doc_id": found["doc_id"]} | counts | {"base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": written(spans)})
            yield pa.RecordBatch.from_pylist(rows, RESULT_ARROW)

    return run


def _sample(found: DataFrame, column: str, size: int) -> list[str]:
    """Shapes of a bounded sample of different strings, the first in a pseudorandom order; one character more than is learned marks a longer one."""
    strings = found.select(F.explode(column).alias("s")).select("s.tag", F.substring("s.shape", 1, LEARNED_LENGTH + 1).alias("shape")).distinct()
    return [r.shape for r in strings.orderBy(F.xxhash64("tag", "shape"), "tag", "shape").limit(size).collect()]


def _labelled_formats(found: DataFrame) -> DataFrame:
    """By text_key, those formats of a text's other strings that the rules label more often than not, counted over all different strings."""
    strings = lambda column, labelled: found.select(F.explode(column).alias("s")).select("s.format", "s.tag", F.xxhash64("s.shape").alias("shape"), F.lit(labelled).alias("labelled"))
    different = strings("secrets", 1).unionByName(strings("others", 0)).groupBy("format", "tag", "shape").agg(F.max("labelled").alias("labelled"))
    usual = different.groupBy("format").agg(F.sum("labelled").alias("labelled"), F.count("*").alias("strings")).where("2 * labelled > strings").select("format")
    held = found.select("text_key", F.explode("others.format").alias("format")).distinct()
    return stored(held.join(usual, "format").groupBy("text_key").agg(F.collect_list("format").alias("formats")), "secret-formats")


def _learn(docs: DataFrame, text_key: Column, sample: int, margin: float) -> tuple[DataFrame, SecretFormats, DataFrame]:
    """What a scan finds in every text, the learned automata, and by text the formats that need none."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key.alias("text_key"))
    found = stored(texts.mapInArrow(_scan, FOUND), "secret-candidates")
    return found, SecretFormats(_sample(found, "secrets", sample), _sample(found, "others", sample), margin), _labelled_formats(found)


def _text_key() -> Column:
    """Tells texts apart. The random part, which is stored nowhere, keeps a short text from being guessed by its key."""
    return F.sha2(F.concat_ws(" ", F.lit(secrets.token_hex(16)), "text"), 256)


def find_secrets(docs: DataFrame, sample: int = 400, margin: float = 5.0) -> DataFrame:
    """Credentials in every text of ``docs`` (doc_id, text).

    Returns per row: doc_id, counts by rule (n_assign, n_access, n_hex) and of
    learned spans (n_learned), base_sha256 (of the rules' spans) and spans: all
    of them as kind:start:end in code points, ordered by start and then kind.

    The automata are inferred from at most ``sample`` different strings each,
    of long ones from the first ``LEARNED_LENGTH`` characters. Every candidate is
    then scored as a whole, however long it is. Only shapes
    of credentials leave a task, never the credentials themselves;
    a candidate counts if its log-likelihood ratio exceeds ``margin``. It also
    counts, however rare its format (see ``string_format``), if more than half of
    all different strings of that format are found by a rule somewhere. Without
    any rule match nothing is learned, and the rules' spans are the result. A
    NULL text is an empty one. Repeated rows each get their result. Spans of
    different rules may overlap; a learned one overlaps no other.
    """
    found, learned, formats = _learn(docs, _text_key(), sample, margin)
    return found.drop("secrets").join(formats, "text_key", "left").mapInArrow(_describe(learned), RESULT)


def _mask(learned: SecretFormats, columns: list[str]):
    def masked(text: str | None, formats: list[str] | None) -> str | None:
        last, parts = 0, []
        for start, _, end in learned.all_spans(scan_text(text or ""), formats):
            if start >= last:
                parts += [text[last:start], "<secret>"]
            last = max(last, end)
        return "".join([*parts, text[last:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, at = batch.select(range(len(columns))), columns.index("text")
            texts = map(masked, kept.column(at).to_pylist(), batch.column(len(columns)).to_pylist())
            yield kept.set_column(at, "text", pa.array(texts, pa.string()))

    return run


def mask_secrets(docs: DataFrame, sample: int = 400, margin: float = 5.0) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``<secret>``; all rows and columns stay.

    Credentials are those that ``find_secrets`` finds.
    """
    text_key = _text_key()
    _, learned, formats = _learn(docs, text_key, sample, margin)
    rows = docs.join(formats, text_key == formats["text_key"], "left").select(*[docs[c] for c in docs.columns], formats["formats"])
    return rows.mapInArrow(_mask(learned, docs.columns), docs.schema)
