"""Merkle proofs against a plain version that keeps the whole tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillbook.llm import manifest
from tillbook.llm.manifest import missing_nodes, prove_documents, row_digest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf int, tree int"


def plain_proofs(rows, changed):
    digest = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest(*map(field, r[:5]))

    def climb(nodes, at):
        siblings = []
        while len(nodes) > 1:
            siblings.append((at % 2, nodes[at ^ 1] if at ^ 1 < len(nodes) else ""))
            nodes, at = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)], at // 2
        return nodes[0], siblings

    by_lang = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        by_lang.setdefault(r[2], []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    tops = [climb([leaf(r) for r in by_lang[x]], 0)[0] for x in langs]
    found = []
    for k, x in enumerate(langs):
        leaves = [leaf(r) for r in by_lang[x]]
        for at, r in enumerate(by_lang[x]):
            (subroot, own), (root, above) = climb(leaves, at), climb(tops, k)
            folded = leaf((*r[:3], r[3] + 1, r[4])) if changed(r) else leaves[at]
            for left, sibling in own + above:
                folded = digest(sibling, folded) if left else digest(folded, sibling)
            found.append((r[0], leaves[at], subroot, root, digest(*(h for _, h in own + above)), folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_match_a_plain_version(spark, monkeypatch, levels):
    # Small blocks make the upper levels of the trees pass through several joins.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    langs = ["en", None, "de", "é", "", "en", "en"]
    rows = [(k, f"s{k % 3}", langs[k * k % 7], k, f"text {k}", 1, 2) for k in range(150)]
    # Odd rows: NULLs, a repeated row, a repeated id, and languages of one document.
    rows += [(None, None, None, None, None, 1, 2), rows[4], (4, "s", "en", 5, "other", 1, 2), (7, "", "xx", 0, "", 1, 2), (8, "", "yy", 0, "é" * 99, 1, 2)]
    changed = lambda r: r[0] is not None and r[3] is not None and r[0] % 5 == 0
    other = F.when((F.col("doc_id") % 5 == 0) & F.col("n_chars").isNotNull(), row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text")]))
    found = prove_documents(spark.createDataFrame(rows, DOCS).repartition(4), other).collect()
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, found), key=key) == sorted(plain_proofs(rows, changed), key=key)
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in rows if changed(r)}


def test_one_document_and_none(spark):
    frame = spark.createDataFrame([(1, "s", "en", 1, "a", 0, 0)], DOCS)
    only = prove_documents(frame).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == hashlib.sha256(b"").hexdigest()
    assert prove_documents(frame.limit(0)).count() == 0


def test_missing_nodes_are_the_fewest():
    assert list(missing_nodes(0, 7, 8)) == [] and list(missing_nodes(0, 0, 1)) == []
    assert list(missing_nodes(4, 5, 11)) == [(1, 3), (2, 0), (3, 1)]
