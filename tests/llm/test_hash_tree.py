"""The hash tree against a plain Python version of it."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from martsmith.llm.hash_tree import hash_tree, root_from, row_digest
from martsmith.llm.queries import document_manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(digests, fan_out=16):
    """Root of some digests, and for each of them the siblings on its way up."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, place in enumerate(at):
            first = place - place % fan_out
            paths[k].append(("".join(digests[first:place]), "".join(digests[place + 1 : first + fan_out])))
            at[k] = place // fan_out
        digests = [digest(*digests[i : i + fan_out]) for i in range(0, len(digests), fan_out)]
    return digests[0], paths


def plain_forest(rows, fan_out=16):
    """Per ``(group, order, digest)`` in order: subroot, root and path."""
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups]
    trees = [plain_tree([r[2] for r in o], fan_out) for o in own]
    root, above = plain_tree([t[0] for t in trees], fan_out)
    for o, (subroot, paths), more in zip(own, trees, above, strict=True):
        for r, path in zip(o, paths, strict=True):
            yield (*r, subroot, root, path + more)


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_tree_matches_plain_python(spark, fan_out):
    sizes = {None: 1, "": 3, "a": 257, "é": 16, "b": 17, "Z": 40}
    sizes |= {f"g{i}": 1 + i % 3 for i in range(30)}
    rows = [(g, None if i == 5 else i // 2, leaf(g, i // 3)) for g, n in sizes.items() for i in range(n)]  # some rows are repeated
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("Root", F.lit("clash")).repartition(7)
    found = hash_tree(table, "source", "doc_id", "leaf", fan_out).withColumn("folded", root_from(F.col("leaf"), F.col("path"))).collect()
    want = sorted(plain_forest(rows, fan_out), key=str)
    assert sorted(((r.source, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found), key=str) == want
    assert all(r.folded == r.root for r in found)
    assert hash_tree(table.limit(0), "source", "doc_id", "leaf", fan_out).count() == 0


def test_single_row_is_its_own_root(spark):
    table = spark.createDataFrame([(None, 1)], "source string, doc_id long").withColumn("leaf", row_digest(F.col("source"), F.col("doc_id")))
    found = hash_tree(table, "source", "doc_id", "leaf").first()
    assert found.root == found.subroot == leaf(None, 1) and found.path == []


def test_changed_documents_are_found(spark, tmp_path):
    texts = ["Ab É", "ab é", None, "", "long text " * 10_000, "X"]
    rows = [(i, texts[i % 6], None if i % 7 == 0 else "en", f"s{i % 3}" if i % 11 else None, None if i == 3 else i) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_manifest(spark, str(tmp_path)).collect()}
    want = list(plain_forest([(s, i, leaf(i, s, lang, n, t)) for i, t, lang, s, n in rows]))
    assert len(found) == len(want) == 100
    changed = 0
    for _, i, own, subroot, root, path in want:
        r = found[i]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, subroot, root, digest(*[b + a for b, a in path]))
        lowered = crc32(str(i).encode()) % 5 == 0 and texts[i % 6] in ("Ab É", "X")
        assert r.verified == (not lowered) == (r.folded_root == root)
        changed += lowered
    assert changed
