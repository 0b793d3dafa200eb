"""Hash-tree manifests against a plain version that builds the tree in memory. All rows are made up for the tests."""

import hashlib

import pytest

from plumbline.llm import merkle

SCHEMA = "doc_id long, source string, text string, delivered string, leaf string, node int"
COLUMNS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, fanout):
    """The top node and, per leaf, the joined siblings before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at // fanout * fanout
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
        places = [at // fanout for at in places]
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def plain_manifest(rows, fanout):
    """{doc_id: (leaf, subroot, root, path)} of rows with distinct ids."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([row_digest(*r[:3]) for r in groups[name]], fanout) for name in names]
    root, upper = plain_tree([top for top, _ in trees], fanout)
    return {r[0]: (row_digest(*r[:3]), top, root, path + above)
            for name, (top, paths), above in zip(names, trees, upper, strict=True) for r, path in zip(groups[name], paths, strict=True)}


@pytest.mark.parametrize("sizes", [(1,), (3,), (1, 1), (4, 5, 1, 17, 64, 65), (1,) * 10])
def test_manifest_equals_the_plain_version(spark, sizes):
    names, rows = [None, "", "é", "z", "Z", "\U0001f389", "a", "b", "c", "d"], []
    for name, size in zip(names, sizes):
        for _ in range(size):
            i = len(rows) * 7 % 1000 - 20
            text = None if i % 11 == 0 else f"Text é {i}"
            rows.append((i, name, text, text.lower() if text and i % 3 == 0 else text, "other", 1))
    expected = plain_manifest(rows, 4)
    altered = {r[0]: r[2] != r[3] for r in rows}
    found = merkle.verify(spark.createDataFrame(rows, SCHEMA), {"text": "delivered"}, COLUMNS, fanout=4).collect()
    assert len(found) == len(rows)
    for r in found:
        leaf, top, root, path = expected[r["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf, top, root)
        assert r["proof_sha256"] == digest("".join(a + b for a, b in path))
        assert r["verified"] == (not altered[r["doc_id"]]) == (r["folded_root"] == root)


def test_rows_without_or_with_equal_ids_have_their_own_proofs(spark):
    rows = [(None, None, None, "now there", "", 1), (None, None, None, None, "", 1), (3, "s", "a", "a", "", 1), (3, "s", "a", "a", "", 1),
            (3, "s", "b", "B", "", 1), (4, "s", "", "", "", 1), (5, "s", "x" * 3_000_000, "x" * 3_000_000, "", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = merkle.verify(table, {"text": "delivered"}, COLUMNS, fanout=2).collect()
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in found) == [
        (0, False), (0, True), (3, False), (3, True), (3, True), (4, True), (5, True)]
    assert len({r["root"] for r in found}) == 1
    assert merkle.verify(table.limit(0), {"text": "delivered"}, COLUMNS).collect() == []
