"""The Merkle manifest against one built in plain Python.  All rows are made up for the tests."""

from hashlib import sha256

import pytest

from wqflow.llm import manifest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, size string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def root_and_ways(nodes):
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, places):
            way.append((nodes[at // 3 * 3:at], nodes[at + 1:at // 3 * 3 + 3]))
        places = [at // 3 for at in places]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows, seen):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        sources.setdefault(row[1], []).append(row)
    trees = [(rows, *root_and_ways([leaf(r, r[4]) for r in rows]))
             for _, rows in sorted(sources.items(), key=lambda s: (s[0] is not None, (s[0] or "").encode()))]
    root, above = root_and_ways([subroot for _, subroot, _ in trees])
    out = []
    for (rows, subroot, ways), way in zip(trees, above):
        for row, own in zip(rows, ways):
            folded = leaf(row, seen(row[4]))
            for before, after in own + way:
                folded = digest(*before, folded, *after)
            proof = digest(*(x for before, after in own + way for x in before + after))
            out.append((row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("height", [1, 2, 6])
def test_manifest_matches_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "WIDTH", 3**height)
    rows = [(i, "b", "en", 3, f"é {i}\n") for i in range(100)] + [(i, f"s{i}", None, None, None) for i in range(200, 220)]
    rows += [(300, None, "", 0, ""), (301, "é", "en", 9, "long " * 100_000), (302, "", "en", 1, "x\n"), (302, "", "en", 1, "x\n"),
             (302, "", "en", 1, "y"), (None, "", None, 1, "z")]
    documents = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    leaves = manifest.placed_leaves(documents, F.translate("text", "\n", ""))
    got = sorted((tuple(r) for r in manifest.prove(leaves, manifest.build_manifest(leaves)).collect()), key=repr)
    assert got == expected(rows, lambda text: text and text.replace("\n", ""))


def test_some_documents_and_none(spark):
    documents = spark.createDataFrame([(i, "a", "en", 1, str(i), "x", "y") for i in range(2000)], SCHEMA)
    leaves = manifest.placed_leaves(documents, F.col("text"))
    some = manifest.prove(leaves.where("doc_id = 5"), manifest.build_manifest(leaves)).collect()
    assert [(r.doc_id, r.verified) for r in some] == [(5, True)]
    none = manifest.placed_leaves(documents.limit(0), F.col("text"))
    assert manifest.prove(none, manifest.build_manifest(none)).count() == 0


@pytest.mark.parametrize("levels", range(1, 8))
def test_every_node_has_an_address_and_halves_lie_together(levels):
    places = {(d, i): manifest.address(levels, d, i) for d in range(levels) for i in range(3**d)}
    assert sorted(places.values()) == list(range(manifest.nodes_in(levels)))
    upper = levels // 2
    assert {a for (d, _), a in places.items() if d < upper} == set(range(manifest.nodes_in(upper)))
