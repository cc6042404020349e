"""Merkle manifests against trees built level by level from whole lists."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest
from tessera.llm.manifest import root_from, row_digest, with_witnesses, witness_digest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root, and per leaf its siblings level by level."""
    siblings, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, wider = [], []
        for k in range(0, len(nodes), 3):
            run, below = nodes[k : k + 3], spans[k : k + 3]
            for j, leaves in enumerate(below):
                for leaf in leaves:
                    siblings[leaf] += run[:j] + run[j + 1 :]
            up.append(digest(*run))
            wider.append(sum(below, []))
        nodes, spans = up, wider
    return nodes[0], siblings


def expected(rows):
    """(doc_id, text, source) rows to (doc_id, leaf, subroot, root, digest of the siblings)."""
    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for i, text, source in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, digest(part(i), part(source), part(text)), i))
    if not groups:
        return []
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    root, above = tree([built[s][0] for s in names])
    return sorted(
        ((i, leaf, built[s][0], root, digest(*own, *up)) for s, up in zip(names, above)
         for (_, _, leaf, i), own in zip(sorted(groups[s], key=lambda r: r[:3]), built[s][1])), key=repr,
    )


def built(docs):
    leaves = docs.withColumn("leaf", row_digest(["doc_id", "source", "text"]))
    proven = with_witnesses(leaves, "source", ["doc_id"], "leaf")
    assert proven.where(root_from("leaf", "witness") != F.col("root")).isEmpty()
    return sorted((tuple(r) for r in proven.select("doc_id", "leaf", "subroot", "root", witness_digest("witness")).collect()), key=repr)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_matches_plain_tree(make_docs, monkeypatch, levels):
    # Small blocks make trees of several storeys.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    draw = random.Random(levels)
    rows = [(i, f"text {i}", draw.choice(["a", "a", "a", "ä", "B", None])) for i in draw.sample(range(1000), 83)]
    rows += [(5000, None, "one"), (None, "x", "a"), (7, "", "a"), (7, "", "a"), (7, "x" * 10_000, "a")]
    assert built(make_docs(rows)) == expected(rows)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)], [(1, "a", "s"), (2, "b", "t")], [(i, "", "s") for i in range(27)]])
def test_small_tables(make_docs, rows):
    assert built(make_docs(rows)) == expected(rows)


def test_columns_may_be_called_anything(spark):
    rows = spark.createDataFrame([(i, "s", digest(str(i)), i) for i in range(5)], "tree long, source string, digest string, place int")
    got = with_witnesses(rows, "source", ["tree"], "digest")
    assert got.columns == ["tree", "source", "digest", "place", "witness", "subroot", "root"]
    assert got.where(root_from("digest", "witness") == F.col("root")).count() == 5


def test_a_changed_row_leads_elsewhere(make_docs):
    leaves = make_docs([(i, f"line\n{i}", "s") for i in range(10)]).withColumn("leaf", row_digest(["doc_id", "text"]))
    changed = leaves.withColumn("seen", row_digest(["doc_id", F.replace("text", F.lit("\n"), F.lit(""))]))
    proven = with_witnesses(changed, "source", ["doc_id"], "leaf")
    assert proven.where(root_from("seen", "witness") == F.col("root")).isEmpty()
