"""Merkle manifests against a plain recursion over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm.manifest import LEAF_FIELDS, fold, leaf_hash, merkle_proofs, proof_hash

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in LEAF_FIELDS])


def tree(nodes):
    """The last node, and each node's siblings from its own level up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for mine, at in zip(siblings, places):
            first = at - at % 3
            mine += [n for i, n in enumerate(nodes[first : first + 3], first) if i != at]
        places = [at // 3 for at in places]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, "web", "en" if i % 2 else None, i * 3, f"text {i}\n") for i in range(300)]
    made += [(i, f"s{i % 90}", "de", None, None if i % 5 else "") for i in range(300, 420)]
    made += [(i, None, "fr", -1, "ünï\n\n") for i in range(420, 424)] + [(999, "", None, None, None)]
    return spark.createDataFrame(made[::-1], SCHEMA)


def test_proofs_equal_plain_recursion(spark, rows):
    groups = {}
    for row in sorted(rows.collect(), key=lambda r: r.doc_id):
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf_of(r) for r in groups[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    expected = {row.doc_id: (leaf_of(row), trees[name][0], root, digest(*mine, *above[i]), root)
                for i, name in enumerate(names) for row, mine in zip(groups[name], trees[name][1])}

    proofs = merkle_proofs(rows.select("*", leaf_hash(LEAF_FIELDS).alias("leaf")))
    found = proofs.select("doc_id", "leaf", "subroot", "root", proof_hash("proof"), fold("leaf", "proof")).collect()
    assert len(found) == len(expected)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_a_changed_text_does_not_lead_to_the_root(rows):
    changed = F.replace("text", F.lit("\n"), F.lit(""))
    leaves = rows.select("doc_id", "source", "text", leaf_hash(LEAF_FIELDS).alias("leaf"),
                         leaf_hash([*LEAF_FIELDS[:-1], changed]).alias("received"))
    found = merkle_proofs(leaves).select("text", (fold("received", "proof") == F.col("root")).alias("same")).collect()
    assert all(r.same == ("\n" not in (r.text or "")) for r in found)


def test_repeated_rows_null_ids_and_clashing_names(spark):
    made = [(None, "a", 1, "x"), (None, "a", 1, "x"), (5, "a", 2, "y"), (5, "a", 2, "y"), (5, "a", 3, "z")]
    clashing = spark.createDataFrame(made, "doc_id bigint, source string, `group` int, node string").withColumns(
        {"leaf": leaf_hash(["doc_id", "group"]), "root": F.lit("old")})
    found = merkle_proofs(clashing)
    assert found.columns == ["doc_id", "source", "group", "node", "leaf", "subroot", "root", "proof"]
    rows = found.select("group", "node", (fold("leaf", "proof") == F.col("root")).alias("same")).collect()
    assert sorted((r.group, r.node) for r in rows) == [(1, "x"), (1, "x"), (2, "y"), (2, "y"), (3, "z")]
    assert all(r.same for r in rows)


def test_no_rows_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", leaf_hash(LEAF_FIELDS))
    assert merkle_proofs(empty).count() == 0


def test_a_lone_leaf_is_the_root(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x")], SCHEMA).withColumn("leaf", leaf_hash(LEAF_FIELDS))
    row = merkle_proofs(one).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
