"""Merkle manifests and hard negatives against plain Python, on odd rows."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from canopy.llm.hard_negatives import mine_hard_negatives
from canopy.llm.merkle import leaf_digest, prove_rows, verify_rows

LEAVES = "part string, id bigint, leaf string, now string, place string, proof int"


def digest(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][k : k + 2]) for k in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, at):
    out = []
    for level in tree[:-1]:
        out.append(level[at ^ 1] if at ^ 1 < len(level) else None)
        at //= 2
    return out


def test_proofs_equal_a_plain_tree(spark):
    rng = random.Random(2)
    # Dense, sparse and negative ids; parts of one leaf, of an odd number and of more than one block.
    ids = {None: [7], "": [5, -5, 2**40], "b": list(range(700)), "é": rng.sample(range(-(10**12), 10**12), 301), "a": [1, 2]}
    leaves = {(part, k): digest(str(part), str(k)) for part, own in ids.items() for k in own}
    rows = [(part, k, leaf, leaf if k % 5 else digest("changed"), "clash", 1) for (part, k), leaf in leaves.items()]
    rng.shuffle(rows)
    order = sorted(ids, key=lambda p: (p is not None, (p or "").encode()))
    trees = {part: levels([leaves[part, k] for k in sorted(ids[part])]) for part in order}
    top = levels([trees[part][-1][0] for part in order])

    table = spark.createDataFrame(rows, LEAVES).repartition(4)
    proven = {(r.part, r.id): r for r in prove_rows(table).collect()}
    assert len(proven) == len(rows)
    for nth, part in enumerate(order):
        for at, k in enumerate(sorted(ids[part])):
            r = proven[part, k]
            assert (r.place, r.proof.place, r.proof.subroot, r.proof.root) == ("clash", at, trees[part][-1][0], top[-1][0])
            assert [s.digest for s in r.proof.siblings] == siblings(trees[part], at) + siblings(top, nth)

    for r in verify_rows(table).collect():
        assert r.verified == (r.id % 5 != 0)
        assert r.root == top[-1][0]


def test_rows_outside_the_tree_and_repeated_ids(spark):
    a, b, c = sorted(digest(x) for x in "abc")
    rows = [("p", 1, a, a), ("p", 1, a, a), ("p", 1, b, b), ("p", 2, c, c), ("p", None, a, a), ("p", 3, None, None)]
    found = verify_rows(spark.createDataFrame(rows, "part string, id bigint, leaf string, now string"))
    assert found.count() == 6
    assert {(r.id, r.leaf, r.verified) for r in found.collect()} == {(1, a, True), (1, b, False), (2, c, True), (None, a, False), (3, None, False)}
    assert {r.root for r in found.where("verified").collect()} == {digest(a, c)}


def test_one_leaf_and_empty_table(spark):
    one = prove_rows(spark.createDataFrame([("p", 1, digest("a"))], "part string, id bigint, leaf string")).first()
    assert (one.proof.root, one.proof.siblings) == (digest("a"), [])
    assert prove_rows(spark.createDataFrame([], LEAVES)).collect() == []


def test_leaf_inputs_are_framed(spark):
    row = spark.createDataFrame([("é", None, 3)], "a string, b string, c int")
    assert row.select(leaf_digest(*map(F.col, "abc"))).first()[0] == digest("2:é-1:3")


VECTORS = "vec_id bigint, embedding array<float>, label int, score string, vector int"


def plain_negatives(rows):
    """All scores of all pairs, sorted."""
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for anchor, (label, own) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), k) for k, (_, v) in usable.items() if len(v) == len(own))
        for best, positive in [s for s in scores if usable[s[1]][0] == label and s[1] != anchor][:5]:
            fits = [s for s in scores if usable[s[1]][0] != label and 30 * -best <= 100 * -s[0] <= 90 * -best]
            out |= {(anchor, positive, rank + 1, k, -best, -s) for rank, (s, k) in enumerate(fits[:10])}
    return out


@pytest.mark.parametrize("kind", ["ties", "spread", "large"])
def test_negatives_equal_all_pairs(spark, kind):
    rng = random.Random(kind)
    draw = {"ties": lambda: rng.choice([0.0, 0.5, 1.0]), "spread": lambda: rng.gauss(0, 1), "large": lambda: float(rng.randrange(-(2**20), 2**20))}[kind]
    rows = [(k, [draw() for _ in range(6)], rng.randrange(3)) for k in range(400)]
    rows += [(400, [0.0] * 6, 1), (401, None, 1), (402, [1.0] * 6, None), (403, [None] + [1.0] * 5, 0), (404, [math.nan] * 6, 0)]
    rows += [(405, [math.inf] * 6, 0), (410, [1.0, 2.0], 0), (411, [1.0, 1.0], 0), (412, [0.5, 0.5], 1), (420, [], 0), rows[0], rows[10]]
    found = mine_hard_negatives(spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTORS).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows))


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).collect() == []
