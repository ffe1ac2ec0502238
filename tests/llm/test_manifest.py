"""The manifest against a tree built in plain Python. All records are made up for the tests."""

from hashlib import sha256

from clickstream.llm.merkle import BLOCK_LEAVES, places, proved, record_digest
from pyspark.sql import functions as F


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def beside(levels, number):
    for nodes in levels[:-1]:
        run = number - number % 16
        yield "".join(nodes[run:number]), "".join(nodes[number + 1 : run + 16])
        number //= 16


def expected(records):
    parts = {}
    for part, key, leaf, claimed in sorted(records, key=lambda r: (r[1] is not None, r[1], r[2])):
        parts.setdefault(part, []).append((key, leaf, claimed))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: tree([leaf for _, leaf, _ in parts[name]]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    for place, name in enumerate(names):
        for number, (key, leaf, claimed) in enumerate(parts[name]):
            steps = [*beside(trees[name], number), *beside(top, place)]
            node = claimed or leaf
            for left, right in steps:
                node = digest(left + node + right)
            proof = digest("".join(left + right for left, right in steps))
            yield key, leaf, trees[name][-1][0], top[-1][0], proof, node, node == top[-1][0]


def check(spark, records):
    frame = spark.createDataFrame([(*r, "other") for r in records], "part string, key long, leaf string, claimed string, tree string")
    found = sorted(map(tuple, proved(frame).collect()), key=str)
    assert found == sorted(expected(records), key=str)


def test_proofs_of_many_parts(spark):
    """More parts than a run holds, from one record to several runs, without a name, repeated, tampered with."""
    records = [(None, 3, digest("x"), None), ("", 4, digest("y"), digest("z")), ("é", None, digest("w"), None)]
    records += [(f"p{i % 19}", i, digest(f"{i}"), digest("changed") if i % 7 == 0 else None) for i in range(400) if i % 19 or i < 40]
    records += [("p1", 500, digest("again"), None)] * 3
    check(spark, records)


def test_parts_larger_than_a_block(spark):
    records = [("large", i, digest(f"{i}"), digest("changed") if i % 999 == 0 else None) for i in range(2 * BLOCK_LEAVES + 5)]
    check(spark, [*records, ("small", 1, digest("x"), None)])


def test_a_single_record_and_none(spark):
    check(spark, [("only", 1, digest("x"), None)])
    empty = spark.createDataFrame([], "part string, key long, leaf string, claimed string")
    assert proved(empty).collect() == []


def test_record_digests_tell_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("", "c"), ("é", None)]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(record_digest(F.col("a"), F.col("b"))).collect()]
    framed = ["".join("-" if v is None else f"{len(v.encode())}:{v}" for v in row) for row in rows]
    assert found == [digest(text) for text in framed] and len(set(found)) == len(rows)


def test_every_node_has_a_place_and_runs_lie_with_their_parent():
    for levels in range(1, 5):
        used = sorted(p for level in places(levels) for p in level.tolist())
        assert used == list(range(len(used)))
    *_, parents, leaves = places(4)
    assert leaves[32:48].tolist() == list(range(parents[2] + 1, parents[2] + 17))
