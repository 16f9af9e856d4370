"""The Merkle tree against one built in plain Python, on small made-up tables."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from apflow.llm import merkle

SCHEMA = "id long, lang string, text string, place int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_over(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def climb(levels: list[list[str]], i: int, folded: str, proof: list[str]) -> str:
    for level in levels[:-1]:
        run = level[i // 8 * 8 : i // 8 * 8 + 8]
        at = i % 8
        proof += run[:at] + run[at + 1 :]
        folded, i = digest(*run[:at], folded, *run[at + 1 :]), i // 8
    return folded


def brute(rows, change) -> Counter:
    groups: dict = {}
    for id_, lang, text, _ in rows:
        groups.setdefault(lang, []).append((id_ is not None, id_ or 0, leaf(id_, text), leaf(id_, change(text)), id_))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels_over([r[2] for r in sorted(groups[g])]) for g in order]
    top = levels_over([t[-1][0] for t in trees])
    found = Counter()
    for n, g in enumerate(order):
        for i, (_, _, own, changed, id_) in enumerate(sorted(groups[g])):
            proof: list[str] = []
            folded = climb(top, n, climb(trees[n], i, changed, proof), proof)
            found[(id_, own, trees[n][-1][0], top[-1][0], "".join(proof), folded, folded == top[-1][0])] += 1
    return found


def prove(df) -> Counter:
    rows = df.select("id", "lang", "place", merkle.row_digest(F.col("id"), F.col("text")).alias("h"),
                     merkle.row_digest(F.col("id"), F.replace("text", F.lit("x"), F.lit("y"))).alias("p"))
    return Counter(map(tuple, merkle.prove(merkle.build(rows, "id", "h", "lang", "p"), "id").collect()))


ODD = [(None, None, None, 0), (None, "de", "x", 0), (3, "de", "", 0), (3, "de", "", 0), (3, "de", "x", 1), (-1, "it's", "é x", 2), (7, "", "z" * 70_000, 3)]


@pytest.mark.parametrize(
    "rows",
    [
        ODD + [(i, ["en", "de", "fr"][i % 3 if i < 60 else 0], f"text {i % 7 and 'x'}", i) for i in range(700)],
        [(i, str(i), "x", 0) for i in range(9)],
        [(1, "en", "x", 0)],
        [(i, "en", "x", 0) for i in range(9)],
    ],
)
def test_proofs_equal_a_tree_in_plain_python(spark, rows):
    assert prove(spark.createDataFrame(rows, SCHEMA)) == brute(rows, lambda t: t and t.replace("x", "y"))


def test_an_empty_table_has_no_root(spark):
    assert not prove(spark.createDataFrame([], SCHEMA))


def test_a_climb_may_pass_the_sessions_limit_of_rows(spark):
    spark.conf.set("spark.sql.cteRecursionRowLimit", "50")
    try:
        assert prove(spark.createDataFrame([(i, "en", "a", 0) for i in range(900)], SCHEMA)).total() == 900
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
