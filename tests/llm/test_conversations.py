"""Conversation repair against a search over all edits, on made-up turns with deliberate faults."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from apflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int"
LEADS_TO = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def search(rows) -> tuple[int, str]:
    """Least cost, then first audit by alphabet, over all edits of (role initial, fault) rows."""

    @lru_cache(None)
    def best(i, state, inserted):
        found = [(0, "")] if i == len(rows) and state in ("", "a") else []
        makes = [LEADS_TO[state, r] for r in "ua" if (state, r) in LEADS_TO]
        if inserted < 4:
            found += [(cost + 5, "I" + audit) for to in makes for cost, audit in [best(i, to, inserted + 1)]]
        if i < len(rows):
            initial, fault = rows[i]
            steps = [("D", 2, state)]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                steps += [("R", 1 + more, to) for to in makes]
                steps += [("K", more, LEADS_TO[state, initial])] if (state, initial) in LEADS_TO else []
            found += [(cost + c, edit + audit) for edit, c, to in steps for cost, audit in [best(i + 1, to, 0)]]
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(1)
    for repeat in (1, 1, 4) * 400:
        rows = [(rng.choice("suaux"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(9))]
        rows = tuple(r for r in rows for _ in range(rng.randrange(1, repeat + 1)))
        runs = [(symbol, len(list(same))) for symbol, same in groupby(rows)]
        assert conversations.cheapest_edits(runs) == search(rows), rows


def test_long_runs_are_advanced_by_powers():
    cost, audit = conversations.cheapest_edits([(("u", None), 100_001), (("a", None), 1)])
    assert cost == 50_000 and len(audit) == 100_002 and set(audit) == {"K", "R"} and audit.endswith("KK")


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 2, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Really?"),
        (2, None, "user", "Hello."), (2, 5, "user", "Hello."), (2, 9, "assistant", "I was cut"), (2, 5, "user", "Hello."),
        (3, 0, "assistant", " \t\n"), (3, 0, None, "Who is there?"), (3, 3, "assistant", "Me." + "\n" * 70_000),
        (4, 1, "user", None), (None, 1, "user", "Ah!"), (None, None, "assistant", "Oh!"),
    ]
    df = spark.createDataFrame([(*t, 0) for t in turns], SCHEMA)
    faults = conversations.find_faults(df).cache()
    assert {r.conv_id: tuple(r)[1:] for r in faults.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 2, 1, 2, 8, "DDDD"),
        3: (2, 1, 0, 0, 2, 3, "RDK"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "RR"),
    }
    repaired = conversations.repair(df, faults)
    texts: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id or 0, r.place)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["system:Be kind.", "user:Really?", "assistant:Yes."]
    assert texts[3] == ["user:Who is there?", "assistant:Me." + "\n" * 70_000]
    assert texts[None] == ["user:Oh!", "assistant:Ah!"] and set(texts) == {1, 3, None}
    digests = {r.conv_id: r.sha256 for r in conversations.transcript_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_random_conversations_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ["One.", "Two?", "Three", "", " ", "Four!\n", "Five. "]
    turns = [(c, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts)) for c in range(80) for _ in range(c % 9)]
    found = {r.conv_id: r for r in conversations.find_faults(spark.createDataFrame([(*t, 0) for t in turns], SCHEMA)).collect()}
    assert set(found) == {t[0] for t in turns}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2], hashlib.sha256(t[3].encode()).digest())
    for c, row in found.items():
        rows = sorted((t for t in turns if t[0] == c), key=order)
        faults, seen = [], set()
        for _, _, role, text in rows:
            plain = re.sub(r"[\x20\x09-\x0D]", "", text)
            faults.append("blank" if not plain else "duplicate" if (role, text) in seen else None if plain[-1] in ".!?" else "truncated")
            seen.add((role, text))
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        assert (row.cost, row.audit) == search(tuple((r[2][0], f) for r, f in zip(rows, faults, strict=True)))


def test_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    faults = conversations.find_faults(none)
    assert conversations.transcript_digests(conversations.repair(none, faults)).count() == 0
