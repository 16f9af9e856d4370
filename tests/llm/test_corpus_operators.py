"""Text corpus operators against brute force, the tokenizer library and held-out labels, on small made-up tables."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apflow.llm import bpe, fingerprints, language, mixing, quality, rules, simhash, substrings, toxicity
from apflow.llm.gru import ByteGru, to_matrix
from apflow.llm.queries import tokenizer_file
from apflow.llm.token_counts import SplitMachine, TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, block int, row string, ids string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", autouse=True)
def importable(spark):
    """Let Python workers import the package from wherever the tests run."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def make_rows():
    """Made-up texts: nulls, blanks, a very long text, exact and near copies, shared passages, repeated rows."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "Haus", "été", "naïve", "x1", "don't", "'re", "漢字", "🙂", "a,b", "<|endoftext|>", "é", "9"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "s", "ing"]) for _ in range(n))
    passage, copy = say(60), say(120)
    texts = [None, "", " \n\t ", "one", "two words", copy, copy, copy + " end", say(20_000), " ", "a\n\na\na b\n"]
    texts += [f"{say(rng.randrange(1, 80))}\n{passage}  {say(rng.randrange(1, 40))}" for _ in range(12)]
    rows = [(i * 7, t, "en" if i % 3 else None, "hot" if i % 2 else None, i, "r", None) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, copy, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes(docs, rows, none):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = bpe.decode(bpe.encode(docs, path), path).collect()
    want = []
    for row in rows:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids
        want.append((row[0], ids, library.decode(ids, skip_special_tokens=False)))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert bpe.decode(bpe.encode(none, path), path).count() == 0


def test_decoding_leaves_out_unknown_ids(spark):
    encoded = spark.createDataFrame([([0, None, 10**6, 1],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in bpe.decode(encoded, tokenizer_file("word_bpe_49k.json")).collect()] == ['! "', "", ""]


def test_token_counts_equal_the_library(docs, rows, none):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    assert sorted(r.n_tokens for r in count_tokens(docs, path).collect()) == sorted(len(library.encode(r[1] or "").ids) for r in rows)
    assert count_tokens(none, path).count() == 0
    rng = random.Random(1)
    signs = ["'", "s", "re", "r", "v", "e", "ll", "l", " ", "  ", "\n", "\t", "B", "é", "9", "²", "_", ",", "<|endoftext|>", "　", "\0", "漢", "ing"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    assert TokenCounter(path).counts(texts) == [len(e.ids) for e in library.encode_batch(texts)]


def test_prefix_scan_composes_chunk_maps():
    maps = np.random.default_rng(0).integers(0, 10, (10, 37)).astype(np.uint8)
    scanned, state = SplitMachine.scan(maps), np.arange(10)
    for i in range(maps.shape[1]):
        state = maps[state, i]
        assert (scanned[:, i] == state).all()


def test_repeated_passages_are_cut_from_later_documents(docs, rows, none):
    window = 50
    first: dict[tuple[str, ...], int] = {}
    number = lambda row: -1 if row[0] is None else row[0]
    for row in sorted(rows, key=number):
        words = WORD.findall(row[1] or "")
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), number(row))
    want = collections.Counter()
    for row in rows:
        words = WORD.findall(row[1] or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < number(row):
                gone.update(range(i, i + window))
        want[(row[0], row[4], len(words), tuple(w for i, w in enumerate(words) if i not in gone))] += 1
    found = substrings.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "n_words", "removed"]
    assert collections.Counter((r.doc_id, r.block, r.n_words, tuple(WORD.findall(r.text or ""))) for r in found.collect()) == want
    assert substrings.remove_repeated_passages(none).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, none, monkeypatch):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for p in list(prints) for _ in range(3)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert len(found) == len(want)
    assert {tuple(sorted((r.a % 2**64, r.b % 2**64))) for r in found} == want
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert groups[35] == groups[42] == 35 and groups[0] == groups[7] == groups[14] == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and 42 not in {r.doc_id for r in kept.collect()}
    assert simhash.near_duplicates(none).count() == 0


def test_long_lists_give_the_same_pairs():
    base = np.arange(1 << 12, dtype=np.uint64)[::3]
    mask = simhash._mask((2, 3, 4, 5, 6))
    found = {(int(x), int(y)) for a, b in simhash._within_distance(base, mask, 3) for x, y in zip(a, b, strict=True)}
    assert found == {(int(a), int(b)) for a in base for b in base if a < b and int(a ^ b).bit_count() <= 3}


def test_counts_for_rules_equal_brute_force(docs, rows, none):
    want = []
    for row in rows:
        text = row[1] or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        want.append((len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)))
    judged = rules.judge(docs).collect()
    assert sorted(tuple(r[c] for c in rules.COUNTS) for r in judged) == sorted(want)
    assert all(0 <= r.p_good <= 1 for r in judged)
    assert rules.judge(none).count() == 0


def test_votes_that_agree_outweigh_one_that_does_not(spark):
    good, bad, noisy = [2, 5, 8], [0, 3, 8], [2, 5, 6]
    voted = spark.createDataFrame([(v,) for v in [good] * 80 + [bad] * 15 + [noisy] * 5], "votes array<int>")
    prior, on_good, on_bad = rules.estimate(voted, 3)
    assert 0.75 < prior < 0.95 and on_bad[0] > 0.5 > on_good[0]


def test_fingerprints_are_close_for_edited_texts(docs, rows, none):
    assert fingerprints.fingerprint_texts(none).count() == 0
    found = fingerprints.fingerprint_texts(docs).collect()
    assert len({r.fingerprint for r in found if r.text == found[5].text}) == 1
    texts = [r[1] for r in rows if r[1] and len(r[1]) > 300]
    for text, other in zip(texts, texts[1:], strict=False):
        edited = text[: len(text) * 3 // 4] + "  other end " * 3
        own, near, far = (fingerprints.digest(t.encode()) for t in (text, edited, "unlike " + other[::-1]))
        assert fingerprints.likeness(own, own) == 1
        assert 0 <= fingerprints.likeness(own, far) < fingerprints.likeness(own, near) <= 1


def test_mixing_keeps_expected_rates(spark, docs, none):
    table = mixing.poisson_table(F.lit(2.5))
    sums = spark.range(1).select(table.alias("s")).first().s
    assert sums[:3] == pytest.approx([0.0820850, 0.2872975, 0.5438131], abs=1e-6) and sums[-1] == pytest.approx(1)
    many = spark.range(20_000).selectExpr("id as doc_id", "'t' as text", "if(id % 4 = 0, 'small', 'large') as source")
    mixed = mixing.mix_sources(many, {"small": 1.0, "large": 1.0}, copy_col="copy")
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(10_000, rel=0.05) and sizes["large"] == pytest.approx(10_000, rel=0.05)
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    few = spark.createDataFrame([(i, "t", "tiny" if i < 3 else "rest") for i in range(12_000)], "doc_id long, text string, source string")
    copies = mixing.mix_sources(few, {"tiny": 1.0}).groupBy("doc_id").count().collect()
    assert len(copies) == 3 and all(abs(r["count"] - 4_000) < 400 for r in copies)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(none).count() == 0


def test_network_gradients_and_languages(spark, docs, none):
    network = ByteGru(3, 5)
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    x, y = to_matrix([b"ab", b"hello", b"q"], 6), np.array([0, 2, 1])
    _, found = network.gradients(x, y)
    for name, at in (("in_f", (97, 1)), ("re_b", (1, 1)), ("out_f", (0, 1))):
        sides = []
        for step in (1e-3, -2e-3):
            network.w[name][at] += step
            sides.append(network.gradients(x, y)[0])
        assert found[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-3, rel=1e-2, abs=1e-5)
        network.w[name][at] += 1e-3
    rows = [(f"{w} {w}{i} {v}", lang) for i in range(60) for lang, w, v in (("aa", "kaka", "tok"), ("bb", "süß", "zwölf"))]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("kakatok",), ("zwölf süß",), (None,), ("12 !",), ("",)], "text string")
    assert [r.lang_pred for r in language.predict_languages(asked, model).collect()] == ["aa", "bb", "und", "und", "und"]
    unlearned = language.learn_languages(none)
    assert {r.lang_pred for r in language.predict_languages(docs, unlearned).collect()} == {"und"}


def test_classifiers_tell_held_out_labels(spark, docs, none):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    known, held_out = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    scored = quality.score_quality(texts, known).join(held_out, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.93
    model = toxicity.learn_toxicity(texts, known)
    toxic = toxicity.score_toxicity(texts.select("doc_id", "text"), model).join(held_out, "doc_id").collect()
    caught = sum(r.score >= 0.3 and r.toxic == 1 for r in toxic)
    assert caught / sum(r.toxic for r in toxic) > 0.7
    assert caught / sum(r.score >= 0.3 for r in toxic) > 0.7
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    no_labels = labels.limit(0)
    assert quality.score_quality(docs, no_labels).count() == docs.count()
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, no_labels)).count() == 0


def test_many_small_blocks_give_the_same_result(docs, rows):
    """More blocks than are merged at once, so that words and windows are dealt twice."""
    path = tokenizer_file("word_bpe_49k.json")
    small, large = (bpe.encode(docs, path, decoded_col="decoded", block_bytes=b) for b in (500, 10**9))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, small.collect()), key=key) == sorted(map(tuple, large.collect()), key=key)
    cut = [substrings.remove_repeated_passages(docs, block_bytes=b).select("block", "text", "removed") for b in (500, 10**9)]
    assert collections.Counter(map(str, cut[0].collect())) == collections.Counter(map(str, cut[1].collect()))


def test_blocks_send_only_windows_that_others_may_hold():
    """Made-up texts without a common passage: blocks compare few marks and then send nothing."""
    texts = [" ".join(f"{name}{i}" for i in range(5_000)) for name in "ab"]
    blocks = [pa.table({"block": [i], "doc_id": [i], "text": [t]}) for i, t in enumerate([*texts, texts[0][-900:]])]

    def sent(blocks):
        asked = [substrings._ask_marks(50)(b).to_pylist() for b in blocks]
        shares = {r["share"] for a in asked for r in a}
        answers = [[] for _ in blocks]
        for share in shares:
            found = [(i, r["items"]) for i, a in enumerate(asked) for r in a if r["share"] == share]
            for (i, _), bits in zip(found, substrings._shared([x for _, x in found], None, 0), strict=True):
                answers[i].append({"share": share, "answer": bits})
        windows = [substrings._ask(50)(b, pa.Table.from_pylist(a)) for b, a in zip(blocks, answers, strict=True)]
        return [sum(len(substrings._unpacked(x)[0]) for x in w["items"].to_pylist()) for w in windows]

    assert sent(blocks[:2]) == [0, 0]
    first, other, copy = sent(blocks)
    assert other == 0 and 0 < copy <= first < 200


def test_windows_with_one_equal_hash_are_told_apart():
    """Made-up windows of two blocks whose first hashes collide; only those that also agree in the second are repeats."""
    first = np.array([5, 5, 9, 9 << 40], np.uint64)
    blocks = [substrings._packed(first, np.array(second, np.uint32)) for second in ([1, 2, 3, 4], [2, 7, 4, 4])]
    held = [np.unpackbits(np.frombuffer(x, np.uint8), count=4).tolist() for x in substrings._answer(blocks, None, 0)]
    assert held == [[0, 0, 0, 0], [1, 0, 0, 1]]


def test_column_names_may_hold_spaces_and_clash(spark):
    rows = [(1, "a b c", 1, {"x y": 1}), (2, "a b c", 2, {"x y": 2})]
    odd = spark.createDataFrame(rows, "doc_id long, text string, `_copy` int, `source id` struct<`x y`: int>")
    assert substrings.remove_repeated_passages(odd, window=2).columns == [*odd.columns, "n_words", "removed"]
    assert [r["_copy"] for r in simhash.keep_one_per_group(odd).collect()] == [1]


def test_a_language_made_of_copies_is_learned(spark):
    rows = [("kaka tok kakatok", "aa")] * 3_000 + [(f"süß zwölf {i} süßer", "bb") for i in range(500)]
    languages, words, labels = language.training_words(spark.createDataFrame(rows, "text string, lang string"), documents=20)
    assert languages == ["aa", "bb"] and sum(labels == 0) == 3 and 20 <= sum(labels == 1) <= 80
