"""Document quality by weak supervision: rules vote, and what they agree on sets their weight.

Each rule looks at counts of a text and votes for or against it, or abstains.
Expectation-maximisation over the votes of the whole corpus estimates how often
each rule votes each way on good and on bad texts, and how common good texts
are.  A document is good when that is likelier than not given all its votes; no
rule decides alone.

Everything runs as DataFrame expressions.  The votes of all documents come down
to one row per combination of votes, at most ``3 ** rules``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
#: The counts that rules read, all long.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule: its name, when it votes against a text, and when it votes for it.
RULES = (
    ("symbols by word", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    ("symbols by character", "n_symbols > 0.05 * word_chars", "n_symbols <= 0.005 * word_chars"),
    ("repeated words", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    ("repeated lines", "n_dup_lines >= 3 and 50 * n_dup_lines > n_words", "n_dup_lines <= 1"),
    (
        "word length",
        "word_chars - n_symbols < 4 * n_words or word_chars > 10 * n_words",
        "word_chars - n_symbols between 4.5 * n_words and 7 * n_words",
    ),
    ("length", "n_words < 20", "n_words >= 100"),
)

#: Rounds of expectation-maximisation.
ROUNDS = 50
#: Votes against, abstentions and votes for that good and bad texts are assumed to get before any is seen.
FIRST_GOOD, FIRST_BAD = (1.0, 4.0, 15.0), (8.0, 4.0, 8.0)


def _repeated(words: Column) -> Column:
    """Whether each element ``hash``, ``at`` of a sorted array has a neighbour of the same hash; keeps those that do."""
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    return F.filter(words, lambda x, k: same(x, F.get(words, k + 1)) | same(x, F.get(words, k - 1)))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of every row's text.

    ``n_words``: runs without ASCII white space; ``word_chars``: their
    characters; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``:
    lines with a word that equal an earlier line; ``n_repeat_words``: words that
    lie in a window of three words found twice or more in the text.  A null
    text counts as empty.

    Windows are compared by a 64-bit hash.  Its upper half is packed with the
    window's place into one number, because plain numbers sort fast; only
    windows whose halves meet are compared in full.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"),
    )

    def window(at: Column) -> Column:
        return F.xxhash64(F.get("words", at), F.get("words", at + 1), F.get("words", at + 2))

    places = F.when(F.size("words") > 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    packed = split.withColumn(
        "packed", F.sort_array(F.transform(places, lambda at: F.shiftleft(window(at), 31).bitwiseOR(at)))
    )
    meets = lambda x, y: F.coalesce(F.shiftrightunsigned(x.bitwiseXOR(y), 31) == 0, F.lit(False))
    maybe = packed.withColumn(
        "maybe",
        F.filter("packed", lambda x, k: meets(x, F.get("packed", k + 1)) | meets(x, F.get("packed", k - 1))),
    )
    place = lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    full = maybe.withColumn(
        "full", F.sort_array(F.transform("maybe", lambda x: F.struct(window(place(x)).alias("hash"), place(x).alias("at"))))
    )
    covered = F.aggregate(
        F.sort_array(_repeated(F.col("full"))["at"]),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"],
    )
    return full.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def votes(rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """One number per rule: ``3 * rule`` for a vote against, one more to abstain, two more for a vote for the text."""
    return F.array(
        *[
            F.when(F.expr(against), 3 * i).when(F.expr(in_favour), 3 * i + 2).otherwise(3 * i + 1)
            for i, (_, against, in_favour) in enumerate(rules)
        ]
    )


def _log_odds(found: Column, prior: Column, good: Column, bad: Column) -> Column:
    """Log odds that a text with these votes is good."""
    start = F.log(prior) - F.log(1 - prior)
    return F.aggregate(found, start, lambda s, v: s + F.log(F.get(good, v)) - F.log(F.get(bad, v)))


def _shares(patterns: Column, weight, first: Sequence[float], n_rules: int) -> Column:
    """How often each vote is cast on texts counted with a weight, by rule."""

    def count(vote: Column) -> Column:
        seen = F.aggregate(
            patterns,
            F.lit(0.0),
            lambda s, p: s + F.when(F.array_contains(p["votes"], vote), weight(p)).otherwise(F.lit(0.0)),
        )
        return seen + F.get(F.array(*map(F.lit, first)), vote % 3)

    total = F.aggregate(patterns, F.lit(float(sum(first))), lambda s, p: s + weight(p))
    return F.transform(F.sequence(F.lit(0), F.lit(3 * n_rules - 1)), lambda v: count(v) / total)


def estimate(voted: DataFrame, n_rules: int = len(RULES)) -> tuple[float, list[float], list[float]]:
    """The share of good texts, and how often each vote falls on good and on bad texts.

    ``voted`` has a column ``votes``.  An empty table gives the assumptions that the estimate starts from.
    """
    counted = voted.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    patterns = counted.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    spread = lambda first: F.array(*[F.lit(x / sum(first)) for x in first] * n_rules)

    def improve(state: Column, _: Column) -> Column:
        good_share = lambda p: 1 / (1 + F.exp(-_log_odds(p["votes"], state["prior"], state["good"], state["bad"])))
        judged = F.transform(
            "patterns", lambda p: F.struct(p["votes"].alias("votes"), p["n"].alias("n"), (p["n"] * good_share(p)).alias("good"))
        )
        return _next(judged)

    def _next(judged: Column) -> Column:
        # One element, so that the judged patterns are computed once and then read by name.
        held = F.transform(
            F.array(judged),
            lambda found: F.struct(
                (
                    (F.aggregate(found, F.lit(1.0), lambda s, p: s + p["good"]))
                    / F.aggregate(found, F.lit(2.0), lambda s, p: s + p["n"])
                ).alias("prior"),
                _shares(found, lambda p: p["good"], FIRST_GOOD, n_rules).alias("good"),
                _shares(found, lambda p: p["n"] - p["good"], FIRST_BAD, n_rules).alias("bad"),
            ),
        )
        return F.get(held, F.lit(0))

    start = F.struct(F.lit(0.5).alias("prior"), spread(FIRST_GOOD).alias("good"), spread(FIRST_BAD).alias("bad"))
    found = patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, improve).alias("m")).first().m
    return found.prior, list(found.good), list(found.bad)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the counts, and ``p_good`` (0 to 1) of every row.

    The counts are checkpointed, so that texts are read once.
    """
    voted = text_counts(docs, id_col, text_col).withColumn("votes", votes()).checkpoint()
    prior, good, bad = estimate(voted)
    literal = lambda values: F.array(*map(F.lit, values))
    odds = _log_odds(F.col("votes"), F.lit(prior), literal(good), literal(bad))
    return voted.select("doc_id", *COUNTS, (1 / (1 + F.exp(-odds))).alias("p_good"))
