"""Personal data in texts, found by patterns and by labelers that no one had to train by hand.

Four strict patterns (mail address, IP address, payment card, phone number) always count. Looser candidates
(keys and tokens, national ids and local phone numbers) are judged by weak supervision:

1. Three labelers vote for or against every candidate, or abstain: its form, a gazetteer of known beginnings and
   endings, and the words ahead of it.
2. Expectation-maximisation over the counts of equal votes estimates how reliable each labeler is, and from that
   how likely each combination of votes is to be personal data.
3. A logistic model learns those estimates from the span's make-up and the words around it, on a sample of bounded
   size, and decides. So it can take a candidate on which no labeler has a view.

All row work is in Spark's own functions. What reaches the driver are counts of vote combinations, of which there are
at most ``len(KINDS) * 27``, and the model's weights.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.connected import saved
from cohortkit.session import run_folder

#: Strict kinds first; spans that start together are listed in this order.
KINDS = ("email", "ip", "card", "phone", "secret", "id")
STRICT = 4
LOCAL = "[A-Za-z0-9._%+-]"
# Runs are taken whole (``++``) and only from their start, so a long run without a match costs one pass.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
    "id": r"(?<![0-9.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4})(?![0-9-])",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# What a gazetteer knows of each kind: common endings of addresses, card issuers, country codes, key prefixes.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|it|uk|cat)$",
    "ip": r"^(?!10\.|127\.|192\.168\.|0\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:AKIA|ASIA|ghp_|gho_|glpat-|sk-|sk_|pk_|xox|eyJ|AIza)",
    "id": r"^(?!000|666)[0-8(]",
}
CUES = r"(?i)\b(?:e-?mail|mail|phone|tel|call|fax|mobile|ip|host|card|visa|account|iban|token|key|secret|password|passwd|pwd|ssn|social security|passport|contact)\b[^A-Za-z0-9]*(?:is|no|number)?[^A-Za-z0-9]*$"
OTHER_CUES = r"(?i)\b(?:version|order|invoice|isbn|page|section|figure|table|commit|sha|md5|checksum|hash|http|https|www|file|path)\b[^A-Za-z0-9]*$"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    backwards = F.reverse(digits)
    value = lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda s, i: s + F.when(value(i) > 9, value(i) - 9).otherwise(value(i)))
    return total % 10 == 0


def _counts(kind: str, hit: Column) -> Column:
    """Does a match of a pattern count?"""
    n = F.length(_digits(hit))
    tests = {
        "ip": hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "phone": n.between(9, 15),
        "card": F.when(n.between(12, 19), _luhn(_digits(hit))).otherwise(False),
    }
    return tests.get(kind, F.lit(True))


#: Items whose results are gathered at once: appending to an array copies it, so long ones are built from blocks.
BLOCK = 256
SPAN = "struct<start: int, stop: int, kind: int, hit: string, before: string, after: string>"


def _in_turn(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """All that ``step`` makes of the items in turn, as an array of ``made``.

    ``step`` takes a place in the text and an item, and returns the next place and an array. The time it takes grows
    with the number of items, not its square.
    """
    none = lambda kind: F.expr(f"cast(array() as array<{kind}>)")

    def add(done: Column, item: Column) -> Column:
        at, new = step(done["at"], item)
        return F.struct(at.alias("at"), F.concat(done["made"], new).alias("made"))

    def add_block(done: Column, block: Column) -> Column:
        own = F.aggregate(block, F.struct(done["at"].alias("at"), none(made).alias("made")), add)
        both = F.transform(F.array(own), lambda o: F.struct(o["at"].alias("at"), F.concat(done["made"], F.array(o["made"])).alias("made")))
        return F.element_at(both, 1)

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(items, i, F.lit(BLOCK)))
    start = F.struct(F.lit(0).alias("at"), none(f"array<{made}>").alias("made"))
    return F.flatten(F.aggregate(blocks, start, add_block)["made"])


def _placed(text: Column, kind: str, hits: Column) -> Column:
    """The matches that count, with their places: what stands between matches is as long as the parts that ``split`` leaves."""
    gaps = F.split(text, PATTERNS[kind], -1)
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        span = F.struct(start.alias("start"), (start + F.length(x["hit"])).alias("stop"), F.lit(KINDS.index(kind)).alias("kind"),
                        x["hit"].alias("hit"), F.right(x["gap"], F.lit(30)).alias("before"), F.left(x["after"], F.lit(20)).alias("after"))
        return start + F.length(x["hit"]), F.when(_counts(kind, x["hit"]), F.array(span)).otherwise(none)

    around = F.transform(F.array(gaps), lambda g: F.transform(hits, lambda h, i: F.struct(F.get(g, i).alias("gap"), h.alias("hit"), F.get(g, i + 1).alias("after"))))
    return F.when(F.size(hits) > 0, _in_turn(F.element_at(around, 1), step, SPAN)).otherwise(none)


def _vote(yes: Column, no: Column) -> Column:
    """2 for, 0 against, 1 without a view."""
    return F.when(no, 0).when(yes, 2).otherwise(1)


def _votes(span: Column) -> Column:
    """One number for a span's kind and the three votes on it."""
    hit, kind, before = span["hit"], span["kind"], span["before"]
    per_kind = lambda test: reduce(lambda rest, i: F.when(kind == i, test(KINDS[i])).otherwise(rest), range(len(KINDS)), F.lit(False))
    mixed = hit.rlike("[0-9]") & hit.rlike("[A-Za-z]") & (F.length(_digits(hit)) * 5 >= F.length(hit))
    form = per_kind(lambda k: mixed if k == "secret" else hit.rlike(KNOWN["id"]) if k == "id" else F.lit(True))
    known = per_kind(lambda k: hit.rlike(KNOWN[k]))
    votes = [_vote(form, ~form), _vote(known, F.lit(False)), _vote(before.rlike(CUES), before.rlike(OTHER_CUES))]
    return reduce(lambda code, v: code * 3 + v, votes, kind)


def _make_up(span: Column) -> Column:
    """What the classifier sees of a span: its shape, its beginning, and the words next to it."""
    hit, kind = span["hit"], span["kind"].cast("string")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(hit, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    word = lambda side, pattern: F.lower(F.regexp_extract(span[side], pattern, 1))
    share = F.floor(F.length(_digits(hit)) * 5 / F.length(hit)).cast("string")
    named = {
        "kind": kind, "shape": F.concat(kind, F.left(shape, F.lit(12))), "changes": F.least(F.length(shape), F.lit(20)).cast("string"),
        "start": F.left(hit, F.lit(3)), "digits": F.concat(kind, share), "length": F.concat(kind, F.floor(F.length(hit) / 8).cast("string")),
        "before": word("before", r"([\p{L}]+)[^\p{L}]*$"), "sign": F.right(F.rtrim(span["before"]), F.lit(1)), "after": word("after", r"^[^\p{L}]*([\p{L}]+)"),
    }
    return F.array(*(F.concat(F.lit(f"{name}="), value) for name, value in named.items()))


def parts_of(code: int) -> tuple[int, tuple[int, int, int]]:
    """Kind and votes of a number made by ``_votes``."""
    code, c = divmod(code, 3)
    code, b = divmod(code, 3)
    kind, a = divmod(code, 3)
    return kind, (a, b, c)


def reliabilities(counts: dict[int, int], passes: int = 50) -> dict[int, float]:
    """Chance of personal data for each combination of votes, by expectation-maximisation over the labelers' votes.

    A labeler without a view says nothing either way. Labelers start as right four times in five, and each keeps
    that as 20 made-up observations, so a handful of candidates can't turn their meaning round.
    """
    start = {True: 0.8, False: 0.2}  # how often a labeler votes for a candidate that is one, or isn't
    table, prior = [start] * 3, {k: 0.5 for k in range(len(KINDS))}
    chance: dict[int, float] = {}
    for _ in range(passes):
        for code in counts:
            kind, votes = parts_of(code)
            yes, no = prior[kind], 1 - prior[kind]
            for by, vote in zip(table, votes):
                if vote != 1:
                    yes, no = (yes * by[True], no * by[False]) if vote else (yes * (1 - by[True]), no * (1 - by[False]))
            chance[code] = yes / (yes + no)
        votes_for = [{side: [20 * p, 20.0] for side, p in start.items()} for _ in range(3)]
        sums = {k: [10.0, 20.0] for k in prior}
        for code, n in counts.items():
            kind, votes = parts_of(code)
            sums[kind][0] += n * chance[code]
            sums[kind][1] += n
            for by, vote in zip(votes_for, votes):
                for side, share in ((True, chance[code]), (False, 1 - chance[code])):
                    by[side][0] += n * share * (vote == 2)
                    by[side][1] += n * share * (vote != 1)
        prior = {k: min(0.95, max(0.05, a / b)) for k, (a, b) in sums.items()}
        table = [{side: a / b for side, (a, b) in by.items()} for by in votes_for]
    return chance


FOUND = "struct<start: int, stop: int, kind: int, votes: int, make_up: array<string>>"


def _candidates(rows: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``base`` and ``more`` in the column ``out``: all spans of ``text``, strict ones and those to be judged."""
    kept = [c for c in rows.columns if c != out]
    may = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    none = F.expr("cast(array() as array<string>)")
    hits = lambda k: F.when(may.get(k, F.lit(True)), F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0))).otherwise(none)
    rows = rows.select(*kept, F.struct(*(hits(k).alias(k) for k in KINDS)).alias(out))
    placed = [_placed(F.col("text"), k, F.col(out)[k]) for k in KINDS]
    rows = rows.select(*kept, F.struct(F.concat(*placed[:STRICT]).alias("base"), F.concat(*placed[STRICT:]).alias("more")).alias(out))
    alone = lambda s: ~F.exists(F.col(out)["base"], lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    described = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), _votes(s).alias("votes"), _make_up(s).alias("make_up")))
    return rows.select(*kept, F.struct(described(F.col(out)["base"]).alias("base"), described(F.filter(F.col(out)["more"], alone)).alias("more")).alias(out))


def fit_classifier(found: DataFrame, sample: int = 100_000, features: int = 2_000) -> Callable[[Column], Column]:
    """Learn from all candidates of a corpus which ones are personal data; ``found`` has the columns ``base`` and ``more``.

    Votes are counted over everything. The logistic model is fitted on about ``sample`` spans, chosen by their make-up
    and place, with the estimated chances as labels; it knows the ``features`` most common features. Returns a test for
    one candidate.
    """
    spans = found.select(F.explode(F.concat("base", "more")).alias("s")).select("s.*")
    counts = {r["votes"]: r["count"] for r in spans.groupBy("votes").count().collect()}
    chances = reliabilities(counts)
    few = F.pmod(F.xxhash64("make_up", "start"), F.lit(1 + sum(counts.values()) // sample)) == 0
    chance = F.element_at(F.create_map(*(F.lit(x) for item in chances.items() for x in item)), F.col("votes")) if chances else F.lit(0.0)
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), chance.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - chance).alias("weight"))))
    rows = spans.where(few).select("make_up", sides.alias("side")).select("make_up", "side.*").cache()
    if rows.isEmpty():
        return lambda span: F.lit(False)
    terms = CountVectorizer(inputCol="make_up", outputCol="features", vocabSize=features, binary=True).fit(rows)
    model = LogisticRegression(weightCol="weight", regParam=0.002, elasticNetParam=0.5, maxIter=60).fit(terms.transform(rows))
    rows.unpersist()
    weights = {term: float(w) for term, w in zip(terms.vocabulary, model.coefficients.toArray()) if w}
    weight_of = F.create_map(*(F.lit(x) for item in weights.items() for x in item)) if weights else F.expr("cast(map() as map<string, double>)")
    score = lambda span: F.aggregate(span["make_up"], F.lit(float(model.intercept)), lambda total, f: total + F.coalesce(F.element_at(weight_of, f), F.lit(0.0)))
    return lambda span: score(span) >= 0


def _all_spans(found: Column, judge: Callable[[Column], Column]) -> tuple[Column, Column]:
    """Strict spans, and all that count, as sorted (start, kind, stop)."""
    bare = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["stop"])))
    return bare(found["base"]), bare(F.concat(found["base"], F.filter(found["more"], judge)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``base`` and ``spans`` of every row.

    Spans are (start, kind, stop) in code points, stop exclusive. ``base`` has the strict kinds; ``spans`` adds
    candidates that the classifier takes and that touch no base span. ``kind`` counts in :data:`KINDS`. A null text
    counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = saved(_candidates(rows, "found").select("id", "found"), run_folder(docs.sparkSession, "personal"), "spans")
    base, spans = _all_spans(F.col("found"), fit_classifier(found.select("found.*")))
    return found.select("id", base.alias("base"), spans.alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind; texts without any don't change.

    Spans are found, kept and replaced in the row that holds the text, so no text is shuffled.
    """
    column = next(name for n in range(len(docs.columns) + 1) if (name := f"found_{n}") not in docs.columns)
    rows = saved(_candidates(docs, column), run_folder(docs.sparkSession, "personal"), "texts")
    _, spans = _all_spans(F.col(column), fit_classifier(rows.select(f"{column}.*")))
    text = F.when(F.size(spans) > 0, masked(F.col("text"), spans)).otherwise(F.col("text"))
    return rows.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def masked(text: Column, spans: Column) -> Column:
    """A text with each span replaced by its kind, such as ``<email>``; of overlapping spans the first one counts."""
    names = F.array(*map(F.lit, KINDS))
    end = F.struct(F.length(text).alias("start"), F.lit(-1).alias("kind"), F.length(text).alias("stop"))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        piece = F.concat(F.substring(text, at + 1, s["start"] - at), F.when(s["kind"] < 0, "").otherwise(F.concat(F.lit("<"), F.get(names, s["kind"]), F.lit(">"))))
        first = s["start"] >= at
        return F.when(first, s["stop"]).otherwise(at), F.when(first, F.array(piece)).otherwise(F.expr("cast(array() as array<string>)"))

    return F.array_join(_in_turn(F.concat(spans, F.array(end)), step, "string"), "")
