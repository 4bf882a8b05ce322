"""Personal identifiers in texts, by fixed forms and by the words before them.

Emails, IP addresses, card numbers and phone numbers of the usual forms are
found first.  They then serve as seeds to find identifiers written otherwise:

1. A mention is a run of tokens with digits or an at sign.  Its contexts are the
   word before it and the two words before it, as far as there are any since
   the mention before.  Mentions that hold a seed have the seed's kind.
2. Contexts and mentions form a graph.  In each round a context's confidence in
   a kind is the summed score of its distinct mentions over their number plus
   one, and a mention without a seed takes for each kind the chance that at
   least one of its contexts is right.
3. After the last round, mentions that score at least ``MIN_SCORE`` are
   identifiers wherever they occur.

Contexts need ``MIN_SEEDS`` different seeds before they count.  Everything is
a built-in Spark expression, aggregate or join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.workspace import cut_lineage

# Kinds in the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_SEEDS = 3
MIN_SCORE = 0.7

# The look-behinds keep a search from starting over inside a run of characters that it has already given up.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A run of tokens with a digit or an at sign, from the first letter, digit, plus or opening bracket on.
TOKEN = r"[^\s0-9@]*+[0-9@][^\s]*+"
MENTION = rf"(?<!\S){TOKEN}(?:\x20{TOKEN})*+"

SPAN = "array<struct<start:int,kind:int,end:int>>"
# Matches whose places are added up together.
BLOCK = 64


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as (start, end, match, gap), ``gap`` being the text since the match before.

    Growing an array by one copies it, so a long text's matches are placed in blocks,
    each from where the one before it ends.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,match:string,gap:string>>)")

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), pair["gap"].alias("gap"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def next_start(starts: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["match"]))
        return F.concat(starts, F.array(F.element_at(starts, -1) + size))

    def placed(blocks: Column) -> Column:
        starts = F.slice(F.aggregate(blocks, F.array(F.lit(0)), next_start), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.aggregate(
            block, F.struct(start.alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])))

    # The last gap has no match after it.
    blocks = once(F.filter(pairs, lambda pair: pair["match"].isNotNull()), lambda matches: F.transform(
        F.sequence(F.lit(0), F.size(matches), F.lit(BLOCK)), lambda first: F.filter(
            F.transform(F.sequence(first, first + BLOCK - 1), lambda i: F.get(matches, i)), lambda m: m.isNotNull())))
    return once(blocks, placed)


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers, over a string of digits."""
    n = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substr(digits, n - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda acc, i: acc + value(i)) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one of the kind."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = digits_of(match)
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(match)).between(10, 15)
    return F.lit(True)


def spans_of(text: Column, place: int) -> Column:
    """The valid matches of the kind at ``place`` in ``KINDS``, as (start, kind, end)."""
    kind = KINDS[place]
    pattern, sign = {"email": (EMAIL, "@"), "ip": (IP, r"[0-9]\.[0-9]"), "card": (CARD, r"[0-9][\x20-]?[0-9]"),
                     "phone": (PHONE, r"\+[0-9]")}[kind]

    def valid(span: Column) -> Column:
        return is_valid(kind, span["match"])

    def short(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), F.lit(place).alias("kind"), span["end"].alias("end"))

    # Most texts lack the sign of a kind and are not searched.
    return F.when(text.rlike(sign), F.transform(F.filter(located(text, pattern), valid), short)).otherwise(
        F.expr(f"cast(array() as {SPAN})"))


def kind_held(mention: Column) -> Column:
    """The kind of the first valid identifier inside a mention, as an index of ``KINDS``; null without one."""
    held = F.lit(None).cast("int")
    for i, pattern in reversed(list(enumerate((EMAIL, IP, CARD, PHONE)))):
        found = F.regexp_extract_all(mention, F.lit(pattern), F.lit(0))
        held = F.when(F.exists(found, partial(is_valid, KINDS[i])), F.lit(i)).otherwise(held)
    return held


def mentions_of(text: Column) -> Column:
    """Every mention with its span and contexts: the one and the two words before it, in lower case."""
    def before(gap: Column, words: str) -> Column:
        # Read backwards, the words stand at the start, so that a long gap is not searched for them.
        found = F.reverse(F.regexp_extract(F.reverse(gap), rf"\A\s++({words})", 1))
        return F.lower(F.regexp_replace(found, r"\s+", " "))

    def short(m: Column) -> Column:
        lead = F.length(F.regexp_extract(m["match"], r"^[^\p{L}\p{N}+(]*", 0))
        core = F.regexp_extract(m["match"], r"^[^\p{L}\p{N}+(]*(.*?)[^\p{L}\p{N}]*$", 1)
        start = m["start"] + lead
        contexts = F.array(before(m["gap"], r"\S++"), before(m["gap"], r"\S++\s++\S++"))
        return F.struct(start.alias("start"), (start + F.length(core)).alias("end"), core.alias("mention"),
                        F.array_remove(contexts, "").alias("contexts"))

    return F.when(text.rlike("[0-9@]"), F.transform(located(text, MENTION), short))


def score_mentions(edges: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """(context, mention, kind of its seed or null), distinct -> (mention, kind, score) of mentions without a seed.

    Each row of ``edges`` is an edge of the graph.
    """
    kinds = range(len(KINDS))
    scored = edges.select("context", "mention", "kind", *[
        F.when(F.col("kind") == k, 1.0).otherwise(0.0).alias(f"s{k}") for k in kinds])
    for _ in range(rounds):
        contexts = (scored.groupBy("context").agg(
            F.count("kind").alias("seeds"), *[(F.sum(f"s{k}") / (F.count(F.lit(1)) + 1)).alias(f"c{k}") for k in kinds])
            .filter(F.col("seeds") >= min_seeds))
        # At least one context is right unless all are wrong; the bound keeps the logarithm finite.
        unseen = (edges.filter("kind is null").join(contexts, "context").groupBy("mention").agg(*[
            (1 - F.exp(F.sum(F.log(1 - F.least(F.col(f"c{k}"), F.lit(0.999)))))).alias(f"n{k}") for k in kinds]))
        unseen = cut_lineage(unseen)
        scored = edges.join(unseen, "mention", "left").select("context", "mention", "kind", *[
            F.when(F.col("kind").isNotNull(), (F.col("kind") == k).cast("double"))
            .otherwise(F.coalesce(f"n{k}", F.lit(0.0))).alias(f"s{k}") for k in kinds])
    best = F.array_max(F.array(*[F.struct(F.col(f"n{k}").alias("score"), F.lit(k).alias("kind")) for k in kinds]))
    return unseen.select("mention", best.alias("best")).select("mention", "best.kind", "best.score")


def find_identifiers(docs: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                     min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs``: identifiers as (start, kind, end), in order.

    ``base`` holds those of fixed form, ``spans`` these and the ones found by
    context.  Offsets are code points, the end exclusive.  A null or empty
    text has none, repeated rows come back repeated, and columns besides
    ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Equal texts hold equal identifiers, so the text's key stands for the row.
    read = cut_lineage(docs.select(
        "doc_id", F.md5(text).alias("key"),
        F.array_sort(F.concat(*[spans_of(text, k) for k in range(len(KINDS))])).alias("base"),
        mentions_of(text).alias("mentions")))
    mentions = (read.select("key", F.explode("mentions").alias("m")).select("key", "m.*")
                .filter("mention != ''").distinct().withColumn("kind", kind_held(F.col("mention"))))
    edges = cut_lineage(mentions.select(F.explode("contexts").alias("context"), "mention", "kind").distinct())
    sure = score_mentions(edges, rounds, min_seeds).filter(F.col("score") >= min_score).select("mention", "kind")
    found = (mentions.filter("kind is null").drop("kind").join(sure, "mention").groupBy("key")
             .agg(F.collect_set(F.struct("start", "kind", "end")).alias("found")))
    # A mention with an identifier of fixed form is a seed, so none is found twice.
    added = F.coalesce(F.col("found").cast(SPAN), F.expr(f"cast(array() as {SPAN})"))
    return (read.select("doc_id", "key", "base").join(found, "key", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
