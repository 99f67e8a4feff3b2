"""Personal data in texts: fixed patterns, and identifiers found by bootstrapping from them.

E-mail and IP addresses, card and phone numbers are found by regular expressions.
They are the seeds: labels that stand before them ("mail: ...", "contact = ...") are
lexical patterns, and what such labels introduce elsewhere are their instances.
Patterns and instances lend each other confidence over a few rounds, and what a
confident pattern introduces is reported too. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.llm.common import join_groups, stored

#: In the order in which spans are reported. Possessive quantifiers and the look-behinds keep the search linear in long runs of one kind of character, and match what plain greedy ones would.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
#: A label, a colon or equals sign, and the value after it.
LABELLED = r"(?<![\p{L}\p{N}_-])[\p{L}_][\p{L}\p{N}_-]*+[ \t]?+[:=][ \t]?+[\"']?+[^\s\"',;]++"
LABEL = r"^[^:=]*[:=][ \t]?[\"']?"
#: The kind of spans that bootstrapping adds.
FOUND = "labelled"

ROUNDS = 3
MIN_SEEDS = 3
CONFIDENT = 0.5


def matches(text: Column, pattern: str) -> Column:
    """All matches in order, each with the length of the text since the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda t: F.length(t))
    return F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    at = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(at, F.lit(0), add) % 10 == 0


def valid(kind: Column, match: Column) -> Column:
    """Whether a match is what its kind promises: address parts up to 255, digit counts, check digits."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(kind == "ip", match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"))
        .when(kind == "card", F.when(count.between(16, 19), luhn(digits)).otherwise(False))
        .when(kind == "phone", count.between(8, 15))
        .otherwise(True)
    )


def all_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: a row number, doc_id and the matches of each pattern, those of labels too; computed once."""
    text = F.col("text")
    digits = F.col("digits")
    when = {"email": text.contains("@"), "ip": digits, "card": digits, "phone": text.contains("+"), FOUND: text.contains(":") | text.contains("=")}
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digits", text.rlike("[0-9]"))
    found = [F.when(when[k], matches(text, p)).alias(k) for k, p in {**PATTERNS, FOUND: LABELLED}.items()]
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", *found), "matches")


def located(matched: DataFrame) -> DataFrame:
    """(row, kind, match, start, end) of every match, in code points; a running sum per row and kind gives the places."""
    every = F.flatten(F.array(*[F.transform(F.coalesce(F.col(k), F.array()), _numbered(k)) for k in (*KINDS, FOUND)]))
    at = Window.partitionBy("row", "kind").orderBy("i")
    rows = matched.select("row", F.explode(every).alias("m")).select("row", "m.*")
    end = F.sum(F.col("gap") + F.length("match")).over(at)
    return rows.select("row", "kind", "match", end.alias("end")).withColumn("start", F.col("end") - F.length("match"))


def _numbered(kind: str):
    def number(m: Column, i: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["match"].alias("match"), m["gap"].alias("gap"))

    return number


def bootstrapped(spans: DataFrame, labelled: DataFrame) -> DataFrame:
    """(row, start, end) of values that confident labels introduce and that are no seeds.

    ``spans`` holds the seeds. A pattern's score is the mean score of its distinct
    instances, where a seed has 1, and any other value the mean score of the patterns
    that introduce it. A pattern is confident from ``CONFIDENT`` on, with ``MIN_SEEDS``
    distinct seeds at least. Only values with a digit or an @ are identifiers.
    """
    values = labelled.select(
        "row",
        (F.col("start") + F.length(F.regexp_extract("match", LABEL, 0))).alias("start"),
        "end",
        F.lower(F.regexp_extract("match", r"^[^\s:=]+", 0)).alias("pattern"),
        F.lower(F.regexp_replace("match", LABEL, "")).alias("instance"),
    )
    seeds = spans.select("row", "start", F.lit(1.0).alias("seed")).distinct()
    values = stored(values.join(seeds, ["row", "start"], "left"), "values")
    edges = stored(values.groupBy("pattern", "instance").agg(F.coalesce(F.max("seed"), F.lit(0.0)).alias("seed")).withColumn("score", F.col("seed")), "graph")
    total = edges.count()
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.sum("seed").alias("seeds"), F.count(F.lit(1)).alias("n"))
        scored = join_groups(edges.select("pattern", "instance", "seed"), patterns, ["pattern"], "n", total)
        instances = scored.groupBy("instance").agg(F.avg("confidence").alias("lent"), F.count(F.lit(1)).alias("m"))
        edges = stored(join_groups(scored.drop("n"), instances, ["instance"], "m", total).select("pattern", "instance", "seed", "confidence", "seeds", F.greatest("seed", "lent").alias("score")), "graph")
    new = edges.where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= CONFIDENT) & (F.col("seed") == 0)).select("pattern", "instance")
    return values.where(F.col("seed").isNull() & F.col("instance").rlike("[0-9@]")).join(new, ["pattern", "instance"], "left_semi").select("row", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    Spans are written as kind:start:end in code points, end exclusive, ordered by kind
    and start and joined by commas. ``base_sha256`` and the counts cover the fixed
    patterns, ``spans`` those that bootstrapping adds too. A null text is empty and
    has no spans.
    """
    matched = all_matches(docs, id_col, text_col)
    places = stored(located(matched).where((F.col("kind") == FOUND) | valid(F.col("kind"), F.col("match"))), "places")
    base = places.where(F.col("kind") != FOUND).select("row", "kind", "start", "end")
    extra = bootstrapped(base, places.where(F.col("kind") == FOUND)).select("row", F.lit(FOUND).alias("kind"), "start", "end")
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, FOUND))), F.col("kind"))
    spans = base.unionByName(extra).groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS],
        F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("all"),
    )

    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    none = F.lit("")
    return matched.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce(written(F.filter("all", lambda x: x["kind"] != FOUND)), none), 256).alias("base_sha256"),
        F.coalesce(written(F.col("all")), none).alias("spans"),
    )
