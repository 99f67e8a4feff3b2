"""Spelling variants of words, grouped under their most frequent form.

Words are decomposed into grams of variable length: a gram grows while it is
frequent, so its list of words stays short. One edit affects only the grams around
it. All grams before it, or all behind it, are also those of the other word, so the
lists of these grams are merged by one key, and the words found there are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.llm.common import map_batches, stored

#: Code points of a word, at least; shorter words have too few grams that an edit leaves alone.
MIN_LENGTH = 6
MIN_COUNT = 5
#: A gram has so many code points.
SHORTEST, LONGEST = 2, 4
#: Grams with more than this share of all places are frequent; there are fewer than 1/share of each length.
FREQUENT_SHARE = 5e-4
#: A list with more than this share of all entries is cut into parts; there are fewer than 1/share such lists.
LONG_SHARE = 1e-4
#: The more frequent form has so many times the occurrences of a variant.
RATIO = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs_of_letters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, word) for each longest run of at least ``MIN_LENGTH`` letters A-Z, a-z and U+00C0 to U+00FF; A-Z in lower case."""
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{MIN_LENGTH},}}"), F.lit(0))).alias("word"))
    # Most words have no capital, and looking for one is cheaper than translating.
    return runs.withColumn("word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word")))


def count_words(occurrences: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words with at least ``min_count`` occurrences and ``MIN_LENGTH`` code points."""
    return occurrences.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame, share: float = FREQUENT_SHARE) -> frozenset[str]:
    """The dictionary: grams below the longest length at more than ``share`` of all places."""
    grams = F.concat(*(F.transform(F.sequence(F.lit(1), F.length("word") - (q - 1)), lambda p, q=q: F.substring("word", p, F.lit(q))) for q in range(SHORTEST, LONGEST)))
    total = words.agg(F.sum(F.length("word") - (SHORTEST - 1))).first()[0] or 0
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return frozenset(r["gram"] for r in counts.where(F.col("count") > total * share).collect())


def gram_ends(word: str, frequent: frozenset[str]) -> list[int]:
    """Where the grams of ``word`` end.

    The gram at each place grows while it is frequent. As a part of a frequent gram is
    frequent too, ends never fall; a gram that ends where the one before it did lies
    inside that one and is left out.
    """
    ends, end = [], 0
    for start in range(len(word) - SHORTEST + 1):
        grown = max(end, start + SHORTEST)
        while grown < len(word) and grown - start < LONGEST and word[start:grown] in frequent:
            grown += 1
        if grown > end:
            ends.append(grown)
            end = grown
    return ends


def unaffected(word: str, ends: list[int]) -> int:
    """The bound between the grams before it and those behind it: one edit leaves either side as it is.

    An edit behind the end of a gram does not affect that gram, unless it is the last
    one, which the word's own end has cut. Of the ends left the middle one makes both
    sides long, and so their lists short.
    """
    return min((e for e in ends if e <= len(word) - SHORTEST), key=lambda e: abs(2 * e - len(word)))


def gram_lists(words: DataFrame, frequent: frozenset[str]) -> tuple[DataFrame, DataFrame]:
    """Index entries and probes of all words, as (side, grams, length, word, n, letters, cut).

    ``grams`` is the text that all grams on one side of a place cover. ``letters`` has a bit
    for each letter modulo 64: an edit changes two at most.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent)
    schema = "side int, grams string, length int, word string, n long, letters long, cut int"

    def letters(word: str) -> int:
        bits = 0
        for c in set(word):
            bits |= 1 << (ord(c) & 63)
        return bits - (bits >> 63 << 64)

    def rows(entries):
        def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out, source = [], []
                for i, word in enumerate(batch.column("word").to_pylist()):
                    bits = letters(word)
                    for entry in entries(word, gram_ends(word, shared.value)):
                        out.append((*entry, bits))
                        source.append(i)
                if not out:
                    continue
                side, grams, length, cut, bits = zip(*out, strict=True)
                own = batch.take(pa.array(source, pa.int64()))
                ints = [pa.array(x, pa.int32()) for x in (side, length, cut)]
                yield pa.RecordBatch.from_arrays([ints[0], pa.array(grams), ints[1], own.column("word"), own.column("n"), pa.array(bits, pa.int64()), ints[2]], ["side", "grams", "length", "word", "n", "letters", "cut"])

        return decompose

    def listed(word: str, ends: list[int]) -> Iterator[tuple]:
        for end in ends:
            yield 0, word[:end], len(word), 0
        for start in range(1, len(word) - SHORTEST + 1):
            yield 1, word[start:], len(word), 0

    def probing(word: str, ends: list[int]) -> Iterator[tuple]:
        cut = unaffected(word, ends)
        for length in (len(word) - 1, len(word), len(word) + 1):
            yield 0, word[:cut], length, cut
            yield 1, word[cut:], length, cut

    return map_batches(words, rows(listed), schema), map_batches(words, rows(probing), schema)


def _one_edit(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 1) == 1


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced code point.

    Every pair comes once in each direction. Lists that hold many words are cut into
    parts, and their probes repeated for each part.
    """
    index, probes = gram_lists(words, frequent_grams(words))
    keys = ["side", "grams", "length"]
    index = stored(index, "gram-lists")
    most = max(1000.0, index.count() * LONG_SHARE)
    parts = F.broadcast(stored(index.groupBy(*keys).count().where(F.col("count") > most).select(*keys, F.ceil(F.col("count") / most).cast("int").alias("parts")), "long-lists"))
    lists = index.join(parts, keys, "left").withColumn("part", F.pmod(F.hash("word"), F.coalesce("parts", F.lit(1)))).select(*keys, "part", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("letters").alias("other_letters"))
    asked = probes.join(parts, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    similar = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    # A pair whose grams agree on both sides of the bound is found by the first.
    first = (F.col("side") == 0) | (F.expr("left(word, cut)") != F.expr("left(other, cut)"))
    found = asked.join(lists, [*keys, "part"]).where(similar & first & _one_edit(F.col("word"), F.col("other")))
    return found.select("word", "n", "other", "other_n")


def group_variants(words: DataFrame) -> DataFrame:
    """Each of ``words`` (word, n) with its form and root: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (ties: first in code-point order) if it has at
    least ``RATIO`` times the word's occurrences, else null; ``n_near`` counts the near words.
    ``root`` follows the forms to the last, the word itself if it has none. No words give an
    empty result.
    """
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best"))
    enough = -F.col("best.less") >= RATIO * F.col("n")
    forms = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"))
    forms = stored(forms, "forms")
    # Each step multiplies the occurrences by RATIO, so a path has fewer than 28 steps, and each round doubles what it covers.
    paths = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = stored(paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if paths.where("moved").isEmpty():
            break
        paths = paths.drop("moved")
    return forms.join(paths.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
