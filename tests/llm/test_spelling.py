"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from brokerlane.llm import spelling
from tests.llm.rows import documents, texts


def deletions(word: str) -> set[str]:
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return a in deletions(b) or b in deletions(a)


def expected(words: dict[str, int]) -> set[tuple]:
    best, count = {}, Counter()
    for a, n in words.items():
        others = [b for b in words if abs(len(a) - len(b)) < 2 and near(a, b)]
        count[a] = len(others)
        top = min(others, key=lambda b: (-words[b], b), default=None)
        best[a] = top if top and words[top] >= 5 * n else None
    roots = {}
    for a in words:
        roots[a] = a
        while best[roots[a]]:
            roots[a] = best[roots[a]]
    return {(a, best[a], roots[a], n, count[a], words.get(best[a])) for a, n in words.items()}


def made_up(seed: int, letters: str, lengths: range, n: int) -> dict[str, int]:
    """Random words and, for each, words at one and two edits."""
    rng = random.Random(seed)
    words = {}
    for _ in range(n):
        word = "".join(rng.choices(letters, k=rng.choice(lengths)))
        for _ in range(4):
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice(letters) + word[at:], word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at + 1 :]])
            if len(word) >= 6:
                words[word] = 5 * 4 ** rng.randrange(9)
    return words


@pytest.mark.parametrize(("letters", "lengths"), [("ab", range(6, 12)), ("abcdeé", range(6, 9)), ("abcdefghijklmnopqrstuvwxyzÀÿ", range(6, 25))])
@pytest.mark.parametrize("share", [spelling.FREQUENT_SHARE, 1.0])
def test_group_variants(spark, monkeypatch, letters, lengths, share):
    monkeypatch.setattr(spelling, "LONG_SHARE", 1e-9)
    frequent = spelling.frequent_grams
    monkeypatch.setattr(spelling, "frequent_grams", lambda words: frequent(words, share))
    words = made_up(5, letters, lengths, 150)
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == expected(words) and len(got) == len(words)


def test_long_lists_are_cut(spark, monkeypatch):
    words = {f"{a}{b}{c}morning": 5 for a in "abcdefghijkl" for b in "abcdefghijkl" for c in "abcdefghijkl"} | {"ammorning": 5000, "aammorning": 900}
    got = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == expected(words)


def test_words_of_documents(spark):
    values = [*texts(), "Straße STRASSE ÉCOLES écoles it's naïveté x" * 3, "a" * 5000]
    wanted = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in values for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    got = spelling.count_words(spelling.runs_of_letters(documents(spark, values)), 2).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in wanted.items() if n >= 2}


def test_empty_table(spark):
    none = documents(spark, ["x"]).where("false")
    assert spelling.group_variants(spelling.count_words(spelling.runs_of_letters(none))).count() == 0
