"""Shards, personal data, page texts and benchmark passages."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import pyarrow.parquet as pq
import pytest

from brokerlane.llm import contamination, main_text, personal_data, sharding
from tests.llm.rows import documents, texts


@pytest.mark.parametrize("dims", [2, 3, 4])
def test_hilbert_curve_visits_neighbours(dims):
    ranks, following = sharding.transitions(dims)
    at = {}
    for cell in itertools.product(range(8), repeat=dims):
        state = index = 0
        for level in (2, 1, 0):
            entry = (state << dims) + sum(((c >> level) & 1) << k for k, c in enumerate(cell))
            index, state = (index << dims) + ranks[entry], following[entry]
        at[index] = cell
    assert sorted(at) == list(range(8**dims))
    assert all(sum(abs(x - y) for x, y in zip(at[i], at[i + 1], strict=True)) == 1 for i in range(8**dims - 1))


def test_shards(spark):
    values = texts()
    rows = sharding.shard(documents(spark, values), 7, extra=("text",)).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == len(values) and max(sizes) - min(sizes) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    for r in rows:
        data = (values[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.text) == (len(data) + 8, zlib.crc32(data), values[r.doc_id])


def test_fewer_rows_than_shards(spark):
    docs = documents(spark, ["a", None, "c"])
    assert sorted((r.shard, r.slot) for r in sharding.shard(docs, 24).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert sharding.shard(docs.where("false"), 24).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = documents(spark, texts())
    sharding.write_shards(docs, str(tmp_path / "out"), 5)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == docs.count() and back.select("shard").distinct().count() == 5


def test_written_shards_keep_columns_with_clashing_names(spark, tmp_path):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('x', int(id)) AS text", "'s' AS source", "'en' AS lang", "'own' AS size", "id * 2 AS shard", "'a' AS slot", "1 AS text_crc32")
    sharding.write_shards(docs, str(tmp_path / "out"), 3)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.columns == [*docs.columns, "shard_"]
    assert sorted(back.select(docs.columns).collect()) == sorted(docs.collect())
    slots = {r.doc_id: (r.shard, r.slot) for r in sharding.shard(docs, 3).collect()}
    for file in (tmp_path / "out").glob("*/*.parquet"):
        ids = pq.read_table(file, columns=["doc_id"], partitioning=None)["doc_id"].to_pylist()
        assert [slots[i] for i in ids] == sorted(slots[i] for i in ids)


def test_sources_with_a_common_beginning_are_told_apart(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'text' AS text", "concat('https://www.example.org/', id % 4) AS source", "'en' AS lang")
    rows = sharding.shard(docs, 4, extra=("source",)).collect()
    assert len({(r.shard, r.source) for r in rows}) == 4


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str | None) -> list[str]:
    def fits(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if fits(k, m[0])]


def check_spans(rows, values: list[tuple[int, str | None]]) -> None:
    of = dict(values)
    assert len(rows) == len(values)
    for r in rows:
        want = plain_spans(of[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (of[r.doc_id], want, r.spans)
        assert [s for s in r.spans.split(",") if s and not s.startswith(personal_data.FOUND)] == want
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PLAIN]


def test_fixed_patterns(spark):
    # Made-up strings in the shape of personal data, whole and broken.
    rng = random.Random(5)
    parts = ["a@b.co", "x.y_z@m-1.example.org", "@", "a@b", "1.2.3.4", "999.1.2.3", "0001.02.3.255", "4539 1488 0343 6467", "4539-1488-0343-6468", "+1 (361) 555-8283", "+49 30 1", "é", "😀", " ", ".", "-", "7", "+", "00", "_", "\n"]
    values = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    values += ["a" * 60_000, "1" * 60_000, "1 " * 30_000, "a." * 20_000 + "@b.c", "+1" + " " * 30_000, None, ""]
    check_spans(personal_data.find_personal_data(documents(spark, values)).collect(), list(enumerate(values)))


def test_fixed_patterns_in_given_tables(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    check_spans(personal_data.find_personal_data(docs).collect(), [tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_labels_lead_to_unseen_identifiers(spark):
    # Made-up contacts: the label is learnt from addresses and then introduces a handle.
    values = [f"Words and contact: user{i}@mail.example.com here" for i in range(6)] + ["Reach us, contact: agent_77 today", "note: the 12 words", "contact: nobody"]
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, values)).collect()}
    start = values[6].index("agent_77")
    assert rows[6] == f"{personal_data.FOUND}:{start}:{start + 8}"
    assert rows[7] == rows[8] == "" and rows[0].startswith("email:")


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head><body class="page">
<nav><ul><li><a href=x>Home</a></li></ul></nav><div class="ad">Buy this now, it is the best there is, only today &amp; never again</div>
<article><h1>A  title</h1><p><b>First&nbsp;&lt;part&gt;
 goes on<br>here.<p>Short.</p><aside>By the way, buy things</aside><p>Caf&eacute; &#x1F600; end.</p>
<div class="comments"><p>I liked this a lot, thanks for writing it down for all of us</p></div></article>
<footer>&copy; somebody</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "A title\nFirst <part> goes on here.\nShort.\nCafé 😀 end."
    unmarked = PAGE.replace("<article><h1>", "<div><h1>").replace("</article>\n", "</div>")
    assert main_text.main_text(unmarked) == main_text.main_text(PAGE)
    assert main_text.main_text(PAGE.replace("</ul></nav>", "")) == main_text.main_text(PAGE)
    assert main_text.main_text("") == main_text.main_text("<nav>menu</nav>") == ""
    assert main_text.main_text("just words") == "just words"


def test_short_parts_between_dropped_elements_stay():
    advert, long = "<form>Search</form>", "<p>" + "word " * 2000 + "</p>"
    body = f"<h1>A heading</h1>{advert}{long}{advert}<p>A short part.</p>{advert * 3}<p>Another.</p>{advert}{long}{advert}<p>The end.</p>"
    text = main_text.main_text(body)
    assert [line for line in text.split("\n") if len(line) < 100] == ["A heading", "A short part.", "Another.", "The end."]
    assert main_text.main_text(f"<article>{body}</article>") == text
    # Lines far from any text do not belong to it.
    assert main_text.main_text(f"<p>Home<p>News<p>Help{advert}<p>In<p>Out{body}") == "In\nOut\n" + text


def test_class_names_of_content():
    body = '<h1>A heading</h1></header><p>Some text.</p><div class="cookie-banner">Accept</div><div class="site-footer">Imprint</div>'
    for name in ("entry-header", "header", "banner"):
        assert main_text.main_text(f'<article><header class="{name}">{body}</article>') == "A heading\nSome text."
    assert main_text.main_text('<article><div class="header"><h1>A heading</h1></div>Text</article>') == "A heading\nText"
    assert main_text.main_text('<div class="content has-sidebar"><p>Some text.</p><div class="sidebar">Links</div></div>') == "Some text."


def test_articles_that_are_not_the_article():
    body = "<h1>A heading</h1>" + "<p>Some words of the text itself.</p>" * 5
    text = "\n".join(["A heading"] + ["Some words of the text itself."] * 5)
    comments = '<section class="comments"><article><p>A reader wrote this.</p></article><article><p>And this.</p></article></section>'
    cards = '<div class="related-posts"><article><h2>Another story</h2></article></div><aside><article>One more</article></aside>'
    assert main_text.main_text(f"<article>{body}{comments}</article>{comments}{cards}") == text
    assert main_text.main_text(f"<main>{body}{cards}</main>") == text
    assert main_text.main_text(f"<div>{body}</div><article><h2>Teaser</h2></article>") == text


def test_a_page_inside_a_form():
    body = "<h1>A heading</h1>" + "<p>Some words of the text itself, which is the longest line of this page.</p>" * 3
    sign_up = "<form><p>Get our letter</p><input name=mail><button>Go</button></form>"
    for page in (body, f"<article>{body}</article>"):
        assert main_text.main_text(f"<form action=x><nav>Home</nav>{page}<footer>Imprint</footer></form>") == main_text.main_text(page)
        assert main_text.main_text(sign_up + page + sign_up) == main_text.main_text(page)
    assert main_text.main_text(sign_up) == ""


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, "v", "<p>x</p>"), (None, "w", "")], "page_id long, url string, html string")
    got = {(r.page_id, r.url, r.text, r.n_chars) for r in main_text.extract(pages).collect()}
    text = main_text.main_text(PAGE)
    assert got == {(1, "u", text, len(text)), (2, None, "", 0), (2, "v", "x", 1), (None, "w", "", 0)}


def test_passages_survive_replaced_words(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(5000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (15, 20, 40, 60) * 5]
    values, planted = [], {}
    for i, item in enumerate(items):
        passage = item.upper().split()
        for at in range(rng.randrange(7), len(passage), 8):
            passage[at] = "replaced"
        values.append(" ".join([*rng.choices(words, k=300), *passage, *rng.choices(words, k=50)]))
        planted[len(values) - 1] = i
        values.append(" ".join([*rng.choices(words, k=100), *item.split()[:7], *rng.choices(words, k=100)]))
    values += [items[2], None, "", " "]
    planted[len(values) - 4] = 2
    benchmark = spark.createDataFrame([*enumerate(items), (77, None), (78, ""), (None, "x"), (79, "too short")], "item_id long, text string")
    docs = documents(spark, values)
    for block in (contamination.BLOCK_WORDS, 300):
        monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
        found = contamination.contaminated(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == set(planted.items()) and len(found) == len(planted)
        clean = contamination.drop_contaminated(docs, benchmark)
        assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(values))) - set(planted)
    assert contamination.contaminated(docs, benchmark.where("false")).count() == 0


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name it"), (3, "one two three four five")], "item_id long, text string")
    docs = documents(spark, ["so: what IS the capital\nof France? Paris", "what is the capital of Spain?", "name  it", "please name it now", "one two three four", "five and one two three four", "five", "one two three four five"])
    assert {(r.doc_id, r.item_id, r.start, r.length) for r in contamination.contaminated(docs, benchmark).collect()} == {(0, 1, 1, 6), (2, 2, 0, 2), (7, 3, 0, 5)}


def test_a_word_repeated_on_both_sides(monkeypatch):
    block = contamination.Benchmark.of([1, 2], [b"no " * 50, b" ".join(b"w%d" % i for i in range(30))])
    text = b"no " * 3000 + b" ".join(b"w%d" % i for i in range(30))
    hits = list(contamination.find(block, [text]))
    assert [h[:2] + h[3:] for h in hits] == [(0, 1, 50, 50), (0, 2, 30, 30)]
    monkeypatch.setattr(contamination, "MAX_PAIRS", 100)
    assert list(contamination.find(block, [text])) == hits


def test_no_benchmark_or_no_documents(spark):
    docs, benchmark = documents(spark, texts()), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contamination.contaminated(docs, benchmark.where("false")).count() == 0
    assert contamination.contaminated(docs.where("false"), benchmark).count() == 0
