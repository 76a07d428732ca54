"""Small hand-made rows for the corpus operators; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from quayside.llm import (
    bpe, decontamination, html_text, near_duplicates, quality, topk, toxicity,
    url_filters, warc)

DOCS = "doc_id long, text string, lang string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def test_token_ids_equal_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    draw = random.Random(3)
    texts = ["", " ", "a\t\n b", "<|endoftext|>x", "it's  2024\r\n", "aaaa" * 500, "　é\x1cß"]
    texts += ["".join(chr(draw.randrange(1, 0x2000)) for _ in range(40)) for _ in range(300)]
    for text in texts:
        packed = tokenizer.encode(text)
        ids = list(memoryview(packed).cast("I")) if packed else []
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert tokenizer.decode(packed) == text


def test_encoding_null_and_clashing_columns(spark, tokenizer):
    docs = spark.createDataFrame([(1, None, 5), (2, "Hello there", 6)],
                                 "doc_id long, text string, n_tokens long")
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, tokenizer).collect()}
    assert (rows[1].n_tokens, rows[2].n_tokens) == (0, 2)


def test_url_rules(spark):
    cases = {"http://a.example.org/es/x?y": ("example.org/es/", "block"),
             "https://EXAMPLE.org/en/12#t": ("example.org/en/1", "block"),
             "http://notexample.org/es/": ("org/", "allow"), "http://x.com/de/1": ("com/de/", "block"),
             "http://x.com/de": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    found = {r.url: (r.rule, r.verdict) for r in url_filters.judge_urls(pages).collect()}
    assert found == cases


def test_near_duplicates_with_odd_rows(spark):
    base = words(1, 60)
    changed = [*base[:-1], "other"]
    far = [*base[:30], *words(2, 30)]
    docs = spark.createDataFrame(
        [(7, " ".join(base), "x"), (3, " ".join(changed).upper(), "x"), (9, " ".join(base), None),
         (4, " ".join(far), "x"), (5, "", "x"), (6, None, "x"), (8, "two words", "x"),
         (2, "TWO  words", "x"), (None, "two words", "x")], DOCS)
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
            for r in near_duplicates.near_duplicates(docs).collect()}
    assert rows == {7: (56, 3, False), 3: (56, 3, True), 9: (56, 3, False), 4: (56, 4, True),
                    5: (0, 5, True), 6: (0, 6, True), 8: (1, 2, False), 2: (1, 2, True)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_top_k_against_sorting(spark):
    draw = random.Random(5)
    held = {i: [draw.randint(-3, 3) for _ in range(4)] for i in range(120)}
    held.update({200: [1, 1], 201: [2, 1]})
    rows = [(i, [x / 64 for x in v]) for i, v in held.items()]
    rows += [(300, None), (301, [None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 4)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"),
                                 "id", "v", scale=64)
    found = topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=9)
    expected = set()
    for q in (i for i in held if i % 20 == 0):
        scores = sorted((-sum(map(int.__mul__, held[q], v)), i) for i, v in held.items()
                        if i != q and len(v) == len(held[q]))
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:9])}
    assert {tuple(r) for r in found.collect()} == expected


def test_top_k_with_one_large_component(spark):
    held = {0: [1.0, 2.0], 20: [3.0, -1.0], 21: [1e9, 0.5], 22: [-1e9, 4.0]}
    vectors = topk.whole_vectors(spark.createDataFrame(list(held.items()), "id long, v array<double>"),
                                 "id", "v", scale=64)
    found = topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=2).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {
        (q, rank, i, int(64 * 64 * (held[q][0] * held[i][0] + held[q][1] * held[i][1])))
        for q, best in ((0, (21, 20)), (20, (21, 0))) for rank, i in enumerate(best, 1)}


def test_decontamination(spark):
    item, short = words(4, 14), words(5, 3)
    text = " ".join([*words(6, 5), *item[2:13], *words(7, 4)])
    docs = spark.createDataFrame(
        [(1, text.upper(), "x"), (2, " ".join(item[:9]), "x"), (3, "-".join(short), "x"),
         (4, None, "x"), (5, "one", "x")], DOCS)
    items = spark.createDataFrame([(10, " ".join(item)), (9, " ".join(short)), (8, "ONE"), (7, None)],
                                  "item_id long, text string")
    rows = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in decontamination.contamination(
        docs, ["doc_id"], "text", items).collect()}
    assert rows == {1: (20, list(range(5, 16)), ["10"]), 2: (9, [], []), 3: (3, [0, 1, 2], ["9"]),
                    4: (0, [], []), 5: (1, [0], ["8"])}


def test_page_layout():
    page = ("<title>no</title><body><h1>Top</h1><p>a &amp; b<p hidden>no<ul><li>x<li>y</ul>"
            "<table><tr><td>long cell<td>1<tr><td>s<td>2</table><script>no</script>end")
    assert html_text.render(html_text.build_tree(page)) == (
        "Top\n\na & b\n\n- x\n- y\n\nlong cell  1\ns          2\n\nend")
    assert len(html_text.render(html_text.build_tree("<div>" * 50_000 + "x"))) == 1


def test_no_visible_text_of_a_page_is_lost():
    cases = {
        "<head><title>T</title><p>Hello": "Hello",
        "<head><meta charset=x>\n<style>a</style> Hello <b>you</b>": "Hello you",
        "<head><noscript><table></noscript><link></head>a": "a",
        '<p title="the hidden cost">a<p style="overflow: hidden !important">b': "a\n\nb",
        "<p data-x='style=\"display:none\"'>a<p style='display:none;display:block'>b": "a\n\nb",
        "a<p hidden=''>no<p HIDDEN>no<p style='color:red; Display : none'>no<p style=display:none>no":
            "a",
        "<p style='visibility:hidden !important;visibility:visible'>no</p>a": "a",
        "<svg><title/><defs><text>no</text></defs><text>a</text><text>b</text></svg>": "a\nb",
        "if <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> then": "if x=1 then",
        '<ol title="start=7" start="3"><li>a</ol>': "3. a",
        "<div style=visibility:hidden>no<p style='visibility:visible'>a<b>b</b></p>no</div>": "ab",
        "<ul><li style='visibility:hidden'>no<li>a</ul>": "- a",
        "<textarea>a &amp; <b></textarea>": "a & <b>",
    }
    assert {page: html_text.render(html_text.build_tree(page)) for page in cases} == cases


def test_wide_cells_do_not_blow_up_a_table():
    page = f"<table><tr><td>{'x' * 20_000}<td>1{'<tr><td>a<td>2' * 2000}</table>"
    text = html_text.render(html_text.build_tree(page))
    assert len(text) < len(page) and text.endswith("a  2")


def test_archives_round_trip(spark, tmp_path):
    def record(name: str, body: bytes, more: str = "") -> bytes:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + body
        return f"http://h/{name} 192.0.2.1 20200102030405 text/html{more} {len(block)}\n".encode() \
            + block + b"\n"

    big = b"WARC/1.1\r\n\r\n" * 100
    first = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    second = (b"2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location "
              b"Offset Filename Archive-length\n")
    files = [b"filedesc://a 0.0.0.0 20200101 text/plain %d\n" % len(first) + first + b"\n"
             + record("1", big) + b"damaged line\n" + record("2", b""),
             b"filedesc://b 0.0.0.0 20200101 text/plain 200 - - 0 b %d\n" % len(second) + second
             + b"\n" + record("3", big, " 200 - - 0 b"), None]
    frame = spark.createDataFrame([(f,) for f in files], "content binary")
    key = r"/(\d+)$"
    read = warc.convert_arc(frame, F.regexp_extract("uri", key, 1).cast("long"), 1000, str(tmp_path))
    digest = hashlib.sha1(big).hexdigest()
    assert {tuple(r) for r in warc.archive_report(read, key).collect()} == {
        (1, len(big), digest, "revisit", 3), (3, len(big), digest, "response", None),
        (2, 0, hashlib.sha1(b"").hexdigest(), "response", None)}


def marked_texts(spark):
    """Made-up texts; one in four is marked and ends in an expression of its own."""
    rows, vocabulary = [], words(1, 50)
    for i in range(400):
        text = random.Random(i).choices(vocabulary, k=40)
        rows.append((i, " ".join([*text, "Zzyzzy!", "zzyzzo"] if i % 4 == 0 else text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_of_held_out_texts(spark):
    docs = marked_texts(spark)
    label = F.when(F.col("doc_id") < 300, F.col("toxic") + toxicity.ORDINARY)
    model = toxicity.fit_toxicity(docs, "text", label)
    long_text = " ".join(random.Random(9).choices(words(1, 50), k=5000))
    more = spark.createDataFrame(
        [(500, f"{long_text} zzyzzy {long_text}", 1), (501, long_text, 0), (502, None, 0), (503, "", 0),
         (504, "unheard of", 0), (505, long_text, 0)], docs.schema)
    asked = docs.where("doc_id >= 300").union(more)
    kept = {r.doc_id for r in toxicity.without_toxic(asked, "text", model).collect()}
    assert kept == {r.doc_id for r in asked.where("toxic = 0").collect()}
    scores = toxicity.score_toxicity(asked, "text", model)
    assert scores.where("score between 0 and 1").count() == asked.select("text").distinct().count() - 3
    assert 0 <= toxicity.blank_score(model) < 0.5


def test_without_toxic_labels_every_document_stays(spark):
    docs = marked_texts(spark)
    for learned in (docs.where("toxic = 0"), docs.limit(0)):
        model = toxicity.fit_toxicity(learned, "text", F.lit(toxicity.ORDINARY))
        assert toxicity.without_toxic(docs, "text", model).count() == 400
        assert toxicity.blank_score(model) == 0


def test_quality_rules(spark):
    rows = [(" ".join(words(i, 30)) if i % 3 else "BUY!! " * 30, int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (None, None), ("", 1)], "text string, quality int")
    model = quality.fit_quality(docs, "text", F.col("quality"))
    scored = quality.with_statistics(docs.where("text <> '' and quality is not null"), "text")
    wrong = scored.where((quality.quality_score("statistics_", model) >= 0.5)
                         != (F.col("quality") == 1))
    assert model.rules and wrong.count() == 0
    assert quality.fit_quality(docs.where("quality = 1"), "text", F.col("quality")).rules == []
