"""Operators on single texts and pages, against plain versions and held-out rows."""

import hashlib
import os
import re

import pytest
import tiktoken

from lakeload.llm import byte_bpe, page_text, personal_data, quality_ratio, url_filter
from lakeload.llm.pieces import PATTERN

# Made-up rows: null, empty, white space, repeated ids, and a very long text.
ODD = [(None, None), (1, ""), (1, "a b"), (2, None), (2, " \t\n"), (3, "é漢字 ²½\x1c 12'll"), (3, "x" * 100_000), (4, "ab " * 30_000)]
EXTRA = "doc_id long, text string, node string, score string, trusted string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "n", "s", "t") for r in ODD], EXTRA)  # extra columns with names used inside


def by_row(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_tokens_equal_the_reference_encoder(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text in ODD:
        ids = encoding.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert by_row(byte_bpe.token_digests(odd, path)) == sorted(want, key=str)
    assert byte_bpe.token_digests(odd.limit(0), path).count() == 0


def test_main_text_is_the_article_alone(spark):
    page = """<!DOCTYPE html><title>T</title><script>var a="</p>";</script><body><header>Top</header><div id=sidebar>Side, bar.</div>
      <div class="cookie-notice">We use cookies, ok?</div><div class=post><h2>Title &amp; more</h2><p>First, with <i>inl</i>ine
      text.<p>Second&nbsp;one, which is longer than the first. Yes.<ul><li>a<li>b</ul><form>Sign up</form></div>
      <div class="comments"><p>Nice post, a very long comment, which goes on and on, and on, for ever and ever.</p></div><footer>c"""
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "v", ""), (3, "w", "plain"), (4, "x", "<div>" * 3000 + "deep")]
    got = by_row(page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")))
    text = "Title & more First, with inline text. Second one, which is longer than the first. Yes. a b"
    assert got == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "plain", 5), (4, "x", "deep", 4)], key=str)


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_patterns_equal_plain_regular_expressions():
    import random
    r = random.Random(2)
    for _ in range(20_000):
        text = "".join(r.choice("ab.@-+0123 9()5.@é\n") for _ in range(r.randint(0, 40)))
        assert personal_data.by_pattern(text) == plain_spans(text)


def test_the_span_model_finds_held_out_data():
    model, hits, extra, missed = personal_data.trained(), 0, 0, 0
    for text, spans in personal_data.examples(400, seed=99):
        found = set(model.find(text))
        hits, extra, missed = hits + len(found & set(spans)), extra + len(found - set(spans)), missed + len(set(spans) - found)
    assert hits / (hits + extra) > 0.95 and hits / (hits + missed) > 0.95


def test_masking_keeps_rows_and_columns(spark, odd):
    more = spark.createDataFrame([(9, "mail me: jo.do@example.org now", "n", "s", "t")], EXTRA)  # made up
    got = personal_data.mask(odd.union(more))
    assert got.columns == odd.columns and got.count() == len(ODD) + 1
    assert got.where("doc_id = 9").first()["text"] == "mail me: [email] now"
    assert personal_data.find(odd).count() == len(ODD)


def test_quality_rules_separate_junk_from_trusted_text(spark, odd):
    import random
    r = random.Random(3)
    words = [" ".join(r.choice(["river", "stone", "walks", "under", "green", "light", "never", "moves"]) for _ in range(60)) for _ in range(60)]
    rows = [(i, w if i % 3 else " ".join(x.upper() + "!!" for x in w.split())) for i, w in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = docs.where("doc_id % 3 = 1").select("doc_id")
    assert {r["doc_id"] for r in quality_ratio.judge(docs, trusted).where("not kept").collect()} == {i for i in range(60) if i % 3 == 0}
    assert quality_ratio.judge(docs, trusted.limit(0)).where("kept").count() == 60
    assert quality_ratio.judge(odd, trusted).where("not kept").count() == len(ODD)
    assert quality_ratio.keep_good(docs, trusted).count() == 40
    assert quality_ratio.measure("a b c d e f g h\n\na b c d e f g h\n$ x") == (18, 18, 1, 1, 16)


def test_url_rules_and_trees(spark):
    urls = [f"https://{h}/a/{i}" for i in range(80) for h in (f"cheap-pills{i}.example.com", f"site{i}.example.com")]
    model = url_filter.train(url_filter.label_by_words(spark.createDataFrame([(u,) for u in urls] + [(None,)], "url string")))
    rules = {"net/": "block", "example.net/en/": "allow"}
    rows = [(1, "http://A.example.NET/en/x?q=/"), (2, "http://example.net/de"), (3, "http://net"), (4, None), (5, "no scheme"), (6, "x://h#a://b/"),
            (7, "https://best-loans9.example.com/a/1"), (8, "https://page9.example.com/a/1"), (8, "https://page9.example.com/a/1")]
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), model, rules).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("example.net", "/de", "net/", "block")
    assert got[3][:3] == ("net", "", None) and got[4][:3] == got[5][:3] == ("", "", None) and got[6][:2] == ("h", "")
    assert (got[7][3], got[8][3]) == ("block", "allow")


def test_sites_seen_once_do_not_hide_the_spelling_of_new_ones(spark):
    # Made-up sites, each with one URL; those to block have digits in their names.
    site = lambda i: f"https://shop{i * 7919 % 100003:06d}.com/a" if i % 2 else f"https://{''.join(chr(97 + int(d)) for d in f'{i:08d}')}.com/a"
    model = url_filter.train(spark.createDataFrame([(site(i), i % 2) for i in range(600)], "url string, label int"), sample=200)
    assert model.suffixes.count() == 600  # sites outside the sample count too
    new = spark.createDataFrame([(i, site(i)) for i in range(1000, 1040)], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_filter.judge(new, model, {}).collect()} == {i: "block" if i % 2 else "allow" for i in range(1000, 1040)}


def test_main_text_in_sibling_containers_is_whole():
    said = lambda k, n: "".join(f"<p>Part {k}, sentence {i}, which goes on for a while, and then ends.</p>" for i in range(n))
    for page in (f"<body><section>{said(1, 9)}</section><h2>More</h2><section>{said(2, 3)}</section>",
                 f"<body><div>{said(1, 2)}<blockquote>{said(2, 9)}</blockquote>{said(3, 1)}</div>"):
        assert page_text.main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_path_ratios_choose_the_text():
    said = "".join(f"<p>Sentence {i} of the story, which goes on for a while, and then ends.</p>" for i in range(6))
    story = " ".join(re.sub("<[^>]*>", " ", said).split())
    links = "".join(f"<li><a href=/{w}>{w}</a></li>" for w in ("Home", "News", "Sports", "Contact", "About us"))
    short = "<ul><li>one</li><li>two</li></ul>"
    for name in ("site has-sidebar", "header-fixed", "no-sidebar", "sidebar", "promo"):  # the last two are wrong names for an article
        page = f"<body><nav>{links}</nav><div class='{name}'><article><h1>Title</h1>{said}{short}</article></div><footer>Example, 2020.</footer>"
        assert page_text.main_text(page) == f"Title {story} one two", name
    # without any telling markup
    page = f"<body><div><ul>{links}</ul></div><div><h1>Title</h1>{said}{short}</div><div><a href=/p>Privacy</a> <a href=/t>Terms</a></div>"
    assert page_text.main_text(page) == f"Title {story} one two"
    assert page_text.main_text(page, threshold=0) == " ".join(re.sub("<[^>]*>", " ", page).split())
    comments = "<section id='reader-comments'><p>I liked this story, which is long, and then ends. More, please!</p></section>"
    assert page_text.main_text(f"<main>{said}{comments}</main>") == page_text.main_text(f"<div>{said}</div>{comments}") == story


def test_long_tokens_are_found_and_hide_nothing():
    import random
    r = random.Random(12)
    model, made = personal_data.trained(), lambda n: "".join(r.choice("abcdefghijkmnopqrsTUVWXYZ0123456789") for _ in range(n))
    for size in (30, 100, 400):  # made-up tokens and phone number
        token = f"eyJ{made(size)}.eyJ{made(size)}.{made(43)}"
        assert personal_data.masked(f"the token {token} is new", model) == "the token [secret] is new"
    path = "/".join(["srv", "data", "2019", "reports", "north"] * 5)
    assert personal_data.masked(f"see {path} 555-123-4567 now", model) == f"see {path} [phone] now"
