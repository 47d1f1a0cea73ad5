"""Main text of pages made up for the test."""

import itertools
import random

from flickfit.llm import pages

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy</div><article><h1>One &amp; two</h1>
<p><b>First</b>ly,<br>a &lt;tag&gt;\n next<p>Second<aside>Side</aside><form>Mail <input></form><div class="comment-list"><p>Nice!</div>
</article><footer>&copy; x</footer>"""


def plain(host, k, extra=""):
    return (f"https://{host}/news/{k}", f"<body><div>Menu A</div><div>Menu B</div><p>Story {k} of {host}, told at some length{extra}"
            f"<p>Again<p>Story {k} ends<div>Imprint</div>")


def test_article_markup_and_shared_lines(spark):
    rows = [("https://a.org/x", ARTICLE), *[plain("b.org", k) for k in range(4)], plain("c.org", 1), plain("c.org", 1),
            ("https://d.org/", None), (None, "<p>no url</p>"), ("not a url", ""), ("https://e.org", "<div>open &am")]
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id int, url string, html string, text string")
    out = {r.row.page_id: r for r in pages.extract(table.coalesce(1)).collect()}
    assert out[0].text == "One & two Firstly, a <tag> next Second"
    for k in range(4):
        assert out[1 + k].text == f"Story {k} of b.org, told at some length Story {k} ends"
    assert out[5].text == out[6].text and "Menu A" in out[5].text  # copies tell nothing about the site
    assert [out[k].text for k in (7, 8, 9, 10)] == ["", "no url", "", "open &am"]
    assert all(r.n_chars == len(r.text) and r.row.text == "x" for r in out.values())
    assert pages.extract(table.limit(0)).count() == 0


def test_comparison_decides_in_articles_beside_copies_and_on_short_pages(spark):
    article = lambda k: f"<article><p>Read us daily<p>Report {k} is told here at some length<p>More reports</article>"
    short = lambda k: f"<div>Home</div><div>Contact</div><p>Short {k} tale<div>Imprint</div>"
    rows = [(f"https://f.org/{k}", article(k)) for k in range(3)] + [(f"https://g.org/{k}", short(k)) for k in range(3)]
    rows += [plain("h.org", 1)] * 3 + [plain("h.org", 2)]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id int, url string, html string")
    out = {r.row.page_id: r.text for r in pages.extract(table.coalesce(1)).collect()}
    assert [out[k] for k in range(6)] == [f"Report {k} is told here at some length" for k in range(3)] + [
        f"Short {k} tale" for k in range(3)]
    assert [out[k] for k in range(6, 10)] == [f"Story {k} of h.org, told at some length Story {k} ends" for k in (1, 1, 1, 2)]


def test_common_subsequence_is_longest():
    rng = random.Random(13)
    for _ in range(200):
        a, b = rng.sample("abcdefgh", 6), rng.sample("abcdefgh", 6)
        best = max(n for n in range(7) for c in itertools.combinations(a, n)
                   if (it := iter(b)) and all(x in it for x in c))
        found = sorted(pages.shared_lines(a, b))
        it = iter(b)
        assert len(found) == best and all(a[i] in it for i in found)
    assert pages.shared_lines(["x"] * 3, ["x"] * 2) == {0, 1}


def test_common_subsequence_with_repeated_lines():
    rng = random.Random(16)
    for _ in range(300):
        a, b = (rng.choices("xyzAB", k=rng.randrange(14)) for _ in range(2))
        length = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1][j + 1] = length[i][j] + 1 if x == y else max(length[i][j + 1], length[i + 1][j])
        found = sorted(pages.shared_lines(a, b))
        it = iter(b)
        assert len(found) == length[-1][-1] and all(a[i] in it for i in found)
    assert len(pages.shared_lines(list("xAxB"), list("AxB"))) == 3
    assert len(pages.shared_lines(["same"] * 20_000, ["same", "other"] * 5_000)) == 5_000


def test_sentences_that_articles_share_by_chance_stay(spark):
    story = lambda host, k, *more: (f"https://{host}/{k:02}", "<p>Follow us<article>" + "".join(
        f"<p>{x}" for x in (f"Report {k} of {host} is told at length", *more, "Write to the editor")) + "</article>")
    quote = "The river rose by two metres."
    rows = [story("i.org", k, *[quote] * (k in (3, 4))) for k in range(8)] + [story("j.org", k, *[quote] * (k < 2)) for k in range(5)]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id int, url string, html string")
    out = {r.row.page_id: r.text for r in pages.extract(table.repartition(3)).collect()}
    for i, (url, html) in enumerate(rows):
        host, k = url[8:].split("/")
        assert out[i] == f"Report {int(k)} of {host} is told at length" + f" {quote}" * (quote in html)
