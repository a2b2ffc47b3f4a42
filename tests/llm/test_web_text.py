"""Main text of pages: markup, boilerplate by site, and odd rows."""

import html
import re

from tabforge.llm import web_text


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in web_text.extract(pages).collect()}


def test_stated_roles(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li>Menu</ul></nav><div class="cookie-notice"><p>We use cookies</p></div><div id=sidebar>Side</div>
      <article><h1>A &amp; B</h1><p>One <b>tw</b>o\n three<br>four<p>Five &lt;x&gt;<aside>Aside</aside>
      <div class="ad">Buy</div><ul><li>six<li>seven</ul><section class="comments"><p>First!</p></section></article>
      <p>Outside</p><form>Form</form><footer>&copy; me</footer>"""
    got = texts(spark, [(1, "http://a/x", page), (2, None, None), (3, "::bad url", ""), (4, "http://a", "a < b &am"),
                        (5, "http://b", "<p>" + "word " * 50000), (5, "http://b", "<p>" + "word " * 50000)])
    assert got[1] == "A & B\nOne two three four\nFive <x>\nsix\nseven"
    assert got[2] == got[3] == "" and got[4] == "a < b &am" and got[5] == ("word " * 50000).strip()


def test_repeated_branches_of_a_site_go(spark):
    page = "<body><div class=x>Same on all pages</div><div class=y><p>Story {}</p></div>"
    got = texts(spark, [(i, "http://site/" + str(i), page.format(i)) for i in range(30)]
                + [(99, "http://alone/", page.format(99))])
    assert got[7] == "Story 7" and got[99] == "Same on all pages\nStory 99"


def test_articles_are_never_lost(spark):
    """Class words of the body, a form around the page, an article's own header, and articles within other parts."""
    story = "<article><header><h1>Title {0}</h1><p>By me</p></header><p>Story {0}</p></article>"
    shells = ['<body class="post has-sidebar">{}</body>', "<body><form id=page><div>{}</div></form>", '<div class="widget area">{}</div>',
              "<body>{}<section class=comments><article>First!</article></section>", "<aside><article>Other story</article></aside><main>{}</main>"]
    rows = [(i, f"http://site{i}/", shell.format(story.format(i))) for i, shell in enumerate(shells)]
    assert texts(spark, rows) == {i: f"Title {i}\nStory {i}" for i in range(len(shells))}
    assert texts(spark, [(1, "http://a/", "<form><h1>Title</h1><p>Story<input><label>Name</label></form>")]) == {1: "Title\nStory"}


def test_repeated_boxes_in_articles_go(spark):
    page = '<article><h1>Title</h1><p>Story {0}</p><div class="cta"><p>Join our list</p></div><div class=body><p>More {0}</p></div></article>'
    rows = [(i, f"http://{'large' if i > 4 else 'small'}/{i}", page.format(i)) for i in range(45)]
    copies = [(100 + i, "http://copies/", page.format("again")) for i in range(40)]
    got = texts(spark, rows + copies)
    assert all(got[i] == f"Title\nStory {i}\nMore {i}" for i in range(45))
    assert got[100] == "Title\nStory again\nJoin our list\nMore again"  # copies of one page tell nothing


def test_columns_of_the_same_names_stay(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>x", "mine", 5)], "page_id long, url string, html string, site_host0 string, Site_Boilerplate0 int")
    row = web_text.extract(pages).first()
    assert (row.site_host0, row.Site_Boilerplate0, row.text) == ("mine", 5, "x")
    assert web_text.extract(pages.limit(0)).count() == 0


def test_pages_table(spark, sf001):
    rows = {r.page_id: r for r in web_text.page_texts(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert len(rows) == len(pages)
    for p in pages:
        body = re.search("(?s)<article>(.*)</article>", p.html)[1]
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1)>", body)]
        want = "\n".join(x for x in parts if x)
        assert rows[p.page_id].text == want and rows[p.page_id].n_chars == len(want)
