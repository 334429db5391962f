"""Main text of made-up pages."""

from __future__ import annotations

from saleslake.llm.pages import extract_main_text, main_text

SCHEMA = "page_id long, url string, html string, text string, host int"


def page(article: str, menu: str = "Home", extra: str = "") -> str:
    return (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><header>Site</header>"
        f"<nav><ul><li>{menu}</ul></nav><!-- <p>no</p> --><div class='ad'>Buy</div>{extra}<article><h1>Title &amp;amp; more</h1>{article}</article>"
        f"<div id=comments><p>First!</p></div><form>Mail <input></form><footer>&copy; x</footer></body></html>"
    )


def test_blocks_and_references():
    article = "<p><b>One\n  two&nbsp;three &lt;b&gt; caf&eacute;<br>four<p>fi<i>ve</i><div class=\"note a>b\">six</div><ul><li>a<li>b</ul> tail"
    assert main_text(page(article)) == "Title &amp; more\nOne two three <b> café four\nfive\nsix\na\nb\ntail"


def test_unfinished_and_plain_pages():
    assert main_text("") == main_text("<p></p>") == main_text("<script>x") == ""
    assert main_text("just <b>text") == "just text"
    assert main_text("<div><nav>menu</nav><p>a</p>1 < 2") == "a\n1 < 2"
    assert main_text("<article>cut <p>off <a href='x") == "cut\noff <a href='x"
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<p>" + "long " * 100_000).count("long") == 100_000


def test_names_of_wrappers_and_headings():
    story = "<article><div class='article-header'><h1>Title</h1></div><p>Story</p></article>"
    comments = "<div id=comments><article class=comment-body>First!</article></div>"
    for wrapper in ("<div class='content-sidebar-wrap'><main>", "<div class=has-sidebar>", "<body class='comments-open'>"):
        assert main_text(f"{wrapper}{story}{comments}") == "Title\nStory"
    assert main_text("<body class='comments-open'><p>Story</p><div class=sidebar>Links</div>") == "Story"


def test_text_outside_articles():
    teasers = "<article>Teaser 1</article><article>Teaser 2</article>"
    assert main_text(f"<nav>Menu</nav><main><div>Story</div>{teasers}</main><div>Imprint</div>") == "Story\nTeaser 1\nTeaser 2"
    assert main_text("<nav>Menu</nav><p>Introduction</p><article>Story</article>") == "Introduction\nStory"
    assert main_text("<main>One</main><div>Links</div><main>Two</main>") == "One\nTwo"
    assert main_text("<main></main><div>Story</div>") == "Story"


def test_templates_are_removed_per_host(spark):
    shared = "<div class=box><p>Read our guide</p></div>"
    rows = [(i, f"https://a.example/{i}", page(f"{shared}<p>Text {i}</p><p>common</p>" if i % 3 else f"{shared}<p>Text {i}</p>"), "t", 1) for i in range(12)]
    rows += [(20 + i, f"HTTP://b.example:80/{i}", page("<p>Copy</p>", menu=str(i)), "t", 1) for i in range(9)]
    rows += [(40, None, None, None, None), (41, "no address", "", "t", 1), (42, "https://c.example", page(shared), "t", 1), rows[0]]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = {r.page_id: r for r in extract_main_text(pages, share=0.9).collect()}
    assert found[4].text == "Title &amp; more\nText 4\ncommon"
    assert found[20].text == "Title &amp; more\nCopy"
    assert found[42].text == "Title &amp; more\nRead our guide"
    assert found[40].text == found[41].text == "" and found[40].n_chars == 0
    assert found[42].n_chars == len(found[42].text)
    assert extract_main_text(pages).count() == len(rows)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_notices_of_a_section_and_near_copies(spark):
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    notice = "<div><p>Members read more</p></div>"
    rows = [
        (i, f"https://a.example/{'members/' if i % 5 < 2 else ''}{i}", page(f"<p>{words(i, 30)}</p>{notice if i % 5 < 2 else ''}"), "t", 1)
        for i in range(40)
    ]
    copies = [(100 + i, f"https://a.example/{100 + i}", page(f"<p>{words(100, 60)}</p><p>Copy {i}</p>"), "t", 1) for i in range(20)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows + copies, SCHEMA)).collect()}
    assert all("Members" not in text for text in found.values())
    assert all(words(100, 60) in found[100 + i] for i in range(20))


def test_what_some_articles_share_stays(spark):
    licence = "<p>Released under the MIT License.</p>"
    end = lambda i: "<h2>References</h2><ul><li>None</li></ul>" if i < 6 else licence if i < 14 else ""
    rows = [(i, f"https://a.example/news/{i}", page(f"<p>Text {i}</p><h3>More</h3><p>Follow us</p>{end(i)}"), "t", 1) for i in range(100)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3] == "Title &amp; more\nText 3\nMore\nReferences\nNone"
    assert found[9] == "Title &amp; more\nText 9\nMore\nReleased under the MIT License."
