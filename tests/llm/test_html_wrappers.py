"""Wrappers and extracted texts on made-up pages."""

from tierflow.llm.html_wrappers import aligned, expression, extract, folded, main_text

SHOP = ("<html><head><title>T</title><script>var a='</p><p>no';</script></head><body class='has-sidebar'><nav><ul><li><a>Home</a><li>News</ul></nav>"
        "<div class=ad>Buy</div><article><h1>Head {0}</h1><p>One <b>bold</b>  word &amp; more<br>line<p>Two &lt;{0}&gt;</p>{1}"
        "<aside>Side</aside><div class='comment-list'><p>First!</p></div><form>Mail <button>Go</button></form></article><footer>End</footer></body></html>")


def wrapper(*paths):
    return folded([[p, False, False, 1, {}] for p in paths])


def test_repeats_and_gaps_become_groups():
    one, two = wrapper("h", "p", "p", "p", "f"), wrapper("h", "p", "q", "p", "q", "f")
    assert expression(one) == "<h> <p>+ <f>"
    assert expression(two) == "<h> (<p> <q>)+ <f>"
    assert expression(aligned(one, wrapper("h", "f"))) == "<h> <p>* <f>"
    assert expression(aligned(one, wrapper("h", "p", "n", "f"))) == "<h> <p>+ <n>? <f>"


def test_main_text(spark):
    rows = [(i, "https://shop.example/a", SHOP.format(i, "<ul><li>x<li>y</ul>" * (i % 2))) for i in range(6)]
    rows += [(6, None, None), (7, "http://b.example", ""), (8, "http://b.example/2", "<body><p>Plain &eacute;<div id=menu>m</div><p>end &am"),
             (9, "https://shop.example/cut", SHOP.format(9, "")[:330])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' text", "1 host")
    got = {r.page_id: r for r in extract(pages.repartition(3)).collect()}
    assert len(got) == 10 and got[0].host == 1
    assert got[0].text == "Head 0\nOne bold word & more line\nTwo <0>"
    assert got[1].text == "Head 1\nOne bold word & more line\nTwo <1>\nx\ny"
    assert got[6].text == got[7].text == "" and got[8].text == "Plain é\nend &am"
    assert got[9].text.startswith("Head 9\nOne bold")
    assert extract(pages.where("false")).count() == 0


def test_templates_of_one_host_are_read_apart(spark):
    bodies = ["<article><p>An article</article>", "<main><p>In the main element</main>", "<div><p>Plain markup</div>",
              "<main><p>The real and much longer text</main><article><p>Teaser</article>",
              "<div><p>Around</div><main><article><p>Article in main</article></main>"]
    for url in ("https://mixed.example/a", "/relative", None):
        pages = spark.createDataFrame([(i, url, f"<body>{b}</body>") for i, b in enumerate(bodies)], "page_id long, url string, html string")
        assert [r.text for r in extract(pages).orderBy("page_id").collect()] == [
            "An article", "In the main element", "Plain markup", "The real and much longer text", "Article in main"]


def test_containers_marked_as_noise_stay_if_they_wrap_the_page():
    article = "<article><header><h1>Title</h1><p>By someone</header><p>The text.</article>"
    for around in ("<div class='{}'>{}</div>".format(c, "{}") for c in ("no-sidebar", "layout with-sidebar", "comments-open", "banner", "main sidebar")):
        assert main_text(around.format(article) + "<div class=sidebar>Other</div>", {}) == "Title\nThe text."
        assert main_text(around.format("<p>Plain text") + "<footer>End</footer>", {}) == "Plain text"
    assert main_text(f"<form><nav>Menu</nav>{article}<p>Below</form>", {}) == "Title\nThe text."
    assert main_text("<form><p>All the plain text<p>of a page</form>", {}) == "All the plain text\nof a page"
    comments = "<div class=comments>" + "<article><p>A reader's comment</article>" * 9 + "</div>"
    assert main_text(f"{article}{comments}", {}) == "Title\nThe text."
    assert main_text(article.replace("</article>", comments + "</article>"), {}) == "Title\nThe text."


def test_what_a_host_repeats_is_template(spark):
    """Menus and notices without any mark: only the other pages of the host tell them from text."""
    page = "<body><div><ul><li>Home<li>News{0}</ul></div><p>We value your visit<h1>Title {1}</h1><p>Text {1}{2}<div>All rights reserved</div></body>"
    rows = [(i, "https://plain.example/a", page.format("<li>Jobs" * (i % 3 > 0), i, "<p>More" * (i == 4))) for i in range(9)]
    rows.append((9, "https://lonely.example", page.format("", 9, "")))
    got = [r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got[:9] == [f"Title {i}\nText {i}" + "\nMore" * (i == 4) for i in range(9)]
    assert got[9] == "Home\nNews\nWe value your visit\nTitle 9\nText 9\nAll rights reserved"


def test_deep_nesting_stays_small():
    text = "".join(f"<div><section>t{i}" for i in range(8000))
    assert main_text(text, {}).count("\n") == 7999
