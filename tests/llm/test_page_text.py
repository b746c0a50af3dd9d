import pytest

from reeltally.llm.page_text import extract_pages, main_text

SCHEMA = "page_id long, url string, html string"

PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Menu</a></nav>"
    "<div class='ad'>Buy</div><div class=\"side-notice\">Cookies</div><article><header><h1>A &amp; B</h1></header>"
    "<p>one<b>two</b>\n  three<br>four<p>five &lt;x&gt;<script>var t='</p>'</script>"
    "<aside>more</aside><form>mail</form><section id='comments'>first!</section></article><footer>&copy; us</footer>"
)


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A & B onetwo three four five <x>"
    assert main_text(None) == main_text("") == main_text("<nav>x") == ""
    assert main_text("plain <3 text") == "plain <3 text"


def test_marked_parts_end_where_they_should():
    assert main_text("<article><p class='ad'>buy<p>one <span class=share>x <span>y</span></span> two</p>three</article>") == "one two three"
    assert main_text("<body class='has-sidebar'><ul><li class=advert>buy<li>one</ul><p class=notice>new<div>two</div>") == "one two"
    assert main_text("<table><tr><td class=menu>m<td>one<tr><td>two</table>") == "one two"


def test_texts_shared_by_a_host_are_template(spark):
    page = "<html><body><div><p>Welcome to our site</p></div><table><tr><td>{}</table></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(f"story {i}"), "x") for i in range(12)]
    rows += [(20, "http://b.example/", page.format("alone"), "x"), (21, None, None, "x"), (20, "http://b.example/", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = sorted((r.page_id, r.text) for r in extract_pages(pages).collect())
    assert found[:12] == [(i, f"story {i}") for i in range(12)]
    assert found[12:] == [(20, main_text(PAGE)), (20, "Welcome to our site alone"), (21, "")]
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("n", [12, 400])
def test_template_decides_inside_articles_on_hosts_of_any_size(spark, n):
    notice = "<div><p>Read our new terms</p></div>"
    page = "<body><div class=entry-header><h1>Title {0}</h1></div><article><p>story {0}</p>{1}<p>end {0}</p></article>"
    plain = "<body><div class=entry-header><h1>Title {0}</h1></div><div><p>story {0}</p>{1}<p>Write to us</p></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i, notice)) for i in range(n)]
    rows += [(n + i, f"http://b.example/{i}", plain.format(i, notice if i % 6 else "")) for i in range(n)]
    found = dict(extract_pages(spark.createDataFrame(rows, SCHEMA)).select("page_id", "text").collect())
    assert [found[i] for i in range(n)] == [f"story {i} end {i}" for i in range(n)]
    assert [found[n + i] for i in range(n)] == [f"Title {i} story {i}" for i in range(n)]


def test_copies_of_a_page_are_not_its_template(spark):
    copied = "<body><div class=ad>{}</div><div><h1>Same title</h1><p>Same story</p></div>"
    rows = [(i, f"http://a.example/{i}", copied.format(i)) for i in range(40)]
    texts = {r.text for r in extract_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {"Same title Same story"}


def test_a_line_that_only_some_articles_quote_stays(spark):
    page = "<body><article><p>story {}</p>{}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<p>to be or not" if i % 2 else f"<p>other {i}")) for i in range(60)]
    found = dict(extract_pages(spark.createDataFrame(rows, SCHEMA)).select("page_id", "text").collect())
    assert all(found[i] == f"story {i} to be or not" for i in range(1, 60, 2))
