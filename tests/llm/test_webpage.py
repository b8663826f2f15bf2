"""Article extraction on made-up pages with known articles."""

from lakekit.llm.webpage import aligned, extract_articles, merged, read_page, wrapper_of

SCHEMA = "page_id long, url string, html string, host string, text string"
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><p>The Site</p></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies.</p></div><div id=sidebar><p>Side {0}</p></div>
{1}<h1>Title&nbsp;{0} &amp; more</h1><p>First  <b>bold</b>\n text {0}<br>on one line.<script>x("<p>")</script> Still first.
<p>Second <a href=x>link</a> of {0}.<ul><li>one {0}<li>two</ul><div class="ad">Buy {0}!</div><form><p>Mail?</p></form>
<section class="comments"><article><p>Reader says {0}</p></article></section>{2}<footer>&copy; Site {0}</footer></body>"""
ARTICLE = "Title {0} & more\nFirst bold text {0} on one line. Still first.\nSecond link of {0}.\none {0}\ntwo"


def texts(table, rows):
    return {r["page_id"]: r["text"] for r in extract_articles(table([(*r, "x", "y") for r in rows], SCHEMA)).collect()}


def test_articles_of_two_hosts(table):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i, "<article>", "</article>")) for i in range(30)]
    rows += [(100 + i, f"http://B.example:80/{i}?x", PAGE.format(i, "<div class=x>", "</div>")) for i in range(30)]
    got = texts(table, rows)
    for i in range(30):
        assert got[i] == got[100 + i] == ARTICLE.format(i)


def test_template_text_goes_and_rare_text_stays(table):
    page = "<body><div><h3>Subscribe today</h3>{}<p>Story number {}</p></div></body>"
    rows = [(i, "http://c.example/", page.format("<h2>Late edition</h2>" if i == 3 else "", i)) for i in range(12)]
    got = texts(table, rows)
    assert got[5] == "Story number 5" and got[3] == "Late edition\nStory number 3"


def test_copies_and_fixed_headings_keep_their_text(table):
    page = "<body><{0}><h1>The headline</h1><p>The only paragraph.</p></{0}></body>"
    rows = [(100 * k + i, f"http://{tag}.example/{i}", page.format(tag)) for k, tag in enumerate(("article", "main", "div")) for i in range(15)]
    rows += [(1000 + i, "http://e.example/", f"<body><p>All rights</p><article><h2>Summary</h2><p>Story {i}</p></article></body>") for i in range(15)]
    got = texts(table, rows)
    assert {got[i] for i in got if i < 1000} == {"The headline\nThe only paragraph."}
    assert all(got[1000 + i] == f"Summary\nStory {i}" for i in range(15))


def test_names_hidden_parts_and_headers(table):
    pages = {
        '<div class="content-with-sidebar"><p>a</p></div>': "a",
        '<article class="post no-comments"><p>a</p></article>': "a",
        "<noscript><p>Turn it on</p></noscript><button><div>Press</div></button><p>a": "a",
        "<div><noscript><p>Never closed</div><p>a": "a",
        '<div id="page"><header><p>The Site</p></header><nav>x</nav><div><p>a</p><p>b</p></div></div>': "a\nb",
        "<article><header><h1>Title</h1></header><p>a</p><footer>x</footer></article>": "Title\na",
        "<p>super<wbr>man": "superman",
        "<p>one <span class=ad>buy<p>a": "one\na",
    }
    got = texts(table, [(i, None, f"<body>{html}") for i, html in enumerate(pages)])
    assert [got[i] for i in range(len(pages))] == list(pages.values())


def test_fixed_text_between_varying_text_stays_however_many_pages_there_are(table):
    page = "<body><div><h1>Dish {0}</h1><h2>Ingredients</h2><p>Take {0} eggs.</p></div></body>"
    rows = [(100 * count + i, f"http://host{count}.example/", page.format(i)) for count in (1, 9, 10, 30) for i in range(count)]
    assert {i: t for i, t in texts(table, rows).items()} == {i: f"Dish {i % 100}\nIngredients\nTake {i % 100} eggs." for i, _, _ in rows}


def test_deeply_nested_page(table):
    html = "<body><p>top</p>" + "<div>" * 5000 + "deep<p>down</p><nav>menu</nav>" + "</div>" * 5000 + "<p>end</p></body>"
    assert texts(table, [(1, "http://f.example", html), (2, "http://g.example", "<div>" * 300 + "open")]) == {1: "top\ndeep\ndown\nend", 2: "open"}


def test_odd_pages(table):
    long = "<p>" + "word " * 60000
    rows = [(1, None, None), (2, "not a url", ""), (3, None, "plain &lt;text&gt;"), (4, "http://d.example", long), (None, None, "<p"), (5, "x", "</p></div><p>a<p>b")]
    got = texts(table, rows + rows[3:4])
    assert got[1] == got[2] == "" and got[3] == "plain <text>" and got[4] == ("word " * 60000).strip() and got[5] == "a\nb"
    assert extract_articles(table([], SCHEMA)).count() == 0


def shape(wrapper):
    """A wrapper as an expression: ? for optional and + for repeated elements, # for a slot with several texts."""
    mark = "?" * wrapper[2] + "+" * wrapper[3]
    if wrapper[0] == "#":
        return ("text" if wrapper[4] else "#") + mark
    return f"{wrapper[0]}({' '.join(map(shape, wrapper[4]))}){mark}"


def test_wrapper_is_a_union_free_expression():
    pages = ["<div><h2>A</h2><p>1</p></div>", "<div><h2>A</h2><p>2</p><p>3</p><table><td>x</td></table></div>"]
    wrapper = None
    for page in pages:
        wrapper = merged(wrapper, wrapper_of(read_page(page)))
    assert shape(wrapper) == "page(div(h2(text) p(#)+ table(td(text))?))"
    pairs = wrapper_of(read_page("<dl><dt>a<dd>b<dt>c<dd>d<dt>e<dd>f</dl>"))
    assert shape(pairs) == "page(dl(dt(#)+ dd(#)+))"
    assert [e[0] for e in aligned(wrapper[4], wrapper[4])] == ["div"]
