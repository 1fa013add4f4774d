import pytest

from haulage.llm.page_text import extract_text, grown, main_text, page_wrapper, read_page

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body class=home><script>t="</p><article>";</script>
<nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="ad">Buy this, and much more of it, today and every day!</div>
<{part}><h1>Title {n}</h1><p>One &amp; <b>two</b>,\n  three<br>four<p>Un&eacute; {n}{more}<div class="comments"><p>First!</p></div></{part}>
<form>Name</form><footer>&copy; us</footer></body>"""


def page(n, part="article", more=""):
    return PAGE.format(n=n, part=part, more=more)


def wrapper(sources):
    found = None
    for source in sources:
        found = grown(found, page_wrapper(read_page(source)))
    return found


def test_wrappers_have_slots_optional_and_repeated_groups():
    sources = [f"<div><h2>Offer</h2><p>{w}<p>{w}{w}</div><ul><li>{w}</ul>" for w in ("one", "two", "three")]
    assert wrapper(sources).expression() == "page[div[h2[=](p[#])+]ul[li[#]]]"
    sources += ["<div><h2>Offer</h2><table><tr><td>x</table><p>four</div>", "<dl><dt>a<dd>b<dt>c<dd>d</dl><div><p>five</div>"]
    assert wrapper(sources).expression() == "page[(dl[(dt[=])+(dd[=])+])?div[(h2[=])?(table[td[=]])?(p[#])+](ul[li[#]])?]"


def test_only_the_wrapper_tells_text_from_template(spark):
    """Nothing in the tags says which lines are the site's."""
    source = "<div class=a1><p>Acme news since 1990</div><div class=b2><h1>Story {0}</h1><h2>In short</h2><p>Words of {0}, at great length and in detail</div><div class=c3>All rights with Acme</div>"
    pages = [(i, f"http://acme.org/{i}", source.format(f"number {i}")) for i in range(5)] + [(9, "http://other.org/9", source.format("nine"))]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()}
    assert got == {i: f"Story number {i}\n\nIn short\n\nWords of number {i}, at great length and in detail" for i in range(5)} | {
        9: "Acme news since 1990\n\nStory nine\n\nIn short\n\nWords of nine, at great length and in detail\n\nAll rights with Acme"}


def test_headings_that_all_pages_have_stay(spark):
    recipe = "<article><h1>{0}</h1><h2>Ingredients</h2><ul><li>{0} and salt</ul><h2>Method</h2><p>Cook the {0} slowly</article>"
    pages = [(i, "http://food.org/x", recipe.format(w)) for i, w in enumerate(["rice", "beans", "fish", "kale"])]
    got = [r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got == [f"{w}\n\nIngredients\n\n{w} and salt\n\nMethod\n\nCook the {w} slowly" for w in ("rice", "beans", "fish", "kale")]


def test_copies_of_an_article_stay_whole(spark):
    copy = "<article><h1>Same</h1><p>The same words on each page</p><table><tr><td>7</table></article>"
    pages = [(i, "http://a.org/x", copy if i < 6 else f"<article><h1>Other {i}</h1><p>Words of its own {i}</article>") for i in range(9)]
    got = {r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).where("page_id < 6").collect()}
    assert got == {"Same\n\nThe same words on each page\n\n7"}


ARTICLE = "<article><h1>Title</h1><p>Some words</p></article>"


@pytest.mark.parametrize("source", [
    "<html><head><title>x</title><body>" + ARTICLE,
    "<svg-icon></svg-icon>" + ARTICLE,
    "<svg/>" + ARTICLE + "<iframe src=x />",
    "<button>" + ARTICLE,
    f'<body class="single right-sidebar">{ARTICLE}</body>',
    f'<div class="content with-sidebar">{ARTICLE}</div><div class="right-sidebar"><p>Latest</div>',
    '<div class="content with-sidebar"><h1>Title</h1><p>Some words</p></div>',
    f"<form action=/>{ARTICLE}</form><form>Name</form>",
    "<article><header><h1>Title</h1></header><p>Some words<footer>By A.</footer></article>",
    f'{ARTICLE}<div class=comments><article class="comment-body"><p>A long comment that says more than the article</article></div>',
    "<div>" * 3000 + ARTICLE + "</div>" * 3000,
])
def test_common_page_shapes(source):
    assert main_text(source) == "Title\n\nSome words"
    assert page_wrapper(read_page(source)).pages == 1


def test_every_template_of_a_host_counts(spark):
    """A few pages among many have another template, with a fixed line inside of the article."""
    common = [(i, f"<div class=teaser><p>Short {i}</div><div class=more><p>Read on, number {i}</div>") for i in range(60)]
    rare = [(i, f"<div class=teaser><p>Short {i}</div><article id=post-{i}><p>Own words of story {i}<p>Get our app!<p>The end of {i}</article>")
            for i in range(60, 64)]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", s) for i, s in common + rare], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {i: f"Short {i}\n\nRead on, number {i}" for i in range(60)} | {i: f"Own words of story {i}\n\nThe end of {i}" for i in range(60, 64)}


def test_article_without_the_rest():
    wanted = "Title 7\n\nOne & two, three four\n\nUné 7"
    for part in ("article", "main", 'div id="x"'):
        source = page(7, part).replace('</div id="x">', "</div>")
        assert main_text(source) == wanted


def test_named_blocks_inside_of_an_article():
    source = '<article><h2 class="post-header">Head</h2><p class="ad">Buy!</p><p class=lead>One<p id="newsletter-2">Sign up<p>Two</article>'
    assert main_text(source) == "Head\n\nOne\n\nTwo"


def test_text_around_a_long_part_stays():
    items = "many more words than around it " * 9
    for part in ("<ul><li>{}</ul>", "<table><tr><td>{}</table>", "<blockquote>{}</blockquote>", "<div><p>{}</div>"):
        source = f"<body><nav>Menu</nav><div class=post><p>intro</p>{part.format(items)}<p>end</p></div><footer>us</footer>"
        assert main_text(source) == f"intro\n\n{items.strip()}\n\nend"


def test_odd_pages(spark):
    long = "word " * 50_000
    rows = [(1, "http://a.org/1", page(1)), (2, "http://a.org/2", page(2, more="<p>" + long)), (3, "http://a.org/3", None),
            (4, None, ""), (5, "http://a.org/4", "plain  text"), (5, "http://a.org/4", "plain  text"), (None, "x", "<p>a<p>b"),
            (6, "http://a.org/5", "<div><article>cut off <b")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, host string")
    got = sorted((r.page_id or 0, r.text) for r in extract_text(pages).collect())
    body = "Title {0}\n\nOne & two, three four\n\nUné {0}"
    assert got == [(0, "a\n\nb"), (1, body.format(1)), (2, body.format(2) + "\n\n" + long.strip()), (3, ""), (4, ""),
                   (5, "plain text"), (5, "plain text"), (6, "cut off <b")]
    assert extract_text(pages.limit(0)).count() == 0
