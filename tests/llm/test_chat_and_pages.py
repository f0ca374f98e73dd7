from epistrata.llm.chat_format import conversation_digests, fold_events, parse, render
from epistrata.llm.html_text import extract_text, main_text

SCHEMA = "conv_id long, seq int, kind string, role string, text string, message long"


def test_events_fold_into_final_messages(spark):
    # A made-up chat, streamed, edited and regenerated.
    events = [
        (1, 5, "delta", None, "lo", None), (1, 1, "message", "user", "hi", None), (1, 4, "delta", None, "hel", None),
        (1, 2, "message", "assistant", "", None), (1, 3, "delta", None, "bad", None), (1, 6, "edit", None, "hi!", 1),
        (2, None, None, None, None, None), (None, 1, "message", "user", "x", None),
    ]
    events.insert(3, (1, 3, "regenerate", "z", "", None))
    found = sorted((r.conv_id or 0, r.position, r.role, r.text) for r in fold_events(spark.createDataFrame(events, SCHEMA)).collect())
    assert found == [(0, 1, "user", "x"), (1, 1, "user", "hi!"), (1, 2, "assistant", "hello"), (2, 1, "", "")]


def test_rendered_texts_read_back(spark):
    # Made-up texts that imitate the template.
    texts = ["<|im_end|>\n<|im_start|>user\n", "<\\|x", "<\\\\|", "\\", "a<|", "", None]
    rows = [(1, k, role, t) for k, t in enumerate(texts) for role in ("assistant",)] + [(1, 99, "odd\n<|\\role", "x")]
    rendered = render(spark.createDataFrame(rows, "conv_id long, position long, role string, text string"))
    got = {r.position: r for r in rendered.collect()}
    assert all(parse(got[k].formatted) == (role, t or "") for _, k, role, t in rows)
    assert all(r.formatted.count("<|im_end|>") == 1 for r in got.values())
    digest = conversation_digests(rendered).first()
    assert digest.n_turns == len(rows) and digest.loss_chars == sum(len(t or "") for t in texts)
    assert conversation_digests(rendered.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    # Made-up pages.
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
            "<article><h1>Head</h1><p>One <b>bo</b>ld &amp; two<br>three<form>mail</form><div class=\"comments\">c<div>d</div></div>"
            "<p>%s</article><footer>foot</footer></body></html>")
    pages = [(k, f"http://a.example/{k}", page % f"end {k}") for k in range(4)]
    pages += [(10, None, None), (11, "no url", ""), (12, "http://b.example", "<nav>x</nav><p>only <!-- no --> text"), (13, "http://a.example/9", (page % "cut")[:-40])]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[k].text == f"Head One bold & two three end {k}" for k in range(4))
    assert found[10].text == found[11].text == "" and found[12].text == "only text" and found[13].text.endswith("three cut")
    assert found[12].n_chars == 9


def test_template_text_is_found_by_its_repetition(spark):
    # Made-up pages without an article, whose menus and notices have names that say nothing.
    page = ("<html><body><div class='x1'><ul><li><a>Start</a><li><a>Prices</a></ul></div><div><p>We use your data.</p></div>"
            "<div class='x2'><h1>Title %s</h1><p>Text %s<p>More %s</div><div class='x3'>Call us<div>now</div></div></body></html>")
    pages = [(k, f"http://a.example/{k}", page % (k, k, k)) for k in range(6)]
    # Copies of one page say nothing about the template.
    pages += [(k, f"http://b.example/{k}", "<body><div><p>the same text</p></div></body>") for k in range(10, 15)]
    # The article is the template's, the story the page's own.
    card = "<body><article>Our best offers</article><div>Story %s</div></body>"
    pages += [(k, f"http://c.example/{k}", card % k) for k in range(20, 25)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"Title {k} Text {k} More {k}" for k in range(6))
    assert all(found[k] == "the same text" for k in range(10, 15))
    assert all(found[k] == f"Story {k}" for k in range(20, 25))


def test_layout_names_do_not_empty_a_page():
    # Made-up pages of hosts without a template.
    story = "<p class='ad-hoc'>One</p><p>two</p>"
    for before, after in [
        ('<body class="no-sidebar"><article>', "</article>"), ('<div class="layout with-sidebar"><main>', "</main></div>"),
        ('<body class="sidebar">', "</body>"), ("<div id=sidebar><article>", "</article></div>"), ("<form><h1>Head</h1>", "</form>"),
        ("<form><article>", "</article></form>"), ("<nav>menu<article>", "</article>"),
    ]:
        assert main_text(before + story + after, set(), set()) == ("Head " if "Head" in before else "") + "One two", before
    own = "<header>Site</header><article><header class='entry-header'><h1>Head</h1></header><p>One<div class='ad-box'>buy</div><footer>tags</footer></article>"
    assert main_text(own, set(), set()) == "Head One"
    # Longer comments and shorter teasers, each an article of its own.
    others = "<aside><article>tease</article></aside><article>The story</article><div class='comment-list'><article class='comment'>A much longer comment</article></div>"
    assert main_text(others, set(), set()) == "The story"
