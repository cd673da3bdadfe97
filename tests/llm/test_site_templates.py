from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from remitlens.llm.html_tree import Page
from remitlens.llm.main_text import extract_main_text, get_block_subtrees
from remitlens.llm.site_templates import extract_text
from tests.llm.corpus import (
    PAGES_SCHEMA,
    make_df,
    generate_prose,
    records,
    with_conflicting_columns,
)

NAV_LINKS_HTML = "<a href=1>Home</a> | <a href=2>World news</a> | <a href=3>Contact</a>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp; b&#33;&nbsp; &lt;i&gt;\n c</p><p> </p><p>d", "a & b! <i> c\nd"),
        (
            "<p><b>un</b>broken <i>one</i> <u>two</u><br>next<p>last",
            "unbroken one two\nnext\nlast",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c --><p>x',
            "x",
        ),
        ('<p title="a>b">1 < 2</p></span></div><p>y<a href="', "1 < 2\ny"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<header>s</header><nav>n</nav><p>x</p><form>f</form><aside>a</aside><footer>f",
            "x",
        ),
        (
            "<article><header><h1>T</h1></header><p>x<div class=userComments>c</div></article>z",
            "T\nx",
        ),
        (
            '<p>x <span class="ad">buy</span>y<p hidden>h<p style="display: none">n',
            "x y",
        ),
        (
            '<form><div class="with-sidebar"><h1>T</h1><p>words</p><p id=sidebar>s</div>',
            "T\nwords",
        ),
        (
            f"<div>{NAV_LINKS_HTML}</div><div><h1>T</h1><p>See <a>this</a>.</div><div>hi</div>",
            "T\nSee this.",
        ),
        (
            "<article class=has-ads><h1>T</h1>The story<article>+1</article></article><article>On",
            "T\nThe story",
        ),
        (
            f"<main><h1>T</h1><article><p>{NAV_LINKS_HTML}, all cited.<p>{'x' * 30}</article>",
            f"T\nHome | World news | Contact, all cited.\n{'x' * 30}",
        ),
        (
            "<h1>T</h1><div>First part</div><div>More</div><div><div>Ann</div>+1",
            "T\nFirst part\nMore",
        ),
        ('<p class="shadow thread">kept', "kept"),
        ("<div>" * 20_000 + "deep" + "<!--" * 20_000, "deep"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("", ""),
    ],
    ids=lambda value: repr(value[:20]),
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_main_text(Page(html), (), ()) == (text, 0)


HTML_FRAGMENTS = "<div> </div> <p> <a> </a> <h1> <article> <main> <td> <nav> <br> </body> <!-- < x y".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40), st.integers(1, 3))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments, step):
    page = Page("".join(fragments))
    digests = [element.digest for element in get_block_subtrees(page)]
    text, _ = extract_main_text(page, digests[::step], digests[:: 2 * step])
    assert all(line and line == line.strip() for line in text.splitlines())


def test_recurring_heading_excludes_comments_longer_than_article():
    comments_html = f"<div><h3>Have your say</h3><div>{'blah ' * 12}</div></div>"
    page = Page(f"<div><h1>T</h1><p>A short story indeed</p>{comments_html}</div>")
    heading_digest = get_block_subtrees(Page("<h3>Have your say</h3>"))[0].digest
    assert extract_main_text(page, {heading_digest}, ())[0] == "T\nA short story indeed"


@pytest.mark.parametrize("max_broadcast_subtrees", [1000, 0])
def test_detects_unmarked_template_by_subtree_frequency(spark, max_broadcast_subtrees):
    quote = "A line that several articles quote."

    def make_article_lines(n):
        return [f"Title {n}", generate_prose(n, 10), *[quote] * (n % 3 == 0)]

    def render_page(n):
        title, *paragraphs = make_article_lines(n)
        body = f"<h2>{title}</h2><p>{'<p>'.join(paragraphs)}<p>Tell a friend about us"
        header = f"<div id=x{n}>The  Daily</div><div>Offer {n % 2}</div>"
        return f"{header}<div>{body}</div><div>Imprint</div>"

    rows = [
        (n, f"https://{'WWW.' * (n % 2)}one.example:80/{n}", render_page(n))
        for n in range(12)
    ]
    expected = [(n, "\n".join(make_article_lines(n))) for n in range(12)]
    full_text = "\n".join(
        [
            "The Daily",
            "Offer 1",
            *make_article_lines(1),
            "Tell a friend about us",
            "Imprint",
        ]
    )
    rows += [(20, "http://other.example/", render_page(1))] * 4 + [
        (None, None, render_page(1))
    ]
    expected += [(20, full_text)] * 4 + [(None, full_text)]
    rows += [
        (30 + n, "http://copies.example", f"<!--{n}--><article>Same</article>")
        for n in range(4)
    ]
    expected += [(30 + n, "Same") for n in range(4)]
    rows += [
        (35 + n, "//edits.example", f"<article><h1>T</h1><p>Same<p>{n}")
        for n in range(4)
    ]
    expected += [(35 + n, f"T\nSame\n{n}") for n in range(4)]
    rows += [
        (40, "http://one.example", None),
        (41, "", ""),
        (42, "x", "<p>word " * 30_000),
    ]
    expected += [(40, ""), (41, ""), (42, "\n".join(["word"] * 30_000))]

    pages_df = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    actual = records(
        extract_text(pages_df, max_broadcast_subtrees=max_broadcast_subtrees)
    )
    assert Counter((row["page_id"], row["text"]) for row in actual) == Counter(expected)
    assert {row["page_id"] for row in actual if row["template_chars"]} == set(range(12))
