"""Test main-text extraction, per page and with host-level consensus. All pages are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from tallystream.llm.extraction import extract_main_text
from tallystream.llm.page_content import score_containers, extract_container_text
from tallystream.llm.page_tree import parse_page
from tests.llm.rows import sorted_tuples, with_conflicting_columns, prose, table

MENU_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))
BODY_TEMPLATE = "<p>{0}</p><p>{1}</p>"
COPYRIGHT_HTML = "<div>All rights reserved by the publisher of this site.</div>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article><header><h1>Title</h1>"
    f"<p>By someone</p></header>{BODY_TEMPLATE}<footer>{{2}}</footer></article><section id=comments>"
    "<article><p>{2} {2}</p></article></section></main><aside>{2}</aside><footer>{2}</footer>",
    f"<div class=top><ul>{MENU_HTML}</ul></div><div class='post has-comments'><h1>Title</h1>"
    "<div class=entry><p>{0}</p><div class=adSlot-3>{2}</div><p>{1}</p></div>"
    "<form><p>Sign up now</p></form></div><div class=cookie-notice>{2}</div>",
    f"<table><tr><td><ul>{MENU_HTML}</ul><td><h1>Title</h1>{{0}}<br><br>{{1}}<td>A short aside</table>",
    f"<form id=page><div><ul>{MENU_HTML}</ul></div><div><h1>Title</h1>{BODY_TEMPLATE}</div><div>Legal</div></form>",
    "<div id=story><h1>Title</h1><section><p>{0}</section><section><p>{1}</section>"
    f"<div class=more><ul>{MENU_HTML}</ul></div><p hidden>{{2}}</p><p style='display: none'>{{2}}</p></div>",
    f"<main class=sidebar-left><div class=a><h1>Title</h1>{BODY_TEMPLATE}</div><div class=b>"
    + "<div class=c><p>A reader</p><p>{2}</p></div>" * 4,
    f"<nav>{MENU_HTML}</nav><h1>Title</h1>{BODY_TEMPLATE}<footer>{{2}}</footer>",
    f"<div class=content-sidebar-wrap><main><h1>Title</h1>{BODY_TEMPLATE}</main><aside>{{2}}</aside></div>{COPYRIGHT_HTML}",
    f"<form><article><h1>Title</h1>{BODY_TEMPLATE}</article></form>{COPYRIGHT_HTML}",
    f"<header><h1>Site</h1></header><article class='post comments-open'><h1>Title</h1>{BODY_TEMPLATE}</article>",
    f"<div class=post><h1>Title</h1>{BODY_TEMPLATE}<div id=comments><article><h1>Reply</h1><p>{{2}} {{2}} {{2}}",
    "<article><h1>Title</h1><p>{0}</p><ad-slot>{2}</ad-slot><p>{1}</p><share-bar>Share</share-bar>",
    f"<div class=layout-sidebar><h1>Title</h1>{BODY_TEMPLATE}<div class=sidebar>{{2}}</div></div>{COPYRIGHT_HTML}",
    "<div class=navbar><h1>Site</h1>A motto</div><div class=sticky-footer><div class=sidebar-right>"
    f"<div class=post><h1>Title</h1>{BODY_TEMPLATE}</div><div class=widget>{{2}}</div></div></div>{COPYRIGHT_HTML}",
    f"<form><h1>Title</h1>{BODY_TEMPLATE}</form>{COPYRIGHT_HTML}",
    f"<div class=post><h1>Title</h1>{BODY_TEMPLATE}</div><div class=sidebar><h1>About</h1>{{2}} {{2}} {{2}}</div>",
    f"<div class=cookie-menu><h1>Privacy</h1>{{2}} {{2}} {{2}}</div><div><h2>Title</h2>{BODY_TEMPLATE}</div>",
]


def extract_single_page_text(markup: str) -> str:
    tree = parse_page(markup)
    scores = score_containers(tree)
    return extract_container_text(tree, max(scores, key=scores.get)) if scores else ""


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_only_article_from_common_layouts(layout):
    rng = random.Random(7)
    first, second, boilerplate = (prose(rng, 6) for _ in range(3))
    assert (
        extract_single_page_text(layout.format(first, second, boilerplate))
        == f"Title\n\n{first}\n\n{second}"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;\n\t c</p>", "a &lt; b! é c"),
        ("<P><b>un<i>bro</b>ken<br>line<p>next", "unbroken line\n\nnext"),
        (
            "<script>var t='</p><p>no'</SCRIPT ><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        ("<p title='a > b' data-x=\"<p>\">1 < 2</div></span>, too", "1 < 2\n\n, too"),
        ("<p>A <a href=x>link</a> stays<button>Share</button></p>", "A link stays"),
        (
            "<p>See <a class=related href=x>this</a> too. <a class=share>Share</a>",
            "See this too.",
        ),
        ("<p>One <span class=ad>Buy now</span> sentence", "One sentence"),
        (
            "<p><span class=search-hit>Tea</span> is hot. <b class=search>It</b>'s ok",
            "Tea is hot. It's ok",
        ),
        ("<p><span class=search-hit>Tea</span> <i>is</i> hot", "Tea is hot"),
        (
            "<p><a class=share>Share</a> Tea is hot. <a class=share>Share</a><p>or not",
            "Tea is hot.\n\nor not",
        ),
        ("<p><span class=ad>Buy now</span> or never", "or never"),
        ("<script src='x'/><p>after an empty script", "after an empty script"),
        ("<p>cut off<script>never closed", "cut off"),
        (f"<p>big &#{'9' * 5000};", "big �"),
        ("no markup", "no markup"),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<b>" * 20_000 + "<p>wide</i></p>" * 20_000, "\n\n".join(["wide"] * 20_000)),
    ],
    ids=range(18),
)
def test_handles_malformed_and_pathological_html(markup, text):
    assert extract_single_page_text(markup) == text


def test_host_consensus_overrides_outlier_page_and_removes_unlabelled_boilerplate(
    spark,
):
    rng, rows, expected = random.Random(8), [], []
    for n in range(8):
        article = prose(rng, 1 if n == 0 else 12)
        reply = prose(rng, 60 if n == 0 else 2)
        markup = (
            f"<div class='x1 item-{n}'><p>{article}</p><p class=q>We value your privacy.</p></div>"
            f"<div class=y><p>{reply}</p></div>"
        )
        rows.append((n, f"https://{'WWW.' * (n % 2)}news.example:8080/{n}", markup))
        expected.append((*rows[-1][:2], article))
    assert expected[0][2] not in extract_single_page_text(rows[0][2])
    assert sorted_tuples(
        extract_main_text(create_pages_df(spark, rows))
    ) == sorted_tuples(expected)


def test_common_template_does_not_override_rare_template(spark):
    rng = random.Random(10)
    texts = [prose(rng, 8) for _ in range(9)]
    layouts = ["<p>{0}</p>"] * 5 + [
        "<div class=a><p>{0}</p></div><div class=b>Aside {1}</div>"
    ] * 4
    rows = [
        (n, "//a.example", layouts[n].format(text, n)) for n, text in enumerate(texts)
    ]
    assert [
        row.text
        for row in sorted(extract_main_text(create_pages_df(spark, rows)).collect())
    ] == texts


def test_extracts_every_article_when_host_has_many_templates(spark):
    rng = random.Random(12)
    class_names = ["".join(letters) for letters in product("klmnopqrs", "tuvwxyzj")]
    layouts = [f"<div class={name}><p>{{0}}</p></div>" for name in class_names] * 2
    # The reply container ranks first on more pages than the rarest template, but at a lower rate.
    layouts = [
        f"{layout}<div class=y>Reply {{1}}</div>"
        for layout in [*layouts, "<main>{0}</main>"]
    ]
    layouts += ["<div class=y>{0}</div>"] * 3
    texts = [prose(rng, 8) for _ in layouts]
    rows = [
        (n, "//a.example", layouts[n].format(text, n)) for n, text in enumerate(texts)
    ]
    assert [
        row.text
        for row in sorted(extract_main_text(create_pages_df(spark, rows)).collect())
    ] == texts


def test_removes_all_unlabelled_boilerplate_when_host_has_many_notices(spark):
    rng = random.Random(13)
    class_names = ["".join(letters) for letters in product("klmnopqrs", "tuvwxyzj")]
    notices = "".join(f"<p class={name}>Notice {name}.</p>" for name in class_names)
    texts = [prose(rng, 8) for _ in range(6)]
    rows = [
        (n, "//a.example", f"<article><p>{text}</p>{notices}")
        for n, text in enumerate(texts)
    ]
    assert [
        row.text
        for row in sorted(extract_main_text(create_pages_df(spark, rows)).collect())
    ] == texts


def test_pages_with_duplicate_id_and_url_use_their_own_host_and_dom_paths(spark):
    rng, rows, expected = random.Random(14), [], []
    for n in range(12):
        text = prose(rng, 8)
        markup = (
            f"<div class={'ab'[n % 2]}><p>{text}</p><p class=q>Thank you.</p></div>"
        )
        rows += [(None, "//a.example", markup)] * 2
        expected += [(None, "//a.example", text)] * 2
    rows.append((None, "//b.example", markup))
    expected.append((None, "//b.example", f"{text}\n\nThank you."))
    assert sorted_tuples(
        extract_main_text(create_pages_df(spark, rows))
    ) == sorted_tuples(expected)


def test_detects_template_from_three_distinct_pages_but_not_two(spark):
    rng, rows, expected = random.Random(15), [], []
    for host in range(400):
        num_distinct = 3 if host % 10 else 2
        for text in [prose(rng, 4) for _ in range(num_distinct)] * 2:
            rows.append(
                (
                    len(rows),
                    f"//h{host}.example",
                    f"<article><p>{text}<p class=q>Thank you.",
                )
            )
            expected.append(
                (*rows[-1][:2], text if num_distinct == 3 else f"{text}\n\nThank you.")
            )
    assert sorted_tuples(
        extract_main_text(create_pages_df(spark, rows))
    ) == sorted_tuples(expected)


def test_boilerplate_only_page_returns_empty_text(spark):
    rng = random.Random(11)
    texts = ["", *(prose(rng, 8) for _ in range(5))]
    layout = "<div class=a><p>{}</p></div><div class=b>All rights reserved.</div>"
    rows = [(n, "//a.example", layout.format(text)) for n, text in enumerate(texts)]
    assert [
        row.text
        for row in sorted(extract_main_text(create_pages_df(spark, rows)).collect())
    ] == texts


def test_preserves_text_of_edge_case_rows_and_duplicate_only_hosts(spark):
    long_text = prose(random.Random(9), 5000)
    texts = [
        (1, None, "no url"),
        (2, "not a url", "text"),
        (None, "http://a.example", long_text),
    ]
    texts += [(3, "http://copies.example/x", "The same page.")] * 5
    rows = [
        (page_id, url, f"<article><p class=a>{text}</article>")
        for page_id, url, text in texts
    ]
    rows += [(4, "http://a.example", None), (5, "http://a.example", "")]
    expected = [*texts, (4, "http://a.example", ""), (5, "http://a.example", "")]
    assert sorted_tuples(
        extract_main_text(create_pages_df(spark, rows))
    ) == sorted_tuples(expected)
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
