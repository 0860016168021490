import html
import json
import random
import re
from itertools import pairwise

import pytest

from earshot.llm import queries
from earshot.llm.extraction import infer_templates, extract_text
from earshot.llm.markup import parse_html
from earshot.llm.slots import (
    extract_main_text,
    build_template_tree,
    extract_page_tokens,
)
from earshot.session import create_local_df
from tests.helpers import collect_by_key
from tests.llm.samples import (
    PAGE_SCHEMA,
    has_conflicting_columns_intact,
    sort_rows,
    make_prose,
    read_stored_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SIGN_UP_TEXT = "Sign up for our weekly letter."
LEGAL_TEXT = make_prose(-1, 150)

# One layout with semantic tags, one with opaque class names, and one with no class names.
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "</header>{body}<div class='ad-slot'>{teaser}</div><p>{sign_up}</p>"
        "<section id=comments>{comments}</section></article></main>"
        "<aside>{teaser}</aside><form><label>Mail</label><input></form><footer>{legal}</footer>"
    ),
    "obscure": (
        "<div class=w><div class=a>{menu}</div><div class=b><h1>{title}</h1><div class=c>{body}"
        "<div class=d><p>{sign_up}</p></div><ul>{menu}</ul></div></div>"
        "<div class=e>{comments}</div><div class=f>{teaser}</div><div class=g>{legal}</div></div>"
    ),
    "bare": (
        "<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}<p>{sign_up}</p></div>"
        "<div><p>{teaser}</p></div><div><p>{legal}</p></div><div>{comments}</div>"
    ),
}


def page(
    layout: str, page_number: int, paragraphs: list[str], title: str | None = None
) -> str:
    comments = [make_prose(1000 * page_number + i, 40) for i in range(page_number % 5)]
    return "<html><head><title>Ignored</title></head><body>" + LAYOUTS[layout].format(
        title=title or f"Story {page_number}",
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="".join(
            f"<li><a href='/{i}'>{make_prose(page_number + i, 3)}</a>" for i in range(4)
        ),
        comments="".join(
            f"<div class=z><b>reader</b><p>{text}</p></div>" for text in comments
        ),
        teaser=make_prose(500 + page_number, 25),
        sign_up=SIGN_UP_TEXT,
        legal=LEGAL_TEXT,
    )


def test_template_separates_articles_from_boilerplate(either_way):
    rows, expected = [], {}
    for layout in LAYOUTS:
        for page_number in range(12):
            # Some articles are shorter than their page's comments, teaser and legal text.
            num_words = 60 if page_number % 4 else 4
            paragraphs = [
                make_prose(page_number * 10 + i, num_words)
                for i in range(page_number % 3 + 1)
            ]
            expected[len(rows)] = "\n".join([f"Story {page_number}", *paragraphs])
            url = f"https://{layout}.test/{page_number}"
            rows.append((len(rows), url, page(layout, page_number, paragraphs)))
    pages_df = create_local_df(either_way, rows, PAGE_SCHEMA).repartition(4)
    assert collect_by_key(extract_text(pages_df), "page_id", "text") == expected


def test_duplicate_articles_are_not_treated_as_template(spark):
    shared_paragraphs = [
        make_prose(1),
        f"</p><blockquote>{make_prose(2)}</blockquote><p>",
        make_prose(3),
    ]
    expected_text = "\n".join(["Same", make_prose(1), make_prose(2), make_prose(3)])
    rows = [
        (i, f"http://some.test/{i}", page("obscure", i, shared_paragraphs, "Same"))
        for i in range(5)
    ]
    rows += [
        (i, f"http://some.test/{i}", page("obscure", i, [make_prose(i)]))
        for i in range(5, 12)
    ]
    rows += [
        (i, f"http://all.test/{i}", f"<article><p>{make_prose(4)}")
        for i in range(20, 26)
    ]
    text_by_page = collect_by_key(
        extract_text(create_local_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert {text_by_page[i] for i in range(5)} == {expected_text}
    assert {text_by_page[i] for i in range(20, 26)} == {make_prose(4)}


def test_template_excludes_inconsistently_ordered_tokens(spark):
    def make_pages_df(rotate_lines: bool):
        lines = [f"<p>line {i}</p>" for i in range(6)]
        bodies = [
            "".join(lines[i * rotate_lines :] + lines[: i * rotate_lines])
            for i in range(6)
        ]
        rows = [(i, f"http://a.test/{i}", body) for i, body in enumerate(bodies)]
        return create_local_df(spark, rows, PAGE_SCHEMA)

    assert (
        len(json.loads(infer_templates(make_pages_df(False)).rows.first().template))
        == 8
    )
    rotated_template = json.loads(
        infer_templates(make_pages_df(True)).rows.first().template
    )
    assert [token["tag"] for token in rotated_template] == ["p"]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("bare text", "bare text"),
        (
            "<p> a \t\n b&nbsp;&amp;&#x41;&#66;&lt;i&gt; </p><p></p><p>c",
            "a b &AB<i>\nc",
        ),
        ("<p>un<b>bro</b>ken<br>next<p>last", "unbroken\nnext\nlast"),
        (
            "<script>x = '</p>'</script><style>p{}</style><!-- <p>no --><p>1 < 2",
            "1 < 2",
        ),
        ("<p title='a > b'>quoted</p><p>cut off<a href='", "quoted\ncut off"),
        ("<p>kept<script>never closed", "kept"),
        (
            "<p>go <span class=ad>buy <span>it</span> now</span>on <a href=x>here</a>",
            "go on here",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</div></form>",
            "Title\nBody",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>e",
            "a\nb\nc\nd",
        ),
        (
            "<article><h1>Title</h1><p>Body<article><p>A longer reply</article>",
            "Title\nBody",
        ),
        (
            "<main><div class=x><h1>Title</h1><p>Body</div><div class=y>Buy this",
            "Title\nBody",
        ),
        (
            "<div id=x><h1>T</h1><p>Lead<div id=y><p>" + LEGAL_TEXT,
            f"T\nLead\n{LEGAL_TEXT}",
        ),
        (
            "<div class=post-header><h1>T</h1></div><div class=no-sidebar><p>Body",
            "T\nBody",
        ),
        (
            "<table id=x><tr><td><p>Teaser<td><h1>Title</h1><p>Body</table>",
            "Title\nBody",
        ),
        (f"<div id=x><p>{LEGAL_TEXT}</div><article>Read next</article>", LEGAL_TEXT),
        ("<article><p>Body</p><aside><h1>Also read</h1></aside>", "Body"),
        (
            "<p>a <svg class='icon'/> b <svg><title/><svg></svg>label</svg> c<p>d",
            "a b c\nd",
        ),
        ("<p>a<!-->b<!-- c --!>d<iframe src='x' /><p>e", "abd\ne"),
        (
            "<p>See <video><source src=x>No player</video> this<b hidden>not</b>.",
            "See this.",
        ),
        (
            "<p><acronym>N</acronym>o <math><mi>a</mi><mo>+</mo><mi>b</mi></math>",
            "No a+b",
        ),
        (
            "<h2 id=related-work>A</h2><h2><span id=Social_life>B</span><h2 id=comments>C",
            "A\nB",
        ),
        (
            "<article><header><h2>Title</h2></header><p>Body<footer>Tags</footer>",
            "Title\nBody",
        ),
        (
            "<article class='post comments-open'><table><tr class=header><th>a<tr><td>1",
            "a\n1",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<article><ul><li><a name=x>one<li>two</ul>", "one\ntwo"),
        (
            "<article><h1>Title</h1><p>Body</article><article><h2>Next</h2><p>More",
            "Title\nBody",
        ),
        ("<aside><article><h1>Other</h1></article></aside><article><p>Body", "Body"),
        ("<article><a class=ad href=/x/><div>Buy</div><p>now</p></a><p>Body", "Body"),
        (
            "<label>never closed<article><p>Body<span class=ad>nor this<p>End",
            "Body\nEnd",
        ),
        (
            "<p>Body</p><div id=disqus_thread><p>Reply</div><ins class=adsbygoogle>Buy</ins>",
            "Body",
        ),
        ("<p>a" + "<span class=ad>" * 100_000 + "<p>b", "a\nb"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_template(markup, text):
    assert extract_main_text(parse_html(markup), {}) == text


def test_extraction_handles_random_malformed_markup():
    rng = random.Random(0)
    tags = "p div td tr li article main h1 nav a span script br".split()
    fragments = [
        tag_format.format(tag)
        for tag in tags
        for tag_format in ("<{}>", "</{}>", "<{} class=ad>")
    ]
    fragments += [
        "word",
        " two words ",
        "\n",
        "<",
        ">",
        "<!--",
        "-->",
        "='",
        "&amp;",
        "&#0;",
    ] * 2
    pages = [
        parse_html("".join(rng.choices(fragments, k=rng.randrange(40))))
        for _ in range(3000)
    ]
    for parsed_page, template_page in pairwise(pages):
        text = extract_main_text(
            parsed_page, build_template_tree(extract_page_tokens(template_page))
        )
        assert all(
            line and line == " ".join(line.split()) for line in text.splitlines()
        )


def test_extracts_text_from_edge_case_pages(spark):
    paragraphs = [make_prose(i, 200) for i in range(1500)]
    duplicate_row = (3, "http://a.test/", "<p>twice</p>")
    rows = [
        (None, None, None),
        (1, "no host", ""),
        (2, None, "<p>" + "<p>".join(paragraphs)),
    ]
    rows += [duplicate_row, duplicate_row]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "0 AS Text")
    result_df = extract_text(pages_df)
    expected = [
        (None, ""),
        (1, ""),
        (2, "\n".join(paragraphs)),
        (3, "twice"),
        (3, "twice"),
    ]
    assert collect_sorted_tuples(result_df, "page_id", "text") == sort_rows(expected)
    assert has_conflicting_columns_intact(result_df)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_reference_article(markup: str) -> tuple[str, int]:
        article_html = re.search("(?s)<article>(.*)</article>", markup)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        ]
        return (text := "\n".join(filter(None, blocks))), len(text)

    pages = read_stored_rows(sample_dir, "pages", "page_id", "html")
    expected = {page_id: extract_reference_article(markup) for page_id, markup in pages}
    assert (
        collect_by_key(
            queries.extract_page_texts(spark, sample_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
