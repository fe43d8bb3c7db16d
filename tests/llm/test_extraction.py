import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimelake.llm.extraction import extract_main_text, infer_wrappers, page_main_texts
from rimelake.llm.markup import tokenize_html
from rimelake.llm.wrappers import dumps, loads, build_page_wrapper
from tests.llm.plain import prose
from tests.support.tables import assert_same_rows, read_table, collect_sorted_values

# Synthetic sites. The last two lack semantic tags and names, so detecting boilerplate requires comparing their pages.
SITE_TEMPLATES = {
    "semantic.example": """<body class="has-sidebar"><header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1></header>{first}<div class="ad-slot">{noise}</div>{rest}<footer>{noise}</footer>
        </article><section id="comments"><article><p>{noise} {noise} {noise}</p></article></section></main>
        <aside>{noise}</aside>""",
    "blog.example": """<div id="header"><h1>Blog</h1></div><div class="post"><div class="post-header"><h1>{title}</h1>
        </div><div class="post-body">{first}{rest}</div></div><ol class="comment-list"><li>{noise}</ol>""",
    "classes.example": """<form><div class="cookieNotice">We use cookies.</div><div class="page with-sidebar">
        <div class="c1">{menu}</div><h1>{title}</h1><div class="c2">{first}{rest}</div>
        <div class="sidebar"><p>{noise}</p></div></div></form>""",
    "nested.example": "<article><h1>{title}</h1>{first}{rest}<article><p>{noise}</p></article></article>",
    "talkative.example": """<div class="a">{menu}</div><div class="b"><div class="c"><h1>{title}</h1>{first}
        <div class="d">Buy now, offer {offer} ends soon!</div>{rest}</div>
        <div class="e"><div><b>Ann</b><p>{noise}</p></div><div><b>Bo</b><p>{noise} {noise}</p></div></div></div>""",
    "plain.example": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}<div>Tell your friends about us.</div>{rest}
        <div>{menu}</div></table><div>All rights reserved by the owners of this site.</div>""",
}


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def induce_wrapper_string(*pages: str) -> str:
    wrapper, *others = (build_page_wrapper(tokenize_html(page))[0] for page in pages)
    for other in others:
        wrapper.absorb(other)
    return str(wrapper)


def test_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        page_main_texts(spark, sample_dir),
        map(build_expected_row, read_table(sample_dir, "pages")),
    )


def test_extracts_main_text_with_and_without_semantic_markup(spark):
    rows, expected = [], []
    for page_id, host in enumerate(list(SITE_TEMPLATES) * 8):
        blocks = [
            prose(100 * page_id + i, 40 if i else 5) for i in range(2 + page_id % 5)
        ]
        menu = "".join(
            f'<a href="/{word}">{word}</a> ' for word in prose(-page_id, 12).split()
        )
        first, *rest = (f"<p>{block}</p>" for block in blocks[1:])
        boilerplate = {"menu": menu, "noise": prose(page_id, 50), "offer": page_id % 4}
        page = SITE_TEMPLATES[host].format(
            title=blocks[0], first=first, rest="".join(rest), **boilerplate
        )
        rows.append((page_id, f"https://{host}/{page_id}", page))
        expected.append((page_id, "\n\n".join(blocks)))
    assert (
        collect_sorted_values(
            extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )
    assert collect_sorted_values(
        infer_wrappers(create_pages_df(spark, rows)), "host"
    ) == sorted(SITE_TEMPLATES)


@pytest.mark.parametrize("layouts_per_wrapper", [1, 200])
def test_removes_rare_notice_regardless_of_layouts_per_wrapper(
    spark, layouts_per_wrapper
):
    # Synthetic pages, each with a unique layout. The notice has the same DOM path as the lead and the ending.
    rows, expected = [], []
    for page_id in range(40):
        title, lead, first, second, ending = (
            prose(10 * page_id + i, 30) for i in range(5)
        )
        lead = lead if page_id % 3 else ""
        notice = "" if page_id % 6 != 1 else "Tell your friends about us."
        page = f"""<div class="c"><h1>{title}</h1><div>{lead}</div><p>{first}</p><div>{notice}</div>
            <pre>{second}</pre><div>{ending}</div></div><footer class="{prose(page_id, 3)}">Imprint</footer>"""
        rows.append((page_id, "https://many.example/", page))
        expected.append(
            (page_id, "\n\n".join(filter(None, [title, lead, first, second, ending])))
        )
    assert (
        collect_sorted_values(
            extract_main_text(create_pages_df(spark, rows), layouts_per_wrapper),
            "page_id",
            "text",
        )
        == expected
    )


def test_removes_rotating_ads_and_preserves_republished_articles(spark):
    # Synthetic hosts with 160 pages each, mapped to their distinct article, ad and menu counts.
    hosts = {
        "rotating.example": (160, 40, 160),
        "copied.example": (40, 4, 40),
        "reprinted.example": (40, 4, 160),
    }
    rows, expected = [], []
    for host, (num_articles, num_ads, num_menus) in hosts.items():
        for page_index in range(160):
            title, first, rest, noise = (
                prose(10 * (page_index % num_articles) + i, 40) for i in range(4)
            )
            boilerplate = {
                "menu": f'<a href="/">page {page_index % num_menus}</a>',
                "noise": noise,
                "offer": page_index % num_ads,
            }
            page = SITE_TEMPLATES["talkative.example"].format(
                title=title, first=f"<p>{first}", rest=f"<p>{rest}", **boilerplate
            )
            expected.append((len(rows), "\n\n".join([title, first, rest])))
            rows.append((len(rows), f"https://{host}/{page_index}", page))
    assert (
        collect_sorted_values(
            extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
        )
        == expected
    )


def test_handles_edge_case_malformed_deeply_nested_and_long_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav><script>var p = '<p>no</p>'</script><!-- <p>no</p> -->": "",
        "bare  &lt;text&gt;\n1 < 2 &#233;&amp;amp; &#x1F642;": "bare <text> 1 < 2 é&amp; 🙂",
        '<ARTICLE><P title="a>b">un<b>clo</b>sed<br>line<p>next</div><ul><li>a<li>b': "unclosed line\n\nnext\n\na\n\nb",
        "<article><p>same</p><p>same</p><p hidden>no</p><p>cut <a href='": "same\n\nsame\n\ncut",
        "<div>" * 5000 + "deep" + "</div>" * 5000: "deep",
        "<article>" + "<h2>h</h2><p>p</p>" * 20_000: "\n\n".join("hp" * 20_000),
    }
    rows = [
        (page_id, None if page_id % 2 else f"host{page_id}", page)
        for page_id, page in enumerate(cases)
    ]
    expected = [
        (page_id, text, len(text)) for page_id, text in enumerate(cases.values())
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, rows * 3), layouts_per_wrapper=2
    )
    assert collect_sorted_values(extracted_df, "page_id", "text", "n_chars") == sorted(
        expected * 3
    )
    assert extract_main_text(
        create_pages_df(spark, []).selectExpr(
            "*", "1 AS host", "2 AS text", "3 AS layout"
        )
    ).isEmpty()


def test_mismatches_generalize_to_optional_and_repeated_groups():
    assert (
        induce_wrapper_string("<h1>a</h1><p>b</p>", "<p>c</p><p>d</p>")
        == "(<h1>#text</h1>)?(<p>#text</p>)+"
    )
    pattern = induce_wrapper_string(
        "<p>x</p><dt>a<dd>b", "<p>y</p>" + "<dt>c<dd>d" * 3, "<p>z</p>"
    )
    assert pattern == "<p>#text</p>(<dt>#text</dt><dd>#text</dd>)*"


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<p>a <h2>b</h2> <div> </div> <li>c </li> d <".split())
        ),
        min_size=2,
    )
)
def test_alignment_keeps_every_block_in_exactly_one_slot(pages):
    wrappers, blocks = zip(
        *(build_page_wrapper(tokenize_html("".join(page))) for page in pages)
    )
    for other in wrappers[1:]:
        wrappers[0].absorb(other)
    assigned_indices = [
        index for slot, _ in wrappers[0].slots() for index in slot.fills
    ]
    assert sorted(assigned_indices) == sorted(
        index for page_blocks in blocks for index in range(len(page_blocks))
    )
    assert str(loads(dumps(wrappers[0]))) == str(wrappers[0])
