import os
import re

import numpy as np
import pytest

from quarry.llm import html_extraction
from quarry.llm.html_extraction import main_text, with_main_text

STORY = "The river rose overnight, and by noon the lower fields were under water. Nobody was hurt."


def test_article_without_its_surroundings():
    # An invented page.
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
    <body class="page with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home, sweet home</a></ul></nav>
    <div class="cookie-notice">We use cookies, a lot of them, all day long.</div>
    <article><header><h1>Flood &amp; mud</h1></header><p><b>{STORY}<br>Next   line&nbsp;here<p>Short.</p>
    <ul><li>One<li>Two</ul><aside>Ad text</aside><form>Your name, please</form></article>
    <section id="comments"><p>{STORY} I liked it, {STORY}</p></section><footer>&copy; 2024</footer>"""
    assert main_text(page) == f"Flood & mud\n{STORY} Next line here\nShort.\nOne\nTwo"


def test_page_without_semantic_tags():
    menu = "".join(f"<li><a href='/{i}'>Link number {i}</a></li>" for i in range(9))
    page = f"<body><div><ul>{menu}</ul></div><div><h2>Title</h2><p>{STORY}</p><p>Yes.</p><p>{STORY}</p></div><div>Imprint</div>"
    assert main_text(page) == f"Title\n{STORY}\nYes.\n{STORY}"


def test_one_paragraph_outweighs_the_rest():
    long, short = STORY * 10, STORY
    menu = "".join(f"<li><a href='/{i}'>Link number {i}</a></li>" for i in range(9))
    pages = {
        f"<div><h1>Title</h1><p>{long}</p><p>{short}</p></div>": f"Title\n{long}\n{short}",
        f"<div><h1>Title</h1><p>{long}</p></div>": f"Title\n{long}",
        f"<div><h1>Title</h1><div>{long}</div></div>": f"Title\n{long}",
        f"<div>{long}<ul><li>One<li>Two</ul></div>": f"{long}\nOne\nTwo",
        f"<div><section><p>{long}</p></section><section><h2>More</h2><p>{short}</p></section></div>": f"{long}\nMore\n{short}",
    }
    for html, text in pages.items():
        assert main_text(html) == text
        assert main_text(f"<body><div><ul>{menu}</ul></div>{html}<div>Imprint</div>") == text


#: Invented pages whose elements are named like something beside the article: the page, and its text.
MISLEADING = [
    (f'<div class="no-sidebar"><h1>Flood</h1><p>{STORY}</p><p>{STORY}</p></div>', f"Flood\n{STORY}\n{STORY}"),
    (f'<div class="elementor-widget-container"><h1>Flood</h1><p>{STORY}</p></div>', f"Flood\n{STORY}"),
    (f'<form action="/"><div><h1>Flood</h1><p>{STORY}</p></div></form>', f"Flood\n{STORY}"),
    (f'<article><h1>Flood</h1><p>{STORY}</p><p class="social">{STORY}</p></article>', f"Flood\n{STORY}\n{STORY}"),
    (
        f'<article><h1>Flood</h1><p>{STORY}</p><section id="search-engines"><h2>Engines</h2><p>{STORY}</p></section></article>',
        f"Flood\n{STORY}\nEngines\n{STORY}",
    ),
]
BESIDE = "<div>All rights reserved. Contact us.</div>"


@pytest.mark.parametrize("html, text", MISLEADING)
def test_scores_outweigh_names(monkeypatch, html, text):
    assert main_text(html) == text
    assert main_text(f"<body><nav>Home</nav>{html}{BESIDE}") == text
    assert main_text(f'<body><div class="sidebar">{STORY}</div>{html}<div class="comments"><p>{STORY * 9}</p></div>{BESIDE}') == text
    # The scores make the choice: without them the text beside the article stays.
    monkeypatch.setattr(html_extraction, "path_scores", lambda blocks: (np.ones(len(blocks)), np.ones(len(blocks))))
    assert main_text(f"<body><nav>Home</nav>{html}{BESIDE}") != text


def test_named_regions_inside_an_article():
    # An invented page.
    share = '<div class="share">Share this</div><form>Your name, please</form>'
    comments = f'<div class="comments"><p>{STORY}</p></div>'
    assert main_text(f"<article><h1>Flood</h1>{share}<p>{STORY}</p>{comments}</article>") == f"Flood\n{STORY}"


def test_odd_pages():
    assert [main_text(h) for h in (None, "", "<", "<p></p>", "<script>x", "<nav>menu</nav>")] == ["", "", "<", "", "", ""]
    assert main_text("just text") == "just text"
    assert main_text("<article><p>a</article></div></p><p>") == "a"
    assert main_text("<div>" * 3000 + "deep")


def test_whole_article_of_every_page(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "pages.parquet"))
    for row in with_main_text(pages, to="html_text").collect():
        article = re.search(r"<article>(.*?)</article>", row.html or "", re.S)
        plain = re.sub(r"<[^>]*>", " ", article[1]) if article else ""
        plain = plain.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"').replace("&#x27;", "'").replace("&amp;", "&")
        assert row.html_text.split() == plain.split()
