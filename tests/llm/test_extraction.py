"""Articles of small made-up pages, each with the text that must remain."""

import pytest

from drawlab.llm.extraction import main_text, parse

ARTICLE = "<h1>Ships &amp; ports</h1><p>A  long\ntext on ships.</p>"
TEXT = "Ships & ports\nA long text on ships."

PAGES = {
    "a form around the whole page": (f"<body><form id=all><nav>Menu</nav><main>{ARTICLE}</main><footer>Foot</footer></form>", TEXT),
    "a form around a page without a marked article": (f"<body><form id=all><nav>Menu</nav><div>{ARTICLE}</div></form>", TEXT),
    "a form in an article": (f"<main>{ARTICLE}<form>Sign up<input></form></main>", TEXT),
    "a name that tells what stands beside": (f'<div class="content with-sidebar">{ARTICLE}</div><div class="sidebar">More</div>', TEXT),
    "a paragraph whose name has a part in common with a widget's": (f'<article>{ARTICLE}<p class="share-price">Shares cost 3.</p></article>', TEXT + "\nShares cost 3."),
    "widgets by name": (f'<article>{ARTICLE}<div class="share-buttons">Tell all</div><p class="ad">Buy</p></article><div id="cookie-notice">Ok?</div>', TEXT),
    "scripts longer than the text": (f"<body><script>{'x' * 500}</script><form>{ARTICLE}</form>", TEXT),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_the_article_remains(name):
    page, text = PAGES[name]
    assert main_text(parse(page)) == text
