"""Article text that must not be lost, on small pages made up for the tests."""

from __future__ import annotations

import random

import pytest

from atmguard.llm.html_text import main_text


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p title='it's'>One two.</p><p>Don't stop.</p><p>Last.</p>", "One two.\n\nDon't stop.\n\nLast."),
        ("<p>First.</p><p class='share-price'>Up.</p><section id='search-methods'><p>How.</p></section>", "First.\n\nUp.\n\nHow."),
        ("<p>First.</p><div class='related-posts'>More</div><ul class='comment-list'><li>Me too</li></ul><div class=\"ad\">Buy</div>", "First."),
        ('<p data-x="a > b">In.</p><img alt=\'5 > 3\'><p>Out.</p>', "In.\n\nOut."),
    ],
)
def test_article_keeps_its_own_text(inside, text):
    assert main_text(f"<body><nav>Menu</nav><article>{inside}</article><footer>End</footer></body>") == text


@pytest.mark.parametrize("seed", range(20))
def test_generated_articles_come_back_whole(seed):
    rng = random.Random(seed)
    words = lambda n: " ".join(rng.choices(["it's", "a", "tree,", "5 &lt; 6", "share", "comment", "Zoë"], k=n))
    blocks = [words(rng.randint(1, 40)) for _ in range(rng.randint(1, 12))]
    attributes = [' title="x > y"', " title='Bob's'", ' class="lead story-text"', ' id="comment-on-trees"', ""]
    tags = [rng.choice(["p", "h2", "blockquote", "li"]) for _ in blocks]
    body = "\n".join(f"<{t}{rng.choice(attributes)}>{b}</{t}>" for t, b in zip(tags, blocks, strict=True))
    page = f"<html><body><header><h2>Site</h2></header><article>{body}</article><aside>{words(60)}</aside></body></html>"
    assert main_text(page) == "\n\n".join(b.replace("&lt;", "<") for b in blocks)
