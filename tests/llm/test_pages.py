"""Pages that real sites serve, each made up here around the same text."""

import pytest

from salesmart.llm.pages import extract

TEXT = "The valley lies hidden behind two ridges. " * 12
PAGES = {
    "form": f"<body><form method=post><nav>Home</nav><div class=page><p>{TEXT}</p></div><button>Go</button></form></body>",
    "small form": f"<body><div><p>{TEXT}</p></div><form><label>Your name</label><p>Leave it here.</p></form></body>",
    "words in values": f'<article title="The hidden valley" data-role="navigation" data-id="menu"><p>{TEXT}</p></article>',
    "closed drawing": f"<body><div><svg/><p>{TEXT}</p><svg viewBox='0 0 1 1'><text>x</text></svg></div></body>",
    "links outside": f"<body><div><ul><li><a href=/>One</a> | <a href=/2>Two</a></li></ul><div class=body><p>{TEXT}</p></div></div></body>",
    "really hidden": f'<body><div hidden><p>{TEXT * 3}</p></div><div role="navigation">Menu</div><p>{TEXT}</p></body>',
}


@pytest.fixture(scope="module")
def found(spark):
    lead = f"<div class=post><h1>Valleys</h1><p>A lead.</p><div class=entry-content><p>{TEXT}</p></div></div>"
    pages = {**PAGES, "lead": lead, "long": f"<main>{f'<p>{TEXT}</p>' * 3000}</main>"}
    rows = [(i, f"http://{i}.example/", source) for i, source in enumerate(pages.values())]
    texts = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return dict(zip(pages, (texts[i] for i in range(len(rows)))))


@pytest.mark.parametrize("name", PAGES)
def test_only_the_article_is_left(found, name):
    assert found[name] == TEXT.strip()


def test_title_and_lead_before_an_inner_container_stay(found):
    assert found["lead"] == f"Valleys A lead. {TEXT.strip()}"


def test_a_long_page_is_read_to_its_end(found):
    assert found["long"] == " ".join([TEXT.strip()] * 3000)


def test_no_pages(spark):
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
