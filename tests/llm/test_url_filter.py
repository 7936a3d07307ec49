"""URL rules and alias decisions on addresses made up for the test."""

from haulgeo.llm.url_filter import judge_urls, page_links

PAGES = [
    (1, "https://A.Example.ORG/es/x?q#f", None), (2, "http://example.org/en/12", ""), (3, "http://x.example.org/en/2", None), (4, "http://b.com/fr/", None),
    (5, "http://b.com/de/", None), (6, "http://notexample.org?x", None), (7, None, None), (8, "mailto:someone", "x"), (9, "http://example.org/es", None),
    (10, "http://old.net/a#top", '<LINK  rel="canonical" href="https://b.com/de/1">'),
    (11, "https://old.net/b", "<meta http-equiv='refresh' content='0; url=/a'>"),
    (12, "http://both.net/", '<link href="http://both.net/x" rel=canonical>'), (13, "http://alone.net/", "<p>"), (13, "http://alone.net/", "<p>"),
    (14, "http://c.com/es/", '<link rel="canonical" href="both.html">'),
]
LINKS = [("http://both.net/x", "http://b.com/de/"), ("http://both.net/x", "http://b.com/fr/")]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    links = page_links(pages)
    assert {tuple(r) for r in links.collect()} == {
        ("http://old.net/a#top", "https://b.com/de/1"), ("https://old.net/b", "http://old.net/a"), ("http://both.net/", "http://both.net/x"), ("http://c.com/es/", "http://c.com/es/both.html"),
    }
    got = judge_urls(pages, links.unionByName(spark.createDataFrame(LINKS, "url string, target string"))).collect()
    assert len(got) == len(PAGES)
    assert {tuple(r) for r in got} == {
        (1, "a.example.org", "/es/x", "example.org/es/", "block"), (2, "example.org", "/en/12", "example.org/en/1", "block"), (3, "x.example.org", "/en/2", "org/", "allow"),
        (4, "b.com", "/fr/", "com/fr/", "allow"), (5, "b.com", "/de/", "com/de/", "block"), (6, "notexample.org", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "", "", None, "allow"), (9, "example.org", "/es", "org/", "allow"), (10, "old.net", "/a", None, "block"), (11, "old.net", "/b", None, "block"),
        (12, "both.net", "/", None, "allow"), (13, "alone.net", "/", None, "allow"), (14, "c.com", "/es/", None, "allow"),
    }


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, page_links(pages)).count() == 0
