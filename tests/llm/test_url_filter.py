import pytest

from charweave.llm.url_filter import HostRule, judge_urls

RULES = [
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("org", "/fr/", "allow"),
]
LISTED = ["http://www.bad.example.com/a/?utm_source=x", "https://bad.example.com/q?b=2&a=1#top", None, "no url", "http://fr.org/fr/x"]
# url, host, path, rule, verdict
CASES = [
    ("http://x.example.net/en/1", "x.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://X.Example.NET/de/1", "x.example.net", "/de/1", "net/", "block"),
    ("http://net", "net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://dotnet/", "dotnet", "/", None, "allow"),
    ("https://bad.example.com/a", "bad.example.com", "/a", None, "block"),
    ("https://bad.example.com/a/b", "bad.example.com", "/a/b", None, "allow"),
    ("ftp://bad.example.com/q?a=1&b=2", "bad.example.com", "/q", None, "block"),
    ("ftp://bad.example.com/q?a=1", "bad.example.com", "/q", None, "allow"),
    ("http://fr.org/fr/x", "fr.org", "/fr/x", "org/fr/", "allow"),
    ("http://É.com?x://y/z", "É.com", "", None, "allow"),
    ("://h#f", "h", "", None, "allow"),
    ("no url", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture()
def pages(spark):
    rows = [(i, url, "kept out") for i, (url, *_) in enumerate(CASES)]
    # Page 0 comes twice, and a column has the name of a result.
    return spark.createDataFrame([*rows, rows[0]], "page_id long, url string, verdict string")


def test_rules_and_list(spark, pages):
    listed = spark.createDataFrame([(u,) for u in [*LISTED, *LISTED]], "url string")
    got = sorted(tuple(r) for r in judge_urls(pages, listed, RULES).drop("listed").collect())
    want = [(i, *rest) for i, (_, *rest) in enumerate(CASES)]
    assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in sorted([*want, want[0]])]


def test_filter_passes_every_listed_url(spark):
    urls = spark.range(3000).selectExpr("id page_id", "concat('http://h', id % 7, '.com/', id) url")
    listed = urls.where("page_id % 3 = 0").selectExpr("url")
    blocked = judge_urls(urls, listed).where("verdict = 'block'")
    assert blocked.count() == 1000 and blocked.where("page_id % 3 <> 0").count() == 0


def test_empty_tables(spark, pages):
    nothing = spark.createDataFrame([], "url string")
    assert judge_urls(pages, nothing).where("verdict = 'block'").count() == 0
    assert judge_urls(pages.limit(0), nothing, RULES).count() == 0
