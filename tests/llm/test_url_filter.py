import re

import pytest

from coffer.llm import url_filter
from coffer.llm.url_filter import Rule

RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("allow", "shop.com/")]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("no scheme/xxx", "", "", None, "block"),
        ("http://A.Example.ORG/es/1?q#f", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://x.net#a/b?c", "x.net", "", None, "allow"),
        ("http://x.net/porn", "x.net", "/porn", None, "block"),
        ("http://x.net/p%6Frn/", "x.net", "/p%6Frn/", None, "block"),
        ("http://x.net/popcorn-porno1", "x.net", "/popcorn-porno1", None, "allow"),
        ("http://x.net/hot/hot/hot", "x.net", "/hot/hot/hot", None, "allow"),
        ("http://hot.x.net/poker", "hot.x.net", "/poker", None, "block"),
        ("http://shop.com/xxx", "shop.com", "/xxx", "shop.com/", "allow"),
    ],
)
def test_verdicts(url, host, path, rule, verdict):
    found = url_filter.Judge(url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, 2, RULES)(url)
    assert (found["host"], found["path"], found["rule"], found["verdict"]) == (host, path, rule, verdict)


# Made-up URLs, and the front pages of well-known sites.
@pytest.mark.parametrize(
    ("url", "verdict"),
    [
        ("https://www.pornhub.com/", "block"),
        ("https://de.xhamster.com/", "block"),
        ("http://lucky-slots.example.com/en/", "block"),
        ("http://www.freebets.example.net/today", "block"),
        ("http://casino-bonus.example.com/", "block"),
        ("http://x.example.com/buy-xanax-no-prescription", "block"),
        ("http://cheapmeds.example.com/", "block"),
        ("http://fake-rolex.example.com/shop", "block"),
        ("http://adserver.example.com/c?id=1", "block"),
        ("http://adult-videos.example.org/1", "block"),
        ("http://example.com/casino/slots", "block"),
        ("https://en.wikipedia.org/wiki/Casino_Royale_(2006_film)", "allow"),
        ("http://town.example.com/adult-education/adults", "allow"),
        ("http://www.middlesex.example.com/essex/sussex", "allow"),
        ("http://news.example.com/hospital-pharmacy-opens", "allow"),
        ("http://shop.example.com/free-delivery/hot-drinks", "allow"),
        ("http://www.example.com/alphabets/analysis/cocktails", "allow"),
    ],
)
def test_vocabulary(url, verdict):
    assert url_filter.Judge(url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, url_filter.SOFT_LIMIT, ())(url)["verdict"] == verdict


def test_terms_match_a_search_for_each_term():
    judge = url_filter.Judge(url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, 2, ())
    for url in ("sex-cam_sexcam", "hotgirls hot girls", "xxx.xxxvideos.xxx", "hardcore-sex", "bet-betting-bet", "é-sex", "ésex"):
        wanted = {t for t in (*url_filter.STRICT_TERMS, *url_filter.SOFT_TERMS) if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", url)}
        assert {t for terms in judge.terms_in(url) for t in terms} == wanted


def test_as_a_column(spark):
    rows = spark.createDataFrame([(None, 1), ("http://a.org/x", 2), ("http://a.org/x", 2)], "url string, verdict int")
    assert [r.verdict for r in rows.select(url_filter.judge("url", RULES).alias("f")).select("f.*").collect()] == ["allow"] * 3
    assert rows.limit(0).select(url_filter.judge("url")).count() == 0
