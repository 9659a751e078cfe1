"""URL rules against checking every rule in turn."""

from __future__ import annotations

import random
import re

from hackledger.llm import urls


def _judge(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_every_rule_in_turn(spark):
    r = random.Random(6)
    hosts = ["com", "example.com", "www.example.com", "a.b.example.com", "net", "x.net", "badexample.com", "", "É.COM", "example.com."]
    found = [f"{s}{h.upper() if r.random() < 0.2 else h}{p}" for s in ("http://", "https://", "x") for h in hosts
             for p in ("", "/", "/en/", "/en/a?q=/en/#x", "/en", "/ES/", "/es/b", "/fr/c", "?u=http://net/es/", "#/en/")]
    found += [None, "", "://", "http://" + "a." * 3000 + "net/es/" + "p" * 5000, "http://www.example.com/en/\nline"]
    found += found[:20]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(found)] * 2, "page_id long, url string, host string, key string")
    more = [("block", f"h{i}.example.com", "/p" * (i % 5)) for i in range(400)]
    for rules in (urls.CRAWL_RULES, urls.CRAWL_RULES + more, []):
        table = spark.createDataFrame(rules, "verdict string, host string, path string")
        for blocks in (1, 256):
            rows = urls.url_verdicts(pages, table, blocks).collect()
            assert len(rows) == 2 * len(found)
            for row in rows:
                assert tuple(row)[1:] == _judge(found[row["page_id"]], rules), found[row["page_id"]]
