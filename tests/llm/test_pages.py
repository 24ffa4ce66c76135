"""URL rules against a plain loop over all rules, and archives written and read back."""

import hashlib

import zstandard

from shopscope.llm.queries import SITE_RULES
from shopscope.llm.url_rules import SPAM_RULES, judge_urls, whole_words
from shopscope.llm.warc import parse_record, read_archives, record, write_archives

URLS = [
    "http://example.org/es/1", "https://a.EXAMPLE.org/en/12?x=/es/", "https://a.example.org/en/2#t", "http://example.com/fr/",
    "http://x.com/de/a", "http://notexample.org/es/", "http://org/x", "http://example.org", "no scheme", "", None, "http://",
    "ftp://b.com?u=http://x.org/es/", "https://www.cheap-pills.example.com/en/1", "https://cheap-pills.example.org/en/1",
    "http://x.net/a/wp-login.php?x", "http://y.org/\n/es/", "http://xcheap-pills.example.com/", "a://B.COM/FR/", "http://c.com/fr/http://d.org/es/",
    "http://x.net/go/www.example.org/es/1", "http://cheap-pills.com/go/a.org/x", "http://x.net/web/http://b.com/de/", "http://x.net/.org/",
]


def expected(url):
    after = (url or "").partition("://")[2]
    cut = min([after.find(c) for c in "/?#" if c in after] or [len(after)])
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in after[:cut])
    path = after[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule in SITE_RULES:
        site, _, rest = rule.name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + rest):
            fits.append((len(rule.name), rule.name, rule.verdict))
    spam = any(x in f".{host}{path}" for x in (".cheap-pills.", "/wp-login.php"))
    best = max(fits, default=(0, None, "block" if spam else "allow"))
    return host, path, best[1], best[2]


def test_urls_against_all_rules(spark):
    rows = [(i, u, "old") for i, u in enumerate(URLS * 2)]
    found = judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), (*SITE_RULES, *SPAM_RULES))
    for r in found.collect():
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url


def test_words_next_to_a_wildcard_do_not_count():
    assert whole_words("*.example.org/en/1*") == {"example", "org", "en"}


def test_no_pages_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id int, url string")
    assert judge_urls(none, SITE_RULES).collect() == []
    assert judge_urls(spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string"), []).first().verdict == "allow"


def test_archives_round_trip(spark, tmp_path):
    html = ["<html>" + f"<p>page {i} text</p>" * (5 + i % 7) for i in range(60)]
    rows = [(i, f"http://a.org/{i}", h) for i, h in enumerate(html)]
    rows += [(100 + i, "http://b.org/\r\nX: 1", html[4]) for i in range(20)] + [(200, None, None), (201, "u", ""), (202, "u", "short"),
             (203, "u", "short"), (None, "u", html[4]), (-1, "é", html[5]), (204, "u", "ü" * 60), (205, "u", "ü" * 60), (3, "u", html[3])]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a")).collect()
    first = {}
    for i, _, h in rows:
        if i is not None and h and len(h.encode()) >= 100:
            first[h] = min(i, first.get(h, i))
    wanted = []
    for i, url, h in rows:
        data = (h or "").encode()
        refers = first.get(h) if first.get(h) != i else None
        wanted.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers,
                       None if refers is not None else data, None))
    key = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "problem")
    assert sorted(map(str, wanted)) == sorted(str(tuple(bytes(r[k]) if k == "payload" and r[k] is not None else r[k] for k in key)) for r in found)


def test_damage_is_reported(spark, tmp_path):
    good = record(1, "u", b"x" * 50, hashlib.sha256(b"x" * 50).hexdigest(), 50, None, "2026-01-01T00:00:00Z")
    assert parse_record(good)["payload"] == b"x" * 50
    pack = zstandard.ZstdCompressor().compress
    broken = [good.replace(b"xx\r\n\r\n", b"xy\r\n\r\n"), good[:-4], good.replace(b"WARC-Date", b"WARC-Dote"), b"junk"]
    (tmp_path / "x.warc.zst").write_bytes(b"".join(map(pack, [good, *broken])) + pack(good)[:-9])
    problems = [r.problem for r in read_archives(spark, str(tmp_path)).collect()]
    assert problems[0] is None and len(problems) == 6 and all(problems[1:])


def test_no_pages_to_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
