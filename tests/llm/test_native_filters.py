import random
from datetime import datetime, timedelta

from assay_matrix.llm.boilerplate_lines import drop_shared_lines
from assay_matrix.llm.dated_lists import judge_captures

from .samples import empty_docs, odd_docs

START = datetime(2025, 1, 1)


def test_captures_meet_the_lists_of_their_day(spark):
    rng = random.Random(4)
    entries = ["a.org", "b.a.org", "org", "c.net", "c.net/page", "b.a.org/x/y"]
    changes = [(e, START + timedelta(days=rng.randrange(60)), rng.random() < 0.6) for e in entries for _ in range(5)]
    hosts = ["a.org", "B.a.org:8080", "xa.org", "c.net", "www.c.net", "user@c.net"]
    captures = [(f"http://{rng.choice(hosts)}{rng.choice(['', '/page?q=1', '/x/y#z', '/'])}", START + timedelta(days=rng.randrange(70))) for _ in range(300)]

    def in_force(entry, at):
        past = [(when, not listed) for e, when, listed in changes if e == entry and when <= at]
        return bool(past) and not max(past)[1]

    got = judge_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp"), spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean"))
    for r in got.collect():
        address = r.url.split("//")[1].split("?")[0].split("#")[0].split("@")[-1].lower().replace(":8080", "")
        host = address.split("/")[0]
        hit = [e for e in entries if in_force(e, r.fetched_at) and (address == e if "/" in e else host == e or host.endswith("." + e))]
        assert (r.host, r.entry) == (host, max(hit, key=len, default=None)) and r.blocked == bool(hit)


def test_hosts_ignore_case_and_final_dot_but_paths_do_not(spark):
    changes = spark.createDataFrame([("A.org/Page", START, True), ("b.org", START, True), ("C.org.", START, True)], "entry string, changed_at timestamp, listed boolean")
    urls = {"http://a.org/page": None, "http://A.ORG./Page": "a.org/Page", "http://b.org./x": "b.org", "http://www.C.org:80/Y": "c.org", "http://b.org.:8080": "b.org"}
    got = judge_captures(spark.createDataFrame([(u, START) for u in urls], "url string, fetched_at timestamp"), changes)
    assert {r.url: r.entry for r in got.collect()} == urls


def test_odd_captures(spark):
    rows = [(None, START, 1), ("", START, 1), ("no address", START, 1), ("http://a.org/", None, 1), ("http://a.org/", START, 1), ("http://a.org/", START, 1)]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, blocked int")
    changes = spark.createDataFrame([("a.org", START, True), ("a.org", START, True), (None, START, True), ("a.org", None, False)], "entry string, changed_at timestamp, listed boolean")
    assert sorted(r.blocked for r in judge_captures(captures, changes).collect()) == [False] * 4 + [True] * 2
    assert not any(r.blocked for r in judge_captures(captures, changes.limit(0)).collect())
    assert judge_captures(captures.limit(0), changes).collect() == []


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own {i}\nmenu\n\n{'notice' if i < 9 else 'footer'}\nown {i}", f"site{i % 12}") for i in range(60)]
    rows += [(100, "menu", None), (None, "menu\nx", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in drop_shared_lines(docs, sites=10).collect()}
    assert len(got) == 62
    assert got[3].text == "own 3\n\nnotice\nown 3" and got[3].n_removed == 1
    assert got[20].text == "own 20\n\nown 20" and (got[20].n_lines, got[20].n_removed) == (5, 2)
    assert (got[100].text, got[100].n_removed) == ("", 1) and got[None].text == "x"


def test_lines_of_white_space_stay(spark):
    text = "menu\r\n\r\n \t\n\x0b\nown"
    docs = spark.createDataFrame([(i, f"{text}{i}", f"site{i}") for i in range(12)], "doc_id long, text string, source string")
    assert {r.text for r in drop_shared_lines(docs).collect()} == {f"\r\n \t\n\x0b\nown{i}" for i in range(12)}


def brute_force(rows, sites):
    """Each row's text without the non-blank lines that enough sites show."""
    spread = {}
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            spread.setdefault(line, set()).update([site] if site is not None else [])
    return sorted((i, "\n".join(x for x in (text or "").split("\n") if not x.strip(" \t\r\x0b\x0c") or len(spread[x]) < sites)) for i, text, _ in rows)


def test_lines_equal_brute_force(spark):
    rng = random.Random(9)
    lines = ["", " ", "\r", *(f"line {n}" for n in range(40))]
    rows = [(i, "\n".join(lines[min(int(rng.expovariate(0.12)), len(lines) - 1)] for _ in range(rng.randint(0, 8))), rng.choice([None, *(f"s{n}" for n in range(14))])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for sites in (3, 10):
        assert sorted((r.doc_id, r.text) for r in drop_shared_lines(docs, sites=sites).collect()) == brute_force(rows, sites)


def test_odd_lines(spark):
    got = drop_shared_lines(odd_docs(spark), sites=1)
    assert got.count() == odd_docs(spark).count() and "_id" in odd_docs(spark).columns
    assert drop_shared_lines(empty_docs(spark)).collect() == []
