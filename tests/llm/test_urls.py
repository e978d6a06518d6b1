"""Rules by hand, scores against a model that counts substrings one by one, accuracy on held-out URLs."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from panelbrew.llm.urls import BACK_OFF, CONTEXT, RULES, _ask, _score, judge_urls, judged_pages


def plain_score(url: str, allowed: list[str], blocked: list[str]) -> float:
    def mean(others: list[str]) -> float:
        marked = [b"\xfe" + u.encode() + b"\xff" for u in others]

        def times(part: bytes) -> int:
            return sum(text[k:k + len(part)] == part for text in marked for k in range(0 if part else 1, len(text)))

        text = b"\xfe" + url.encode() + b"\xff"
        total = 0.0
        for k in range(1, len(text)):
            chance = 1 / 256
            for size in range(min(CONTEXT, k) + 1):
                context = text[k - size:k]
                chance = (times(context + text[k:k + 1]) * (times(context) > 0) + BACK_OFF * chance) / (times(context) + BACK_OFF)
            total += math.log(chance)
        return total / (len(text) - 1)

    return mean(allowed) - mean(blocked)


def test_score_equals_counting_substrings():
    rows = [("http://a.org/x", True, 0), ("http://a.org/yy", True, 1), ("http://bad.com/x", False, 0), ("http://bad.com/é", False, 1),
            ("http://a.com/", None, 0), ("", None, 1), ("aaaaaaaaaa", True, 1)]
    urls = pa.table({"chunk": [0] * len(rows), "url": pa.chunked_array([[r[0] for r in rows]]), "allow": [r[1] for r in rows],
                     "half": [r[2] for r in rows]})
    scores = _score(urls, _ask(urls))
    for (url, decided, half), score in zip(rows, scores):
        others = [r for r in rows if r[1] is not None and (decided is None or r[2] != half)]
        assert math.isclose(score, plain_score(url, [r[0] for r in others if r[1]], [r[0] for r in others if not r[1]]), abs_tol=1e-12)


def test_longest_rule_decides(spark):
    urls = ["http://Example.ORG/es/1", "https://www.example.org/en/12?q=/es/", "http://myexample.org/es/", "http://a.com/fr/://x/de/",
            "http://a.com?x=/fr/", "http://org", "x://a.b.com/de/#t", "http://a.net/fr/", "a.org/", None, "", "http://com/fr/\n/y"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, host string")
    found = {r.key: (r.host, r.path, r.rule, r.verdict if r.rule else None) for r in judge_urls(pages).collect()}
    assert found == {
        0: ("example.org", "/es/1", "example.org/es/", "block"), 1: ("www.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("myexample.org", "/es/", "org/", "allow"), 3: ("a.com", "/fr/://x/de/", "com/fr/", "allow"), 4: ("a.com", "", None, None),
        5: ("org", "", None, None), 6: ("a.b.com", "/de/", "com/de/", "block"), 7: ("a.net", "/fr/", None, None),
        8: ("", "", None, None), 9: ("", "", None, None), 10: ("", "", None, None), 11: ("com", "/fr/\n/y", "com/fr/", "allow")}


def test_models_judge_urls_without_a_rule(spark):
    # made-up addresses: what is sold under blocked paths is also sold elsewhere
    good, bad = ("library", "museum", "school"), ("casino", "pills", "jackpot")
    known = ([f"http://{w}{k}.org/{w}/{k}" for w in good for k in range(60)]
             + [f"http://{w}{k}.com/de/{w}/{k}" for w in bad for k in range(60)])
    new = [f"http://{w}{k}.net/{w}/{k}" for w in good + bad for k in range(60, 100)]
    pages = spark.createDataFrame([(u,) for u in known + new], "url string")
    found = judge_urls(pages, key="url").where("rule IS NULL").collect()
    assert len(found) == len(new)
    right = sum((r.verdict == "allow") == any(w in r.key for w in good) for r in found)
    assert right > 0.95 * len(found)


def test_odd_tables(spark):
    schema = "page_id long, url string, rule string"
    assert judge_urls(spark.createDataFrame([], schema)).count() == 0
    # one address fills the table, also without an id; nothing is blocked, so everything is allowed
    rows = [(None, "http://a.org/" + "x" * 100_000, None)] * 3 + [(1, "http://a.net/", "z")] * 2
    found = judge_urls(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 5 and {r.verdict for r in found} == {"allow"}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_every_page_is_judged(spark, folder, request):
    base = request.getfixturevalue(folder)
    found = judged_pages(spark, base).collect()
    assert sorted(r.page_id for r in found) == sorted(r.page_id for r in spark.read.parquet(f"{base}/pages.parquet").collect())
    verdicts = {rule.name: "allow" if rule.allow else "block" for rule in RULES}
    assert all(r.verdict == verdicts[r.rule] for r in found if r.rule)
