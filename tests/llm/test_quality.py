"""Rule counts against plain Python, and host verdicts on hand-made hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from panelbrew.llm.quality import judge_hosts, rule_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "x # <b>\nx # <b>\n\n", "😀é\x0b b\x85c d " * 30]
    for _ in range(60):
        size = rng.choice([5, 60, 200])
        texts.append("".join(rng.choice(["a", "b", "ç", "d#", "e", "f", "gg", "h%"] + [f"w{k}" for k in range(size)])
                             + rng.choice([" ", "  ", "\n", "\r\n"]) for _ in range(size)))
    docs = spark.createDataFrame([(k, t, "h", "old") for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_words string")
    for r in rule_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)


def test_only_hosts_that_mostly_fail_are_rejected(spark):
    hosts = {"good": (2, 200), "mixed": (60, 120), "bad": (195, 200), "small": (1, 1), None: (5, 10)}
    rows = [(h, k < failed) for h, (failed, total) in hosts.items() for k in range(total)]
    kept = judge_hosts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()
    by_host = Counter(r.source for r in kept if r.kept)
    assert by_host == {"good": 198, "mixed": 60, None: 5}
    assert len(kept) == len(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_hosts(rule_counts(docs)).collect() == []
