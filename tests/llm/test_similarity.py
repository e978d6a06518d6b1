"""Near-duplicate groups against the comparison of all pairs."""

from __future__ import annotations

import random
import re

from panelbrew.llm.components import components
from panelbrew.llm.similarity import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingle_set(text, width):
    words = WORD.findall(lowered(text))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


def groups(sets, percent):
    parent = list(range(len(sets)))

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, x in enumerate(sets):
        for j in range(i):
            same = len(x & sets[j])
            if same and 100 * same >= percent * (len(x) + len(sets[j]) - same):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(k) for k in range(len(sets))]


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"Wörd{k}" for k in range(80)]
    masters = [rng.choices(vocabulary, k=rng.choice([3, 12, 60, 150])) for _ in range(8)]
    common = rng.choices(vocabulary, k=20)
    texts = []
    for _ in range(260):
        words = list(rng.choice(masters))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if rng.random() < 0.2:
            words += common
        texts.append(rng.choice([" ", "\n"]).join(words) if rng.random() < 0.8 else " ".join(words).upper())
    texts += [None, "", " \n", "one", "ONE", "one two", texts[0], texts[0]]
    wanted = [shingle_set(t, 5) for t in texts]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in near_duplicates(docs.repartition(4)).collect()}
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in wanted]
    assert [found[k].component_id for k in range(len(texts))] == groups(wanted, 80)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 140)]
    found = {r.node: r.root for r in components(spark.createDataFrame(path + star + [(7, 7)], "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
