"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from quillstone.llm import lexical_search
from quillstone.llm.lexical_search import search_texts

TERM = re.compile(lexical_search.TERM)
DOCS, QUERIES = "doc_id long, text string, term string, segment long", "item_id string, text string, weight long"


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans(lexical_search.CAPITALS, lexical_search.SMALL)))


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for query, text, *_ in queries:
        scored = []
        for i, c in counts:
            norm = 75 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * norm)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(found)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeé漢", k=rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 20, 90]))) for _ in range(900)]
    texts += [texts[5]] * 80 + [None, "", "., !", "Zebra-zebra ZEBRA", "zebra", " ".join(vocabulary) * 30]
    return [(i * 7 % 1009, t, "x", 1) for i, t in enumerate(texts)]


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 4)
    rng = random.Random(4)
    filled = [text for _, text, *_ in docs if text]
    queries = [("copies", docs[5][1], 0)] + [(f"q{i}", " ".join(rng.choice(filled).split()[:30]), 0) for i in range(12)]
    queries += [("none", None, 0), ("unknown", "qqqq", 0), ("repeats", "ZEBRA zebra a a a", 0)]
    found = search_texts(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(queries, QUERIES), 10)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 10)


def test_empty_tables_give_nothing(spark, docs):
    some, asked = spark.createDataFrame(docs[:5], DOCS), spark.createDataFrame([("q", "a", 0)], QUERIES)
    assert search_texts(some.limit(0), asked).count() == 0
    assert search_texts(some, asked.limit(0)).count() == 0
