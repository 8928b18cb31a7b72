"""Counts against plain Python and learned rules against held-out labels. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from quillstone.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words long, kept string"


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            repeated.update(range(i, i + 5))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(set(words)))


def sentence(rng, n):
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Good prose; texts full of symbols; texts in capitals; all with their label."""
    rng, out = random.Random(1), []
    for i in range(900):
        text = sentence(rng, rng.randint(12, 90)).capitalize() + "."
        kind = i % 6
        if kind == 0:
            text = text.replace(" ", " $$$ ")
        elif kind == 1:
            text = text.upper()
        out.append((i, text, int(kind > 1)))
    return out


def test_counts_equal_plain_python(corpus):
    rng = random.Random(8)
    line = sentence(rng, 6)
    texts = [t for _, t, _ in corpus[:40]] + [
        None, "", " \n\t\n", "one", "a b c d e a b c d e", f"{line}\n{line}\n\n \n{line} ", "x " * 4000,
        "é漢🙂   word #<>|", "a\nA\na", sentence(rng, 30_000)]
    found = quality_rules.text_counts(texts)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words"]
    assert [tuple(row) for row in found[names].to_numpy().tolist()] == [expected(t) for t in texts]


def test_learned_rules_hold_on_other_documents(spark, corpus):
    docs = spark.createDataFrame([(i, t, 0, "") for i, t, _ in corpus], SCHEMA)
    labels = spark.createDataFrame([(i, label) for i, _, label in corpus if i % 5] + [(0, None)], "doc_id long, quality int")
    found = {r["id"]: r["kept"] for r in quality_rules.judge_texts(docs, labels).collect()}
    held_out = [(found[i], bool(label)) for i, _, label in corpus if i % 5 == 0]
    assert len(found) == len(corpus)
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(kept for kept, good in held_out if good)


def test_fixed_limits_and_missing_labels(spark):
    rows = [(1, "a b c d e f g h i", 0, ""), (2, "a b c d e f g h i j", 0, ""), (3, None, 0, ""), (4, "a b c d e " * 3, 0, "")]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = quality_rules.judge_texts(docs, labels).collect()
    assert {r["id"]: (r["base_failed"], r["kept"]) for r in found} == {
        1: (True, False), 2: (False, True), 3: (True, False), 4: (True, False)}
    assert quality_rules.judge_texts(docs.limit(0), labels).count() == 0
