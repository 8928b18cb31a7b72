"""Quality rules for texts: fixed limits, then a decision list learned from labelled documents.

The list is an ordered set of threshold conjunctions such as ``symbols_per_word > 0.41 and
words > 12``. It is learned from counts that every text gets anyway, can be read and edited
by people, and runs as one chain of Spark conditions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstone.llm.common import documents, stored
from quillstone.llm.shingles import GROUP_BYTES, word_hashes

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SPACES = " \t\n\v\f\r"


def _bytes_where(allowed) -> np.ndarray:
    return np.array([bool(allowed(b)) for b in range(256)])


#: Characters counted by looking at single bytes; every character has one byte that begins it.
COUNTED = {
    "word_chars": _bytes_where(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D or 0x80 <= b < 0xC0)),
    "n_symbols": _bytes_where(lambda b: chr(b) in "#*$%&|<>"),
    "n_capitals": _bytes_where(lambda b: 0x41 <= b <= 0x5A),
    "n_digits": _bytes_where(lambda b: 0x30 <= b <= 0x39),
    "n_marks": _bytes_where(lambda b: chr(b) in "!?"),
}
COUNTS = ["n_words", *COUNTED, "n_dup_lines", "n_repeat_words", "n_distinct_words"]

#: What the rules may look at, as Spark expressions of the counts.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "digits_per_char": "n_digits / word_chars",
    "marks_per_word": "n_marks / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
}


# ---- counts -----------------------------------------------------------------------
def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of five words found twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    windows = words[:n].copy()
    for k in range(1, WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:n + k]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    edges[repeated] += 1
    edges[repeated + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _count_group(texts: Sequence[str], contents: Sequence[bytes]) -> pd.DataFrame:
    data = b"\n".join(contents)
    borders = np.cumsum([0] + [len(c) + 1 for c in contents])
    raw = np.frombuffer(data, dtype=np.uint8)
    starts, hashes = word_hashes(data, fold=False)
    first = np.searchsorted(starts, borders)
    out = {"n_words": np.diff(first)}
    for name, table in COUNTED.items():
        sums = np.concatenate([[0], np.cumsum(table[raw]), [0]])
        sums[-1] = sums[-2]
        out[name] = np.diff(sums[borders])
    lines, repeated, distinct = [], [], []
    for text, a, b in zip(texts, first[:-1].tolist(), first[1:].tolist(), strict=True):
        filled = [x for x in text.split("\n") if x.strip(SPACES)] if "\n" in text else []
        lines.append(len(filled) - len(set(filled)))
        repeated.append(_repeated_words(hashes[a:b]))
        distinct.append(len(np.unique(hashes[a:b])))
    return pd.DataFrame(out | {"n_dup_lines": lines, "n_repeat_words": repeated, "n_distinct_words": distinct},
                        dtype="int64")[COUNTS]


def text_counts(texts: Sequence[str | None]) -> pd.DataFrame:
    """One row of ``COUNTS`` per text; a null text counts as an empty one."""
    parts, group, contents, size = [pd.DataFrame(columns=COUNTS, dtype="int64")], [], [], 0
    with np.errstate(over="ignore"):
        for text in texts:
            group.append("" if text is None else text)
            contents.append(group[-1].encode("utf-8", "replace"))
            size += len(contents[-1])
            if size >= GROUP_BYTES:
                parts.append(_count_group(group, contents))
                group, contents, size = [], [], 0
        if group:
            parts.append(_count_group(group, contents))
    return pd.concat(parts, ignore_index=True)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def count_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield text_counts(texts)


def base_failed() -> Column:
    """Too few words, or too many that stand in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


# ---- decision list ----------------------------------------------------------------
@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool       # value > threshold, or else value <= threshold
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


def _covered(rule: Sequence[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *[c.holds(rows) for c in rule]])


def _best_condition(rows: pd.DataFrame, low: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains the most information about the low-quality rows it keeps."""
    best, p0, n0 = (0.0, None), low.sum(), len(low)
    before = np.log2(p0 / n0)
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        v, hits = values[order], np.cumsum(low[order])
        cuts = np.flatnonzero(v[1:] > v[:-1])
        if not len(cuts):
            continue
        middle = (v[cuts] + v[cuts + 1]) / 2
        under, under_p = cuts + 1, hits[cuts]
        for above, n, p in ((False, under, under_p), (True, n0 - under, p0 - under_p)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
            at = int(np.argmax(gain))
            if gain[at] > best[0] + 1e-9:
                best = (float(gain[at]), Condition(feature, above, float(middle[at])))
    return best


def _precision(rule: Sequence[Condition], rows: pd.DataFrame, low: np.ndarray) -> float:
    """Share of low-quality rows among those covered, drawn towards a half when they are few."""
    covered = _covered(rule, rows)
    return (low[covered].sum() + 1) / (covered.sum() + 2)


def learn_rules(rows: pd.DataFrame, low: np.ndarray, min_precision: float = 0.9,
                max_conditions: int = 4, seed: int = 5) -> list[list[Condition]]:
    """Sequential covering: conjunctions that each find low-quality rows, in order.

    Two thirds of the rows grow a rule condition by condition; the last third prunes it from
    the end. A rule is kept if it is right for ``min_precision`` of the rows it covers there;
    covered rows then leave, and the next rule is learned on the others.
    """
    turn = np.random.default_rng(seed).permutation(len(rows)) % 3
    grow, growing = rows[turn > 0], low[turn > 0]
    check, checking = rows[turn == 0], low[turn == 0]
    found: list[list[Condition]] = []
    while growing.any() and not growing.all():
        rule: list[Condition] = []
        part, part_low = grow, growing
        while len(rule) < max_conditions and not part_low.all():
            _, condition = _best_condition(part, part_low)
            if condition is None:
                break
            inside = condition.holds(part)
            rule, part, part_low = [*rule, condition], part[inside], part_low[inside]
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda r: (_precision(r, check, checking), -len(r)), default=[])
        if not rule or _precision(rule, check, checking) < min_precision:
            break
        found.append(rule)
        left, left_checking = ~_covered(rule, grow), ~_covered(rule, check)
        grow, growing = grow[left], growing[left]
        check, checking = check[left_checking], checking[left_checking]
    return found


def verdict(rules: Sequence[Sequence[Condition]]) -> Column:
    """The list as one Spark expression: false at the first rule that holds, true if none does."""
    chain = None
    for rule in rules:
        holds = F.lit(True)
        for c in rule:
            value = F.expr(FEATURES[c.feature])
            holds &= value > c.threshold if c.above else value <= c.threshold
        chain = F.when(holds, False) if chain is None else chain.when(holds, False)
    return F.lit(True) if chain is None else chain.otherwise(True)


def rules_from_labels(counted: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                      max_rows: int = 20_000, min_precision: float = 0.9) -> list[list[Condition]]:
    """Learn the list from ``labels`` (1: good, 0: low quality; null: not judged).

    About ``max_rows`` of the labelled documents that pass the fixed limits are used, chosen
    by a hash of their id, so that the sample is the same on every run."""
    judged = labels.select(labels[f"`{id_column}`"].alias("id"), labels[f"`{label_column}`"].alias("label")).filter(
        "label is not null")
    known = counted.filter(~base_failed()).join(judged, "id")
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * share)
    sample = chosen.select((F.col("label") == 0).alias("low"),
                           *[F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()]).toPandas()
    sample = sample.sort_values(list(sample.columns), ignore_index=True)
    return learn_rules(sample[list(FEATURES)], sample["low"].to_numpy(dtype=bool), min_precision)


def judge_texts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                max_rows: int = 20_000) -> DataFrame:
    """Counts and verdict of every text: id, ``COUNTS``, base_failed, kept.

    Words are runs of characters other than the six ASCII white-space ones. A text without
    words, or null, fails the fixed limits. A text that passes them is kept unless a learned
    rule holds; without labels there are no rules. Repeated ids are judged row by row; other
    columns of ``docs`` play no part."""
    counted = stored(docs.select(docs[f"`{id_column}`"].alias("id"), count_text(docs[f"`{text_column}`"]).alias("c"))
                     .select("id", "c.*"), "text-counts")
    rules = rules_from_labels(counted, labels, max_rows=max_rows)
    return counted.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts that decided it."""
    found = judge_texts(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")
