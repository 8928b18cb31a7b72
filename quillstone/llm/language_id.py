"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstone.llm.common import documents, stored

UNKNOWN = "und"
#: Bytes that the network reads at a time; longer texts are read in such windows.
WINDOW = 96
#: Windows that advance side by side.
LANES = 1024
HIDDEN = 8
#: Bytes of text that are laid out in windows together.
PIECE_BYTES = 1 << 21


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights of both directions; ``embed`` maps a byte to its input for the three gates."""

    languages: list[str]
    embed: np.ndarray    # direction, byte, 3 * hidden: update, reset, candidate
    recur: np.ndarray    # direction, hidden, 3 * hidden
    out: np.ndarray      # direction, hidden, language
    bias: np.ndarray     # language

    def states(self, window: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, lane, hidden) for bytes (time, lane), read in one direction."""
        steps, lanes = window.shape
        h, u = self.recur.shape[1], self.recur[direction]
        state = np.zeros((lanes, h), dtype=np.float32)
        states = np.empty((steps, lanes, h), dtype=np.float32)
        for t in range(steps) if direction == 0 else range(steps - 1, -1, -1):
            given, carried = self.embed[direction][window[t]], state @ u
            gates = _sigmoid(given[:, :2 * h] + carried[:, :2 * h])
            new = np.tanh(given[:, 2 * h:] + gates[:, h:] * carried[:, 2 * h:])
            if keep is not None:
                keep.append((t, state, gates, new, carried[:, 2 * h:]))
            state = state + gates[:, :h] * (new - state)
            states[t] = state
        return states

    def probabilities(self, window: np.ndarray) -> np.ndarray:
        """The languages' probabilities at every position: (time, lane, language)."""
        score = self.states(window, 0) @ self.out[0] + self.states(window, 1) @ self.out[1] + self.bias
        score = np.exp(score - score.max(axis=2, keepdims=True))
        return score / score.sum(axis=2, keepdims=True)

    def gradients(self, window: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the cross entropy, summed over all positions."""
        kept: tuple[list, list] = ([], [])
        states = [self.states(window, d, kept[d]) for d in (0, 1)]
        score = states[0] @ self.out[0] + states[1] @ self.out[1] + self.bias
        score = np.exp(score - score.max(axis=2, keepdims=True))
        error = score / score.sum(axis=2, keepdims=True)
        error[:, np.arange(len(label)), label] -= 1
        error /= window.size
        h = self.recur.shape[1]
        embed, recur, out = (np.zeros_like(x) for x in (self.embed, self.recur, self.out))
        for d in (0, 1):
            out[d] = np.tensordot(states[d], error, axes=([0, 1], [0, 1]))
            back, flow = error @ self.out[d].T, np.zeros_like(states[d][0])
            for t, before, gates, new, carried in reversed(kept[d]):
                flow = flow + back[t]
                update, reset = gates[:, :h], gates[:, h:]
                d_new = flow * update * (1 - new * new)
                d_gates = np.hstack([flow * (new - before), d_new * carried]) * gates * (1 - gates)
                given = np.hstack([d_gates, d_new])
                through = np.hstack([d_gates, d_new * reset])
                np.add.at(embed[d], window[t], given)
                recur[d] += before.T @ through
                flow = flow * (1 - update) + through @ self.recur[d].T
        return [embed, recur, out, error.sum(axis=(0, 1))]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 240,
          batch: int = 128, rate: float = 0.02, seed: int = 5) -> Network:
    """Fit by Adam on windows (row, WINDOW) of bytes with the numbers of their languages."""
    rng, h, n = np.random.default_rng(seed), HIDDEN, len(languages)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(h)).astype(np.float32)  # noise of unit gain
    net = Network(languages, 0.5 * draw(2, 256, 3 * h), draw(2, h, 3 * h), draw(2, h, n), np.zeros(n, np.float32))
    weights = [net.embed, net.recur, net.out, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), batch)
        pace = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for w, g, a, b in zip(weights, net.gradients(windows[rows].T, labels[rows]), first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= pace * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return net


def training_windows(labelled: DataFrame, per_language: int, seed: int = 5) -> DataFrame:
    """(lang, part): one stretch of WINDOW bytes from each of at most ``per_language`` texts.

    ``labelled`` has id, text and lang. Texts are picked by a seeded hash of their id.
    """
    content = F.col("text").cast("binary")
    mixed = F.xxhash64(F.lit(seed), "id")
    start = F.pmod(mixed, F.greatest(F.octet_length("text") - WINDOW, F.lit(1)).cast("long")).cast("int") + 1
    picked = Window.partitionBy("lang").orderBy("mixed", "part")
    return (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", mixed.alias("mixed"), F.substring(content, start, F.lit(WINDOW)).alias("part"))
            .withColumn("place", F.row_number().over(picked)).filter(F.col("place") <= per_language)
            .select("lang", "part"))


def fit(labelled: DataFrame, per_language: int = 1500) -> Network | None:
    """Train on a bounded sample: ``per_language`` texts of each language at most.

    Returns None where no text has both letters and a language.
    """
    rows = training_windows(labelled, per_language).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["part"])))
    languages = sorted({r["lang"] for r in rows})
    windows = np.frombuffer(b"".join(bytes(r["part"]).ljust(WINDOW) for r in rows), np.uint8).reshape(-1, WINDOW)
    numbers = np.array([languages.index(r["lang"]) for r in rows])
    share = np.random.default_rng(1).permutation(len(rows))
    return train(windows[share], numbers[share], languages)


def _windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of WINDOW, with each row's text and its used length."""
    lengths = np.array([len(t) for t in texts])
    count = -(-lengths // WINDOW)
    data = b"".join(t.ljust(c * WINDOW) for t, c in zip(texts, count.tolist(), strict=True))
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return (np.frombuffer(data, np.uint8).reshape(-1, WINDOW), owner,
            np.minimum(WINDOW, lengths[owner] - place * WINDOW))


def pooled(net: Network, texts: list[bytes]) -> np.ndarray:
    """Each text's probabilities: the mean of those at all of its positions."""
    windows, owner, used = _windows_of(texts)
    total = np.zeros((len(texts), len(net.languages)))
    for at in range(0, len(windows), LANES):
        part = slice(at, at + LANES)
        at_each = net.probabilities(np.ascontiguousarray(windows[part].T))
        if used[part].min() < WINDOW:
            at_each *= (np.arange(WINDOW)[:, None] < used[part])[:, :, None]
        np.add.at(total, owner[part], at_each.sum(axis=0))
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def _pieces(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about PIECE_BYTES, so that memory does not follow the batch."""
    piece, size = [], 0
    for text in texts:
        piece.append(text)
        size += len(text)
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def identify(texts: DataFrame, net: Network | None, text: str = "text") -> DataFrame:
    """``texts`` with lang_pred and score, the pooled probability of that language.

    Every byte of the text counts. A text that is null or has no letter is ``und`` with
    score 0, and so are all texts when there is no network. Input columns named lang_pred
    or score are replaced.
    """
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = (b"" if t is None else t.encode("utf-8", "replace") for t in batch)
            found = np.concatenate([np.empty((0, len(net.languages))), *[pooled(net, part) for part in _pieces(contents)]])
            best = found.argmax(axis=1)
            yield pd.DataFrame({"lang": np.array(net.languages, dtype=object)[best],
                                "score": found[np.arange(len(best)), best]})

    rest = [texts[f"`{c}`"] for c in texts.columns if c not in ("lang_pred", "score")]
    if net is None:
        return texts.select(*rest, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.coalesce(texts[f"`{text}`"].rlike(r"\p{L}"), F.lit(False))
    guess = F.pandas_udf(label, "lang string, score double")(texts[f"`{text}`"])
    marked = texts.select(F.struct(*rest).alias("row"), readable.alias("readable"), guess.alias("guess"))
    return marked.select("row.*", F.when(F.col("readable"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("readable"), F.col("guess.score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids that no training sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_on_documents(docs: DataFrame) -> Network | None:
    return fit(docs.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, data_dir)
    found = identify(docs.select("doc_id", "text"), fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts labelled ``und``. Keeps the columns.

    The score does not count: texts that mix languages, or whose language resembles others,
    have low scores and may be clean. Rows that share a doc_id stay if one of them has a
    language. Only ids travel with the labels: whole rows never wait for the network.
    """
    found = identify(docs.select("doc_id", "text"), fit_on_documents(docs)).select("doc_id", "lang_pred")
    unknown = (stored(found, "languages").groupBy(F.col("doc_id").alias("id"))
               .agg(F.every(F.col("lang_pred") == UNKNOWN).alias("unknown")).filter("unknown").select("id"))
    # Stored, so that its true size decides whether the documents must be shuffled at all.
    gone = stored(unknown, "without-language")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["id"]), "left_anti")
