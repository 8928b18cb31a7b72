"""Corpus operators against brute force on small rows, odd ones included. All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from quillstone.llm import (byte_bpe, exact_dedup, language_id, mixing, near_dedup,
                            sharding, vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, run long, rank long, n long"


def words(rng, n):
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, ties, null, empty, blank and very long texts."""
    rng = random.Random(7)
    base, passage = words(rng, 150), words(rng, 60)
    out = [base, base, base + " more", base.replace(" ", "  ", 3), "Upper " + base, None, "", " \t\n", "one", "two words",
           "a" * 700, "ab" * 400, passage, f"{words(rng, 30)}\n{passage}\n{words(rng, 20)}", f"{passage}\n{words(rng, 40)}",
           words(rng, 9000), "é ñ ß 漢字 🙂   x", "12345 !!! ..."]
    for _ in range(12):
        changed = base.split()
        for _ in range(rng.randint(1, 8)):
            changed[rng.randrange(len(changed))] = "new"
        out.append(" ".join(changed))
    return out + [words(rng, rng.randint(3, 80)) + "\nthe same closing line stands here" for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns bear names that the operators use themselves."""
    rows = [(i * 3 + 1, t, "en", None if i % 11 == 0 else f"s{i % 3}", i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_the_same_mixture(docs, empty):
    out = sharding.interleave_into_shards(docs, "doc_id", "source", 4).toPandas()
    assert len(out) == docs.count() and list(out.columns) == [*docs.columns, "shard", "slot"]
    sizes = out.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    each = out.groupby(["source", "shard"], dropna=False).size().unstack(fill_value=0)
    assert (each.max(axis=1) - each.min(axis=1)).max() <= 1
    assert sharding.interleave_into_shards(empty, "doc_id", "source", 4).count() == 0


def test_targets_are_capped_and_shared_again():
    assert mixing.capped_targets([10, 100, 100], [1, 1, 1]) == pytest.approx([30, 90, 90])
    assert mixing.capped_targets([0, 60], [5, 1]) == pytest.approx([0, 60])


def test_mix_reaches_targets_without_overuse(docs, empty):
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD.pattern)), F.lit(0))
                        .cast("long").alias("size"))
    plan = mixing.mix_plan(sized)
    stream = mixing.mix_sources(sized, plan, block_words=50)
    taken = stream.groupBy("doc_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken")).toPandas()
    both = sized.toPandas().merge(taken, "left", "doc_id").fillna({"taken": 0})
    assert (both.taken <= 3 * both["size"]).all()
    by_source = both.groupby(both.source.fillna("~")).taken.sum()
    for row in plan.collect():
        assert abs(by_source[row["source"] or "~"] - row["target"]) <= 1
    assert mixing.mix_sources(empty.select("doc_id", "source", F.lit(0).alias("size")),
                              mixing.mix_plan(empty.select("source", F.lit(0).alias("size")))).count() == 0


def test_a_tiny_source_does_not_lengthen_the_schedule(spark):
    plan = spark.createDataFrame([(0, "large", 10**6, 1e6), (1, "tiny", 10, 10.0), (2, "none", 0, 0.0)],
                                 "number int, source string, source_size long, target double")
    found = mixing.slot_schedule(plan, block_words=1000).toPandas()
    assert found.slot.is_unique and found.slot.max() < 1100
    assert sorted(found.turn[found.number == 0]) == list(range(1000)) and list(found.turn[found.number == 1]) == [0]
    assert set(found.number) == {0, 1}


def test_top_inner_products_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(8) * (1 + i % 5)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]  # ties
    odd = [(2000, None), (2020, [1.0, None]), (2040, [float("nan")] * 8), (2060, [0.0] * 8)]
    out = vector_search.top_inner_products(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, 5).toPandas()
    whole = {i: np.floor(64 * np.array(v)) for i, v in [*rows, odd[-1]]}
    assert set(out.query_id) == {i for i in whole if i % 20 == 0}
    for query, found in out.groupby("query_id"):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        found = found.sort_values("rank")
        assert list(zip(-found.score, found.vec_id, strict=True)) == best


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    sounds = {"xa": "aeiou", "xb": "bcdfg", "xc": "áéíóú"}  # invented languages
    rows = [(i, " ".join("".join(rng.choices(sounds[lang] + "nrst", k=5)) for _ in range(40)), lang)
            for i in range(240) for lang in [sorted(sounds)[i % 3]]]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    net = language_id.fit(table.filter("id < 180"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "123 !?", None)], table.schema)
    found = language_id.identify(table.filter("id >= 180").unionByName(odd), net).toPandas().set_index("id")
    assert (found.lang_pred[found.index < 900] == found.lang[found.index < 900]).mean() > 0.95
    assert (found.lang_pred[found.index >= 900] == "und").all() and found.score.between(0, 1).all()
    assert language_id.fit(odd) is None


def test_texts_that_mix_languages_are_kept(spark):
    rng = random.Random(3)
    sounds = {"xa": "aeiou", "xb": "bcdfg", "xc": "áéíóú"}  # invented languages

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang] + "nrst", k=5)) for _ in range(40))

    rows = [(i, text(lang), lang) for i in range(240) for lang in [sorted(sounds)[i % 3]]]
    mixed = [(i, "\n".join(map(text, sounds)), None) for i in range(300, 310)]
    table = spark.createDataFrame([*rows, *mixed, (900, "123 !?", None), (901, None, None)], "doc_id long, text string, lang string")
    unsure = language_id.identify(table.filter("doc_id >= 300"), language_id.fit_on_documents(table)).filter("score between 0.01 and 0.49")
    assert unsure.count() > 0
    kept = {r["doc_id"] for r in language_id.keep_identified(table).collect()}
    assert kept == {*range(240), *range(300, 310)}


def test_tokens_equal_the_public_tokenizer(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, byte_bpe.VOCABULARY))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    model = byte_bpe.load_model(folder)
    coded = byte_bpe.tokenize(docs, model).withColumn("back", byte_bpe.decoder(model)(F.col("token_ids")))
    for row in coded.collect():
        assert row["token_ids"] == own.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_large_batches_are_coded_in_slices():
    """No more than a slice of a batch is held as Python objects at a time."""
    model, texts = byte_bpe.load_model(), [f"line {i}" for i in range(3 * byte_bpe.SLICE + 1)]
    coded = list(byte_bpe.encoder(model).func(iter([pa.array(texts)])))
    decoded = list(byte_bpe.decoder(model).func(iter([pa.concat_arrays(coded)])))
    assert [len(part) for part in coded] == [len(part) for part in decoded] == [byte_bpe.SLICE] * 3 + [1]
    assert b"\n".join(t.as_py() for part in decoded for t in part).decode().split("\n") == texts


def test_the_last_stage_decodes_what_it_encodes(spark, docs, texts):
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, "").orderBy("doc_id").collect()
    assert [r["decoded"] for r in coded] == [t or "" for t in texts]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts_are_grouped(docs, texts, empty, keep):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i * 3 + 1)
    for row in exact_dedup.group_equal_texts(docs, keep=keep).collect():
        text = texts[(row["id"] - 1) // 3] or ""
        chosen = (min if keep == "smallest" else max)(groups[text])
        assert (row["keep_id"], row["group_size"], row["kept"]) == (chosen, len(groups[text]), row["id"] == chosen)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.group_equal_texts(empty).count() == 0


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lower)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = {i * 3 + 1: shingles(t) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in near_dedup.near_duplicates(docs).collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["id"]]), group[row["id"]])
        assert row["kept"] == (row["id"] == group[row["id"]])
    assert near_dedup.near_duplicates(empty).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, texts):
    """Names that the stages use themselves, and names with a dot."""
    names = ["doc_id", "text", "lang", "source", "n_chars", "_gone", "_id", "gone", "id", "row", "_times", "_turn", "a.b"]
    rows = [(i, t, "en", "s", len(t or ""), *[i] * 8) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       + ", ".join(f"`{n}` long" for n in names[5:]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        kept = found.collect()
        assert found.columns == names and kept
        assert all(row[i] == row["doc_id"] for row in kept for i in range(5, len(names)))


def test_a_common_near_copy_is_found_through_any_lead(spark):
    """Copies that drift apart: neighbours are linked, the ends are not."""
    rng = random.Random(5)
    chain, text = [], words(rng, 400).split()
    for i in range(120):
        text = [*text[6:], *words(rng, 6).split()]
        chain.append(" ".join(text))
    order = list(range(120))
    rng.shuffle(order)
    docs = spark.createDataFrame([(i, chain[at]) for i, at in enumerate(order)], "doc_id long, text string")
    found = {r["id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert set(found.values()) == {0}
