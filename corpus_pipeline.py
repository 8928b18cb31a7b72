"""From raw documents to token ids: the corpus operators one after another.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it
kept. Its result is written as Parquet and read again for the next. All but the last return
the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstone.llm import byte_bpe, language_id, line_dedup, mixing, near_dedup
from quillstone.llm.common import documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts for which no language can be named, such as those without letters."""
    return language_id.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that match an earlier line; drop documents that held nothing else."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target: documents of raised sources repeat, others are left out."""
    return mixing.take_mixed_documents(docs)


def code_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text and, as ``decoded``, the text that they decode to."""
    model = byte_bpe.load_model()
    coded = stored(byte_bpe.tokenize(docs, model), "token-ids")
    return coded.withColumn("decoded", byte_bpe.decoder(model)(coded["token_ids"]).cast("string"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", code_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` through all stages."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
