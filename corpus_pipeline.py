"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``:

* toxicity: documents that score as toxic go; learnt from the table ``labels``.
* exact_dedup: of equal texts, the document with the largest id stays.
* near_dedup: of texts with SimHash fingerprints a few bits apart, the one with the smallest id stays.
* source_mix: sources are taken by weight, some documents up to three times.
* tokens: every text as byte-level BPE ids; returns doc_id, token_ids and n_tokens.

Defined results for odd rows: a null text counts as the empty text; a null source is a
source of its own; rows that repeat both id and text are one document; different texts
under one id, or without an id, are different documents; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.llm.byte_bpe import tokenize
from fragility.llm.exact_dedup import drop_exact_copies
from fragility.llm.mixing import mixed_documents
from fragility.llm.simhash import drop_near_copies
from fragility.llm.storage import stored
from fragility.llm.toxicity import drop_toxic
from fragility.sources.tables import read

RANKS = "byte_bpe_multi_50k.tiktoken"


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read(spark, data_dir, "labels", ["doc_id", "toxic"]))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs, shingle_words=4, most_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    tokens = tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as a table and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
