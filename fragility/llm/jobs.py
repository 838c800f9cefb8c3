"""Jobs that apply each corpus operator to its whole table.

Each takes ``(spark, data_dir)`` and returns one row per input row, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.llm import byte_bpe, collocations, embedding_dedup, exact_dedup, katz, language_id, mixing, repeated_passages, repeated_windows, simhash, token_alignment, toxicity, warc
from fragility.llm.storage import stored
from fragility.sources.tables import read


def _remainder(divisor: int) -> Column:
    """Splits documents into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them.

    ``ranks_path`` defaults to the multilingual rank file in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.tokenize(read(spark, data_dir, "documents", ["doc_id", "text"]), ranks_path, decode=True)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a backoff model learnt from four fifths of them."""
    scores = katz.score_texts(read(spark, data_dir, "documents", ["doc_id", "text"]), _remainder(5) != 1)
    return scores.withColumn("held_out", _remainder(5) == 1)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 or more bytes that stand elsewhere too."""
    left = repeated_passages.remove_repeated(read(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to seekable WARC bundles, and what their records say when read back."""
    folder = warc.new_archive(spark)
    index = warc.write_bundles(read(spark, data_dir, "pages", ["page_id", "url", "html"]), folder)
    return warc.read_records(index, folder).drop("payload")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the groups they form."""
    found = embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, and groups linked at four or fewer differing bits."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents", ["doc_id", "text"]), shingle_words=4, most_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    docs = read(spark, data_dir, "documents", ["doc_id", "text"])
    model = toxicity.train(docs, read(spark, data_dir, "labels", ["doc_id", "toxic"]), _remainder(5) != 0)
    scored = toxicity.score(docs, model, ["doc_id"])
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the table."""
    docs = read(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    found = language_id.identify(docs, language_id.train(docs, _remainder(4) != 2))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "bits", "rejected")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    groups = exact_dedup.exact_groups(read(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    docs = read(spark, data_dir, "documents", ["doc_id", "text", "source"])
    rows = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    mixed = mixing.mix(rows.withColumn("row", F.struct("doc_id")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur 100 times or more."""
    return collocations.collocations(read(spark, data_dir, "documents", ["text", "lang"]))


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the words of 20-word windows that stood earlier in the table."""
    left = repeated_windows.remove_repeated_windows(read(spark, data_dir, "documents", ["doc_id", "text"]))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary align in every document.

    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read(spark, data_dir, "documents", ["doc_id", "text"]), *files)
