"""The corpus operators applied to whole tables of a folder.

Each function takes the session and a folder with one ``<name>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_passages
from starload.llm.language import identify, train
from starload.llm.language_model import score_documents
from starload.llm.manifest import row_hash, verify_rows
from starload.llm.mixing import mixed_words
from starload.llm.near_duplicates import near_duplicate_classes
from starload.llm.pages import extract_text
from starload.llm.sharding import shard_assignments
from starload.llm.token_alignment import align_tokens
from starload.llm.tokens import token_digests
from starload.llm.word_table import decode_ids, encode_texts, vocabulary
from starload.sources.tables import read_table

#: One in so many documents is kept from training, to measure accuracy on.
FOLDS = 5
#: The tokenizer of training data, in the folder that TOKENIZER_DIR names, and its document end.
TOKENIZER, END_OF_DOCUMENT = "byte_bpe_50k.json", 2
#: The tokenizer that splits texts into lower-case words.
WORD_TOKENIZER = "word_bpe_49k.json"
#: The model that is aligned with `TOKENIZER`.
PIECE_MODEL = "piece_bpe_32k.model"


def held_out() -> Column:
    """Documents that a model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mixed_words(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages, and the items they are from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards have equal row counts."""
    rows = shard_assignments(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its least id."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids in a written token folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_digests(read_table(spark, folder, "documents"), tokenizer, END_OF_DOCUMENT)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document against the rest of the corpus."""
    return score_documents(read_table(spark, folder, "documents"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids from the table of distinct words, and the
    digest of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), tokenizer), vocabulary(tokenizer))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between two tokenizers' tokens of every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, PIECE_MODEL)]
    return align_tokens(read_table(spark, folder, "documents"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest of all. One in five shows a text whose capitals
    have become small, which its proof must reveal."""
    docs = read_table(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    shown = F.when(altered, row_hash(*columns, F.translate("text", capitals, capitals.lower())))
    rows = docs.select("doc_id", "source", row_hash(*columns, F.col("text")).alias("leaf"), shown.alias("shown"))
    return verify_rows(rows.withColumn("shown", F.coalesce("shown", "leaf")))
