"""The operators of this subpackage as jobs over a folder of tables.

Each takes (spark, folder) and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import (
    compact_windows,
    license_scan,
    packing,
    pairwise_quality,
    rank_array_bpe,
    simhash,
    sorted_lists,
    url_rules,
    vantage_trees,
    warc,
)
from tablelearn.sources.tables import checkpointed, read_table, scratch_path

SEQUENCE_TOKENS = 1024
DOCUMENT_END = 2
SHINGLE_WORDS, DIFFERING_BITS = 3, 3
PASSING_SCORE = 0.3
TREE_RELAX = 1.5
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vantage_trees.nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), 20, TREE_RELAX)


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer scores of every fiftieth vector, exactly."""
    vectors = read_table(spark, folder, "embeddings")
    return sorted_lists.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it passes; held-out labels are not learned from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out())
    model = pairwise_quality.fit_quality(documents, labels)
    scored = pairwise_quality.with_quality(documents, model, PASSING_SCORE)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= PASSING_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, DIFFERING_BITS)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), DOCUMENT_END, SEQUENCE_TOKENS)
    digests = checkpointed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack_pieces(digests, SEQUENCE_TOKENS, ["doc_id", "piece", "start", "ids_crc32"])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = rank_array_bpe.encode_texts(documents, vocabulary).drop("text")
    decoded = rank_array_bpe.decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives, made seekable, and read back."""
    work = scratch_path(spark, "archives")
    archives = warc.write_archives(read_table(spark, folder, "pages"), work)
    records = warc.read_pages(warc.normalise(archives, work))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def passages_in_several_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return compact_windows.repeated_passages(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the verdict of the curated list or of the mined rules."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, and where it holds one of the usual phrases."""
    return license_scan.license_report(license_scan.scan_licenses(read_table(spark, folder, "documents"), LICENSE_PHRASES))
