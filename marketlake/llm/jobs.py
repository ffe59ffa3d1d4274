"""The corpus operators bound to a folder of tables.

Each job takes a session and a folder holding ``documents.parquet`` and its
companions, and returns a row per document, page or query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hilbert_shards import hilbert_shards
from marketlake.llm.language_cnn import fit_language_network, predict_language
from marketlake.llm.nearest_vectors import nearest_vectors
from marketlake.llm.packing import pack_documents
from marketlake.llm.sampling import fold
from marketlake.llm.shingle_sketches import near_duplicates
from marketlake.llm.simhash import simhash_groups
from marketlake.llm.storage import new_folder
from marketlake.llm.suffix_dedup import remove_repeated_passages
from marketlake.llm.template_leaks import find_benchmark_leaks
from marketlake.llm.token_files import ids_crc32, read_token_ids, write_token_ids
from marketlake.llm.toxicity import fit_toxicity, score_toxicity
from marketlake.llm.url_rules import judge_urls


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 4096, end_id=1, with_ids=False)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read the files back and sum up each document."""
    path = new_folder(spark)
    write_token_ids(read(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def curve_ordered_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards that are narrow in source, language and length."""
    dealt = hilbert_shards(read(spark, folder, "documents"), ["source", "lang", "n_chars"], shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the site rules on every page's URL."""
    return judge_urls(read(spark, folder, "pages"), SITE_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    training = labels.where(fold(labels["doc_id"], 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, training), "score")
    scored = scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    training = docs.where(fold(docs["doc_id"], 4) != 2).select("doc_id", F.col("lang").alias("label"))
    found = predict_language(docs.select("doc_id", "text"), fit_language_network(docs, training))
    held_out = (fold(F.col("doc_id"), 4) == 2).alias("held_out")
    return found.select("doc_id", held_out, F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash group of every document: shingles of 3 words, up to 3 bits apart."""
    return simhash_groups(read(spark, folder, "documents"), shingle_words=3, distance=3)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 50 bytes that an earlier one holds."""
    return remove_repeated_passages(read(spark, folder, "documents"), length=50, with_text=False)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with other values."""
    return find_benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)
