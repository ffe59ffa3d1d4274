"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the raw tables, and returns a DataFrame; all but the last return
the columns they were given. ``run`` applies the stages in order and stores
what each returns, so a stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.jobs import read, tokenizer
from marketlake.llm.language_cnn import UNKNOWN, fit_language_network, predict_language
from marketlake.llm.packing import pack_documents
from marketlake.llm.simhash import simhash_groups
from marketlake.llm.storage import stored
from marketlake.llm.suffix_dedup import remove_repeated_passages
from marketlake.llm.template_leaks import find_benchmark_leaks


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, or no letter in it."""
    label = F.when(F.col("lang") != UNKNOWN, F.col("lang")).alias("label")
    network = fit_language_network(docs, docs.select("doc_id", label))
    if network is None:  # no labels to learn from, which says nothing against a text
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = predict_language(docs, network, into="language found here")
    return found.where(F.col("language found here")["lang"] != UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group. Documents
    without an id stay."""
    groups = simhash_groups(docs, shingle_words=3, distance=3)
    return docs.join(stored(groups.where("doc_id <> component_id").select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document holds, and drop
    documents of which nothing but white space remains. ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs, length=50).where("n_removed = 0 or kept rlike '\\\\S'")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, as it stands or with other values."""
    leaks = find_benchmark_leaks(docs, read(spark, folder, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
