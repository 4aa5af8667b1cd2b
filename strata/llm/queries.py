"""Each operator over its whole table, with the settings used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.audit import audit_filters, repetitive, short, shouting
from strata.llm.decontamination import find_leaks
from strata.llm.html import extract_pages
from strata.llm.mixing import Schedule, mix_sources
from strata.llm.quality import select_documents
from strata.llm.repeats import cut_repeats
from strata.llm.resampling import resample
from strata.llm.secrets import KINDS, render_spans, scan_secrets
from strata.llm.sharding import shard_by_bytes
from strata.llm.simhash import simhash_groups
from strata.llm.tokens import count_tokens
from strata.llm.urls import judge_urls, url_path
from strata.llm.vectors import link_vectors
from strata.llm.words import word_count
from strata.session import read_table, stored

SHARDS = 40
ROW_BYTES = 16
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]
#: Common public suffixes of two labels.
LONG_SUFFIXES = [
    f"{kind}.{country}"
    for country, kinds in {
        "ar": "com gob org", "au": "com edu gov net org", "br": "com edu gov net org", "cn": "com edu gov net org", "hk": "com org",
        "id": "ac co go or", "il": "ac co org", "in": "ac co gov net org", "jp": "ac co go ne or", "kr": "ac co go or", "mx": "com gob org",
        "my": "com", "nz": "ac co govt net org", "pl": "com net org", "sg": "com edu", "th": "ac co go", "tr": "com edu gov org",
        "tw": "com edu gov org", "ua": "com", "uk": "ac co gov ltd me net org plc sch", "za": "ac co gov org",
    }.items()
    for kind in kinds.split()
]
#: Mean weights 5, 2 and 1; the first kind of source leads at the start, the last at the end.
CURRICULUM = [Schedule(((0, 6), (1, 4))), Schedule(((0, 2), (1, 2))), Schedule(((0, 0.5), (1, 1.5)))]


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return simhash_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with checksums for verifying the shards as written.

    Shards hold nearly the same number of bytes: a document counts its UTF-8 text and a
    fixed overhead.  ``grown_shard`` is null, since one more shard moves every boundary.
    """
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    placed = shard_by_bytes(stored(digests, "digests"), SHARDS, F.col("size"), group_col="text_crc32")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a training mix takes from every document, in training order."""
    mixed = mix_sources(read_table(spark, root, "documents"), word_count(F.col("text")), CURRICULUM, max_passes=3)
    taken = F.col("mix.size") * F.size("mix.positions")
    first = F.get("mix.positions", F.lit(0)).alias("first_position")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), first).orderBy("first_position", "doc_id")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document; a value that three sources share counts as an example, not as live."""
    scanned = scan_secrets(read_table(spark, root, "documents"), owner_col="source", repository_col="doc_id", min_owners=3)
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("short"))
    return scanned.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(render_spans(base), 256).alias("base_sha256"),
        render_spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long").alias("n_live"),
    )


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by rules for hosts and by the labels of its host's other pages.

    A page's path names the document it shows; a label of low quality or toxic text makes the
    page a bad one.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    shown = pages.withColumn("doc_id", F.regexp_extract(url_path(F.col("url")), r"(\d+)", 1).try_cast("long"))
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    judged = judge_urls(shown.join(labels, "doc_id", "left"), block=BLOCKED_URLS, allow=ALLOWED_URLS, long_suffixes=LONG_SUFFIXES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate")


def group_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    linked = link_vectors(read_table(spark, root, "embeddings"), threshold=0.95)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, with its length."""
    pages = extract_pages(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, by the rank file in the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    vocabulary = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
    return count_tokens(docs, vocabulary).select("doc_id", "source", F.length("text").alias("n_chars"), "n_tokens")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the alignment's score."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def read_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Labels as grades: a point each for good quality and for text that isn't toxic."""
    grade = F.col("quality") + 1 - F.col("toxic")
    return read_table(spark, root, "labels").select("doc_id", grade.alias("grade"))


def select_quality_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents worth training on, with the grades that the classifier expects of them."""
    selected = select_documents(read_table(spark, root, "documents"), read_ratings(spark, root))
    return selected.select("doc_id", "source", "expected_grade", "best_grade")


def draw_benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark's items."""
    drawn = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), percent=10, min_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def audit_text_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source, at every step of every order.

    A: short texts, B: repetitive ones, C: shouting, D: markup or code characters, E: copies.
    """
    text = F.col("text")
    filters = {"A": short(text, 200), "B": repetitive(text, 50), "C": shouting(text, 2), "D": text.rlike(r"[#$%&*|]")}
    return audit_filters(read_table(spark, root, "documents"), filters, read_table(spark, root, "labels"), copies="E")


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of 50 bytes from earlier ones, with a checksum of the rest."""
    left = cut_repeats(read_table(spark, root, "documents"), length=50)
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
