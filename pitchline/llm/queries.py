"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.decontamination import benchmark_passages
from pitchline.llm.near_duplicates import near_duplicates
from pitchline.llm.nearest_vectors import nearest_vectors
from pitchline.llm.piece_encoding import encode_pieces
from pitchline.llm.quality import score_quality, train_quality
from pitchline.llm.repeated_lines import drop_repeated_lines
from pitchline.llm.repeated_spans import repeated_spans
from pitchline.llm.sharding import shard_by_size
from pitchline.llm.token_counts import count_section_tokens
from pitchline.llm.url_filter import Rule, judge_urls, rule_verdicts
from pitchline.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file of the folder given, or of the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as digests of the texts left."""
    cut = drop_repeated_lines(read_table(spark, tables_dir, "documents"), min_docs=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked by its address; pages that a rule decides are the labelled ones."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    ruled = rule_verdicts(pages.select("url"), URL_RULES).filter("rule is not null")
    return judge_urls(pages, ruled.select("url", F.col("rule_verdict").alias("verdict")), URL_RULES)


def section_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens per line of every document, encoded whole."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return count_section_tokens(read_table(spark, tables_dir, "documents"), ranks)


def piece_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    return encode_pieces(read_table(spark, tables_dir, "documents"), model, ids=False)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def held_out() -> Column:
    """Whether a document is kept for tests and never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in forty shards of nearly equal bytes."""
    placed = shard_by_size(read_table(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the bytes of any hundred-byte string that the corpus has had before, as digests of what is left."""
    cut = repeated_spans(read_table(spark, tables_dir, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["to"] - span["from"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
