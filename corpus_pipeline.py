"""From raw documents to token ids: the corpus operators one after another.

Every stage takes (spark, docs, tables folder) and works on all that the stage before kept. Its result is
written as Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.decontamination import benchmark_passages
from pitchline.llm.near_duplicates import near_duplicates
from pitchline.llm.piece_encoding import encode_pieces
from pitchline.llm.quality import score_quality, train_quality
from pitchline.llm.queries import held_out, tokenizer_file
from pitchline.llm.repeated_lines import drop_repeated_lines
from pitchline.sources.store import checkpoint_root
from pitchline.sources.tables import read_table

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; one without id always stays."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(DOCUMENT)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return _without(docs, score_quality(docs, model).filter("score < 0.7"))


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that ten or more different texts share; a document keeps its row even if nothing is left.

    Copies of a text count once: the next stage keeps one of them, which must still have its lines.
    """
    cut = drop_repeated_lines(docs, min_docs=10, keep=["lang", "source"], copies_count=False)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(DOCUMENT)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs, percent=80).filter("not kept"))


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return _without(docs, benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left, with digests of the ids and of the text that they decode to."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", own_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results lie below the session's checkpoint folder."""
    root = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, tables_dir)
        done.write.parquet(f"{root}/{number}")
        docs = spark.read.schema(done.schema).parquet(f"{root}/{number}")
    return docs
