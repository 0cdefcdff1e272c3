"""Turns a table of raw documents into packed training sequences, one stored stage after another.

Each stage works on the rows that the one before it kept, and all but the last return the columns of
``documents``, whatever further columns there are. Null and empty texts are scored like any other
text; those that stay take one token in the packed sequences. Repeated rows are near duplicates of each
other. Rows without a ``doc_id`` are never near duplicates. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.jaccard_join import keep_one_of_each_group
from emporium.llm.jobs import quality_model, tokenizer_file, toxicity_model
from emporium.llm.packing import pack_documents
from emporium.llm.repeated_spans import remove_repeats
from emporium.llm.scoring import keep_documents
from emporium.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble good ones among the labelled texts."""
    return keep_documents(docs, quality_model(spark, sf_dir), low=0.7)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return keep_documents(docs, toxicity_model(spark, sf_dir), high=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur elsewhere.

    ``n_chars``, if there is one, is counted anew. Other columns travel in one, so that their names can't clash.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    nested = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("carried"))
    cleaned = remove_repeats(nested, carry=["carried"], as_text=True)
    columns = {name: F.col("carried").getField(name) for name in others}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return cleaned.select(*[columns[name].alias(name) for name in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens, one row for each piece of a document."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored and read again."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
