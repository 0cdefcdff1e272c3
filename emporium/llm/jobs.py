"""Runners that apply each corpus operator to the tables of a folder.

Every runner takes the session and a folder with one Parquet table per name, and covers the whole
table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.fill_in_middle import fill_in_middle, restored_text
from emporium.llm.fingerprints import compare_with_edits
from emporium.llm.jaccard_join import near_duplicate_groups
from emporium.llm.mixing import cycle_weights, mix_sources, source_sizes, source_targets
from emporium.llm.nearest import nearest_vectors
from emporium.llm.packing import pack_documents
from emporium.llm.pieces import encode_pieces
from emporium.llm.quality import QualityModel, train_quality
from emporium.llm.repeated_spans import remove_repeats
from emporium.llm.scoring import score_documents
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.toxicity import ToxicityModel, train_toxicity
from emporium.llm.url_filter import judge_urls
from emporium.llm.workspace import Workspace

#: Verdict and host/path of the crawl's URL rules.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(of: int) -> Column:
    """Stable fold of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, root, "documents"))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict of every page."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """Model fitted on all labels but those of one fold in five."""
    return train_toxicity(table(spark, root, "documents"), table(spark, root, "labels").where(fold(5) != 0))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of training."""
    scores = score_documents(table(spark, root, "documents"), toxicity_model(spark, root))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, root: str) -> QualityModel:
    """Model fitted on all labels but those of one fold in four."""
    return train_quality(table(spark, root, "documents"), table(spark, root, "labels").where(fold(4) != 2))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one fold in four is held out of training."""
    scores = score_documents(table(spark, root, "documents"), quality_model(spark, root))
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur elsewhere."""
    cleaned = remove_repeats(table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files and describe each one as read back."""
    path = Workspace(spark, "token-files").path
    write_token_files(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def document_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return compare_with_edits(table(spark, root, "documents"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = table(spark, root, "documents")
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Rearrangement of every document for fill-in-the-middle training, and whether it can be undone."""
    arranged = fill_in_middle(table(spark, root, "documents"))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, at most each twice."""
    docs = table(spark, root, "documents")
    work = Workspace(spark, "mix")
    sizes = cycle_weights(source_sizes(docs), (3, 1, 2), work)
    mixed = mix_sources(docs, source_targets(sizes, share=1.5, most=2))
    return mixed.select("doc_id", "size", F.col("source_size"), "target", (F.col("size") * F.col("copies")).alias("taken"))
