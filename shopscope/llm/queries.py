"""The corpus operators applied to the tables of a dataset folder, each to its whole table.

Every function takes the session and a folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet.  Tokenizer files are read
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.ann import nearest
from shopscope.llm.bpe import encode_column
from shopscope.llm.digest import digest_column, likeness_column
from shopscope.llm.folds import HELD_OUT, fold
from shopscope.llm.merkle import build_manifest, proof_digest, record_digest, root_from
from shopscope.llm.neighbours import with_next
from shopscope.llm.packing import pack
from shopscope.llm.phrases import collocations
from shopscope.llm.quality import quality_model
from shopscope.llm.repeats import without_repeats
from shopscope.llm.rules import judge_quality
from shopscope.llm.scratch import new_path
from shopscope.llm.simhash import near_duplicates
from shopscope.llm.toxicity import fit_toxicity
from shopscope.llm.url_rules import SPAM_RULES, judge_urls, site_rule
from shopscope.llm.warc import read_archives, write_archives

GOOD_QUALITY = 0.3
TOXIC = 0.5
SITE_RULES = (
    site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed WARC archives and list the records read back."""
    path = new_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; the ids of each piece are given by their CRC-32."""
    pieces = pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), (*SITE_RULES, *SPAM_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict", "pattern")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learnt from part of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return _predicted(docs.select("doc_id", model.score_text(F.col("text")).alias("score")), TOXIC)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from part of the labels."""
    model, measured = quality_model(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return _predicted(measured.select("doc_id", model.score_statistics(F.col("statistics")).alias("score")), GOOD_QUALITY)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document, and its likeness to an edited copy and to the next document.

    The edited copy has its second half replaced by the beginning of the next
    document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", text.alias("text"))
    pairs = with_next(docs.withColumn("fingerprint", digest_column(F.col("text"))), ["text", "fingerprint"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    made = pairs.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    made = made.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
                       digest_column(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return made.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness_column(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness_column(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, neighbours=20)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; ids and decoded texts are given by their SHA-256."""
    coded = table(spark, folder, "documents").select(
        "doc_id", encode_column(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 200 bytes that occurs more than once; what is left is given by its SHA-256."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.col("removed_spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy in which every second text lost its line ends.

    A changed document no longer leads to the root and is not verified.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = table(spark, folder, "documents").select(*fields, record_digest(*fields).alias("digest"))
    leaves = docs.withColumn("text", changed).select("doc_id", "source", "digest", record_digest(*fields).alias("received"))
    proofs = build_manifest(leaves, "source", ["doc_id"]).proofs(["doc_id", "received"])
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest().alias("proof_sha256"),
        root_from(F.col("received")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop every document by readable quality rules, learnt from part of the labels."""
    judged = judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most."""
    return collocations(table(spark, folder, "documents"), top=2000)
