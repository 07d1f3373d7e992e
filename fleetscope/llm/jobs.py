"""One runnable job per corpus operator: ``job(spark, root)`` reads the tables under ``root`` whole and returns a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.alignment import align_tokenizers
from fleetscope.llm.common import default_tokenizer, fold, read_table
from fleetscope.llm.infill import fill_in_middle, original_text
from fleetscope.llm.languages import fit_languages, language_of
from fleetscope.llm.lm_scores import score_texts
from fleetscope.llm.mixing import mix_sources
from fleetscope.llm.near_copies import near_copies
from fleetscope.llm.neighbours import nearest
from fleetscope.llm.packing import pack_documents
from fleetscope.llm.quality import fit_quality, quality_score
from fleetscope.llm.shards import shard_documents
from fleetscope.llm.url_rules import judge_urls


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target in words."""
    mix = mix_sources(read_table(spark, root, "documents"), F.col("doc_id"))
    return mix.select(
        F.col("key").cast("long").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document (16 hex digits) and the smallest id among its near-copies."""
    found = near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt without the fifth of the labels that is held out to measure it."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(docs, labels.filter(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt without the quarter of the documents that is held out to measure it."""
    docs = read_table(spark, root, "documents")
    filters = fit_languages(docs.filter(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language_of(filters, "text").alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer(), with_ids=False)


#: Rules of ``page_verdicts``: host, path and verdict.
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rule = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in PAGE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rule)))
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in 40 shards of nearly equal bytes, each document counting 16 bytes besides its text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = shard_documents(docs.withColumns({"size": size, "text_crc32": text_crc32}), F.col("size"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document by a self-attention model and by word frequencies, learnt without the seventh that is held out."""
    scored = score_texts(read_table(spark, root, "documents"), fold("doc_id", 7) != 2, default_tokenizer())
    return scored.withColumn("held_out", ~F.col("learnt")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged to learn filling in its middle, with hashes of the result and of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text("output", "form"), 256).alias("restored_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How each document's tokens by a byte-level and by a sentencepiece tokenizer lie over each other."""
    return align_tokenizers(read_table(spark, root, "documents"), default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
