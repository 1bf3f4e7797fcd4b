"""One function of (spark, folder of tables) per corpus job.

Each reads the whole ``documents`` or ``pages`` table and reports per row what
the operator did, with hashes in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import bpe, html_text, language, line_dedup, mixing, outliers, packing, sharding, shingle_join, simhash
from claimlake.llm.rows import pass_few_texts


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    return packing.pack_documents(_documents(spark, folder), packing.load_ranks(spark))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; a document counts its UTF-8 bytes and 16 more."""
    text = F.coalesce("text", F.lit(""))
    sizes = _documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(sizes, 40, "size", "text_hash", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of the text decoded from them."""
    return encoded_documents(_documents(spark, folder)).drop("ids")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256`` of ``docs`` (doc_id, text); null counts as empty.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    tokenizer = bpe.load(docs.sparkSession)
    ids = docs.select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return ids.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What dropping lines that five or more documents share leaves of every document."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one in four, by its id, is held out from learning."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicates(_documents(spark, folder))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their different runs of three words."""
    return shingle_join.similar_documents(_documents(spark, folder), shingle=3, percent=90)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is usual for its language and source."""
    return outliers.robust_outliers(_documents(spark, folder))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pass_few_texts(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes at weights 5, 2, 1."""
    sizes = _documents(spark, folder).select("doc_id", "source", F.size(outliers.words_of(F.col("text"))).cast("long").alias("size"))
    mixed = mixing.mix_sources(sizes, "size")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
