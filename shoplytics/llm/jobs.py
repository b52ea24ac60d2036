"""Jobs of (spark, root): apply the operators to whole tables under ``root``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplytics.llm import (
    blockmax, chat, hnsw, lines, nearvectors, packing, phrases, resampling, sentencepiece, simhash, toxicity, vectors,
    warc, wordpiece,
)
from shoplytics.llm.storage import read_table
from shoplytics.session import checkpoint_root

SEQUENCE_TOKENS = 2048


def near_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash of three-word shingles, links at three bits or fewer."""
    found = simhash.near_duplicate_documents(read_table(spark, root, "documents"), "doc_id", "text")
    return found.select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def held_out(key: str) -> Column:
    """Rows that no model learns from: a fifth of all, by a checksum of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, root, "labels").where(~held_out("doc_id"))
    return toxicity.learn(docs, labels, "doc_id", "text", "toxic")


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, root, "documents")
    score = toxicity.score_column(toxicity_model(spark, docs, root), F.col("text"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def packed_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens, and with ``with_ids`` the token ids too.

    Places are found from lengths alone. The ids join them afterwards, so they are moved once."""
    pieces = lambda ids: packing.token_pieces(docs, "doc_id", "text", packing.default_ranks_file(), SEQUENCE_TOKENS, with_ids=ids)
    packed = packing.pack(pieces(False).drop("ids"), SEQUENCE_TOKENS)
    if with_ids:
        piece = ["key", "piece", "ids_crc32"]
        ids = pieces(True).select(*piece, "ids").dropDuplicates(piece)
        same = [packed[c].eqNullSafe(ids[c]) for c in piece]
        packed = packed.join(ids, same[0] & same[1] & same[2]).select(*[packed[c] for c in packed.columns], ids["ids"])
    return packed.withColumnRenamed("key", "doc_id")


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packed_documents(read_table(spark, root, "documents"))


def without_repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier document, or the same one, has already said."""
    return lines.remove_repeated_lines(read_table(spark, root, "documents"), "doc_id", "text")


def sentencepiece_job(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, by chunk, and the text that they decode to."""
    model = sentencepiece.default_model_file()
    encoded = sentencepiece.encode(read_table(spark, root, "documents"), "doc_id", "text", model)
    return sentencepiece.decode(encoded, model).drop("row").withColumnRenamed("key", "doc_id")


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of greedy word pieces of every document, for budgeting training data."""
    count = wordpiece.token_count(F.col("text"), wordpiece.default_vocabulary_file())
    return read_table(spark, root, "documents").select("doc_id", "lang", "source", count.alias("tokens"))


def web_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, equal pages as revisits, and read the archives back."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, root, "pages"), "page_id", "url", "html", folder)
    records = warc.read_archives(spark, folder)
    field = lambda name: warc.header_field(F.col("header"), name)
    number = lambda name: F.regexp_extract(field(name), r"<urn:record:(-?\d+)>", 1).try_cast("long")
    response = field("WARC-Type") == "response"
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(field("WARC-Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, warc.base32_sha1(F.col("payload"))).otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
    )


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    items = vectors.usable(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return hnsw.nearest(items, items.where("key % 20 = 0"), 20).withColumnRenamed("key", "vec_id")


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every embedding, by links of a cosine of 0.9 or more, and whether it is kept."""
    found = nearvectors.near_duplicate_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return found.select(
        F.col("key").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("key") == F.col("component"), F.lit(False)).alias("kept"),
    )


def benchmark_like_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of all documents, drawn so that their words are spread as in the benchmark texts."""
    docs, target = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return resampling.resample(docs, target, "doc_id", "text", "text").withColumnRenamed("key", "doc_id")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return phrases.collocations(read_table(spark, root, "documents"), "text", "lang")


def exact_top_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the greatest inner product over weights in 256ths, of every fiftieth one."""
    usable = vectors.usable(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    items = usable.select("key", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return blockmax.top_k(items, items.where("key % 50 = 0"), 5).withColumnRenamed("key", "vec_id")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation (conv_id, turn, role, text) for training, and what reading it back gives."""
    messages = chat.thread(conversations, "conv_id", "turn", "role", "text")
    return chat.conversation_digests(chat.best_conversations(messages)).withColumnRenamed("tree", "conv_id")


def formatted_conversations_job(spark: SparkSession, root: str) -> DataFrame:
    return formatted_conversations(read_table(spark, root, "conversations"))
