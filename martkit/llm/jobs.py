"""Jobs over a folder of corpus tables: `documents`, `benchmark`, `embeddings`, `pages` and `labels`."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (byte_pairs, decontamination, domain_scores, language, neighbours, packing, personal_data, repeats, similar,
                         target_resampling, token_counts, vector_codes, warc)
from martkit.llm.storage import saved
from martkit.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a third of the documents, held out by id, is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    trees = language.learn(docs.where(~held_out))
    return language.identify(docs, trees, keep={"held_out": held_out}).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed 512."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as its archive record has it, after writing all pages to compressed archives and reading those."""
    pages, archives = table(spark, folder, "pages"), run_folder(spark, "archives")
    warc.write_archives(pages, archives)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archives).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that lie in ten-word windows of the benchmark, and a digest of the items found."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return domain_scores.domain_scores(table(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words in 50-word windows that an earlier document has too, and a digest of the rest."""
    return repeats.repeated_passages(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share 85 % of their four-word shingles."""
    return similar.similar_groups(table(spark, folder, "documents"), n=4, percent=85)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of each document's pattern spans, and all spans of personal data as text."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["pattern"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's; all rows with score and rank."""
    found = target_resampling.resampled(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's sixteen-byte code and error, the error of all vectors of its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings")
    coder = vector_codes.learned(vectors)
    if coder is None:
        kinds = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, code string, error long, label_error long"
        return spark.createDataFrame([], f"{kinds}, codebooks_sha256 string")
    codes = saved(vector_codes.encoded(vectors, coder, keep={"label": F.col("label")}), "codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, coder.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, as their number and a digest of their ids, and a digest of the text decoded from them."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    found = byte_pairs.decode(byte_pairs.encode(table(spark, folder, "documents"), tokenizer), tokenizer)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
