"""Prepares a text corpus for training: each stage takes all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontamination, jobs, language, packing, personal_data, similar
from martkit.session import run_folder

#: A byte costs eight bits without any model; text that no language makes shorter isn't in one of them.
RAW_BITS = 8


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a known language; others have no letters, or no language's model shortens them."""
    kept = {f"own_{c}": F.col(c) for c in docs.columns}  # the model's columns may have the names of theirs
    found = language.identify(docs, language.learn(docs), keep=kept)
    found = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") < RAW_BITS))
    return found.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns])


def named_rows(docs: DataFrame) -> DataFrame:
    """`docs` with unique_row_name, which tells documents apart even where ids are null or repeated, and sorts them by id."""
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0")
    return docs.withColumn("unique_row_name", F.concat(number, F.lit(":"), F.md5(F.coalesce("text", F.lit("")))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    rows = named_rows(docs)
    kept = similar.similar_groups(rows, id="unique_row_name").where("component_id = unique_row_name").select("unique_row_name").distinct()
    return rows.join(kept, "unique_row_name", "left_semi").dropDuplicates(["unique_row_name"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    An item shorter than a window may be a common word or phrase: documents with such items alone go only if these make up
    half of their words.
    """
    rows, benchmark = named_rows(docs), jobs.table(spark, folder, "benchmark")
    whole = F.size(decontamination.words(F.col("text"))) >= decontamination.WINDOW
    kinds = benchmark.select("text", F.when(whole, "passage").otherwise("short").alias("item_id"))
    found = decontamination.contamination(rows, kinds, id="unique_row_name").where("contaminated")
    found = found.where(F.array_contains("items", "passage") | (2 * F.col("n_hit") >= F.col("n_words")))
    return rows.join(found.select("unique_row_name").distinct(), "unique_row_name", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = personal_data.redacted(docs, personal_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in token sequences of one length."""
    return packing.pack(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored before the next one reads it."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
