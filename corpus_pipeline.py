"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a table, which is stored
and read again as the next stage's ``docs``.  All but the last keep the columns
of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm import bpe, decontamination, language, near_duplicates, privacy
from probelens.llm.common import broadcast_if_small, read_table, stored


# Texts that a Python task takes at once: they are long, and the default of 10,000 is held several times over.
TEXTS_AT_ONCE = 1000


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and set ``lang`` where it is missing.

    If no document has a language to learn from, only those without a letter
    are dropped, and ``lang`` stays null.
    """
    _in_small_batches(spark)
    prototypes = language.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, prototypes, into="_language")
    found = found.where(F.col("_language.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_language.lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by near-identical texts, keep the one with the smallest id.

    Of several rows with one id, one stays, whatever their texts.  Rows without
    an id stay.
    """
    _in_small_batches(spark)
    found = stored(near_duplicates.near_duplicates(docs).select(F.col("id").alias("doc_id"), "component"), "components")
    copies = stored(found.where("doc_id <> component").select("doc_id").distinct(), "copies")
    kept = docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold test questions or answers."""
    _in_small_batches(spark)
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"), into="_contamination")
    return found.where(~decontamination.is_contaminated("_contamination")).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data, and the words that would give it away; ``n_chars``, if there, follows the text."""
    _in_small_batches(spark)
    found = privacy.sanitise(docs, into="_privacy").withColumn("text", F.col("_privacy.text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again.

    Encoded documents are stored first, so that an executor never holds encoders
    and decoders at the same time.
    """
    _in_small_batches(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    found = bpe.decode_tokens(stored(bpe.encode_tokens(docs, ranks), "encoded"), ranks)
    same = F.col("decoded") == F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return found.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        same.alias("round_trip"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
