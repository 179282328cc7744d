"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept, with the columns of
the ``documents`` table, and its result is written before the next one reads
it.  ``run`` applies all stages to the table of a folder.

All stages search whole texts, however long, pass on columns of any name and
return no rows for an empty table.  Their docstrings say what happens to null
and empty texts and to rows that repeat an id or lack one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm import private_data
from holdwise.llm.bpe import encode_documents, read_encoder
from holdwise.llm.minhash import near_duplicate_groups
from holdwise.llm.mixing import mix_to_targets, topic_of
from holdwise.llm.quality_classifier import keep_good_documents
from holdwise.llm.queries import ACCEPTED_SCORE, MIX_EXPONENTS, table, vocabulary_path
from holdwise.llm.text_columns import n_words
from holdwise.llm.workspace import Workspace


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts.

    Null and empty texts are scored like any others, by statistics of zero.
    Repeated rows get one score, and a missing id changes nothing.
    """
    return keep_good_documents(docs, table(spark, sf_dir, "labels"), Workspace(spark, "pipeline-quality"), ACCEPTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without words, or without an id, are in no group and stay.  Rows
    that repeat the id of a kept document are that document and stay too.
    """
    groups = near_duplicate_groups(docs, Workspace(spark, "pipeline-near-duplicates"))
    return docs.join(groups.filter("not kept").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind.

    Null and empty texts stay as they are, and repeated rows are treated alike.
    """
    clean = private_data.redact_private_data(docs, private_data.fit_span_classifier(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares.

    Nulls form a source or language of their own.  Documents without words are
    always kept, and rows that repeat an id are drawn alike.
    """
    text = F.col("text")
    measured = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", "lang", topic_of(text).alias("topic"), n_words(text).alias("n_words")
    )
    mixed = mix_to_targets(measured, MIX_EXPONENTS, Workspace(spark, "pipeline-mix"))
    return mixed.filter("sampled").select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text they decode to; null and empty texts have none."""
    encoded = encode_documents(docs, read_encoder(vocabulary_path()))
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("drop_poor_documents", drop_poor_documents),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_private_data", redact_private_data),
    ("balance_sources", balance_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs, work = table(spark, sf_dir, "documents"), Workspace(spark, "pipeline")
    for _, stage in STAGES[:-1]:
        docs = work.keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
