"""The operators applied to whole tables of a data folder, with production parameters.

Each function takes a session and a folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.bpe import encode_documents, read_encoder
from holdwise.llm.lattice import near_duplicate_vectors
from holdwise.llm.lexical_search import rank_documents
from holdwise.llm.licenses import scan_licenses
from holdwise.llm.minhash import near_duplicate_groups
from holdwise.llm.mixing import measured_documents, mix_to_targets
from holdwise.llm.packing import pack_documents, read_byte_encoder
from holdwise.llm.private_data import BASE_KINDS, KINDS, find_private_data, fit_span_classifier
from holdwise.llm.quality_classifier import score_quality
from holdwise.llm.quality_rules import apply_quality_rules
from holdwise.llm.repeated_passages import remove_repeated_passages
from holdwise.llm.url_rules import apply_url_rules
from holdwise.llm.vector_codes import compress_vectors
from holdwise.llm.workspace import Workspace

ACCEPTED_SCORE = 0.3
#: Token that ends each document in a packed sequence.
END_TOKEN = 2
#: How strongly sources, languages and topics are balanced; 1 keeps their mix.
MIX_EXPONENTS = {"source": 0.8, "lang": 0.9, "topic": 1.0}
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The word-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by five-word shingles at 0.75."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), Workspace(spark, "near-duplicates"))
    return groups.withColumnRenamed("id", "doc_id")


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_private_data(documents, fit_span_classifier(documents)).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"),
        *(count(kind) for kind in KINDS if kind not in BASE_KINDS),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, among those of its label at cosine 0.93."""
    found = near_duplicate_vectors(table(spark, folder, "embeddings"), Workspace(spark, "near-duplicate-embeddings"))
    return found.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats a smaller one, with a digest of the rest."""
    rest = remove_repeated_passages(table(spark, folder, "documents"), Workspace(spark, "repeated-passages"))
    return rest.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and their decoded text."""
    rows = encode_documents(table(spark, folder, "documents"), read_encoder(vocabulary_path()), packed=True)
    return rows.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    work = Workspace(spark, "quality-scores")
    scores = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), work)
    predicted = (F.col("score") >= ACCEPTED_SCORE).cast("int")
    return scores.select(F.col("id").alias("doc_id"), "held_out", "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and draw of every document for a balanced mix."""
    work = Workspace(spark, "source-mix")
    return mix_to_targets(work.keep(measured_documents(table(spark, folder, "documents"))), MIX_EXPONENTS, work)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    work = Workspace(spark, "quality-rules")
    return apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"), work)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return apply_url_rules(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    encoder = read_byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_documents(table(spark, folder, "documents"), encoder, END_TOKEN).select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    work = Workspace(spark, "vector-codes")
    codes, books = compress_vectors(table(spark, folder, "embeddings"), work)
    codes = work.keep(codes)
    errors = codes.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    work = Workspace(spark, "ranked-documents")
    found = rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), work)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
