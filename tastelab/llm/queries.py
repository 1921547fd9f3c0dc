"""Queries that run each operator with production settings on the full tables in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
Parquet. For operators that return texts, token ids or spans, the query reports sizes and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from tastelab.frames import create_local_dataframe
from tastelab.llm.decontamination import find_contamination
from tastelab.llm.language_model import score_texts
from tastelab.llm.neighbours import find_nearest_neighbours
from tastelab.llm.packing import pack
from tastelab.llm.personal_data import (
    DISCOVERED_PII_TYPE,
    SEED_REGEXES,
    find_personal_data,
)
from tastelab.llm.quality import score_quality
from tastelab.llm.repeated_text import remove_duplicate_substrings
from tastelab.llm.simhash import find_near_duplicate_groups
from tastelab.llm.tables import read_corpus_table, materialise
from tastelab.llm.tokens import tokenize_into_pieces
from tastelab.llm.urls import ALLOW, BLOCK, apply_url_rules
from tastelab.llm.warc import (
    PAGE_ID_FIELD,
    get_warc_field,
    read_archives,
    write_archives,
)
from tastelab.operators.joins import lookup_join
from tastelab.storage import new_shared_folder

__all__ = [
    "archive_pages",
    "benchmark_overlaps",
    "language_model_scores",
    "nearest_embeddings",
    "pack_documents",
    "personal_data_report",
    "quality_scores",
    "repeated_text_report",
    "simhash_groups",
    "url_verdicts",
]

SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"
# URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of at most 2,048 tokens."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans, with a digest of the validated spans."""
    pii_spans = find_personal_data(read_corpus_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    seed_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_PII_TYPE)
    return pii_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_REGEXES),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each with an id divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six of seven folds."""
    scores, _ = score_texts(
        read_corpus_table(spark, data_dir, "documents"), is_in_fold(2, 7)
    )
    return scores


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL; pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing duplicate substrings of at least 400 bytes."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata.

    A revisit record takes its size and ``refers_to`` from the record it references. The job fails
    if any record fails verification.
    """
    folder = folder or new_shared_folder(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    verification_error = raise_error(concat_ws(" ", "file", "offset", "problem"))
    records = read_archives(spark, folder).select(
        get_warc_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        substring_index(get_warc_field("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        when(isnull("problem"), get_warc_field("WARC-Type"))
        .otherwise(verification_error)
        .alias("record_type"),
        coalesce(
            get_warc_field("WARC-Refers-To"), get_warc_field("WARC-Record-ID")
        ).alias("holder"),
    )
    records = materialise(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = responses.select(
        "holder", col("page_id").alias("refers_to"), "payload_bytes"
    )
    revisits = records.filter(is_revisit).drop("payload_bytes")
    revisits = lookup_join(revisits, originals.distinct(), "holder", "left")
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(docs, read_trusted_documents(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_in_fold(1, 3).alias("held_out"), "score", predicted
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences and the CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, by_words=True)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~is_in_fold(1, 3)).select("doc_id")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
