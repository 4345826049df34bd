"""Queries that run each operator, with its production parameters, on a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as ``<table>.parquet``.
When an operator produces texts, tokens or files, its query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lower,
    lpad,
    md5,
    octet_length,
    sha1,
    substring_index,
)

from blendrank.llm.clustering import cluster_embeddings
from blendrank.llm.decontamination import contamination_report
from blendrank.llm.frames import stage, utf8
from blendrank.llm.packing import chunk_documents, pack
from blendrank.llm.quality_classifier import score_documents
from blendrank.llm.quality_rules import LINE_RULES, clean_by_lines
from blendrank.llm.sharding import assign_shards
from blendrank.llm.simhash import near_duplicate_groups
from blendrank.llm.suffix_dedup import MIN_WORDS, remove_repeats
from blendrank.llm.token_shards import read_token_shards, write_token_shards
from blendrank.llm.tokens import Vocabulary
from blendrank.llm.toxicity import score_toxicity
from blendrank.llm.url_filter import BLOCKLIST, SiteRule, classify_urls, read_rules
from blendrank.llm.warc_reader import read_archives
from blendrank.llm.warc_writer import write_archives
from blendrank.operators.partitions import spread
from blendrank.sources.scratch import make_scratch_path

SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents"))


def is_held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the fold whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the held-out fold."""
    return (
        read_table(spark, sf_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the trusted documents and the unlabelled corpus."""
    scored = score_documents(
        _read_documents(spark, sf_dir), trusted_documents(spark, sf_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the placement of each chunk."""
    chunks = chunk_documents(
        _read_documents(spark, sf_dir), Vocabulary.from_file(tokenizer)
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and report each record."""
    output_dir = output_dir or make_scratch_path(spark, "archives")
    write_archives(spread(read_table(spark, sf_dir, "pages")), output_dir)
    header_digest = substring_index(col("fields")["warc-payload-digest"], ":", -1)
    digest = coalesce(sha1("payload"), header_digest).alias("payload_digest")
    return read_archives(spark, output_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def training_order(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    shuffle_key: str = "epoch-0",
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and report each slot."""
    output_dir = output_dir or make_scratch_path(spark, "tokens")
    write_token_shards(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        Vocabulary.from_file(tokenizer),
        shuffle_key,
    )
    return (
        read_token_shards(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to wildcard rules when none matches."""
    wildcard_rules = read_rules(rules_file) if rules_file else BLOCKLIST
    return classify_urls(
        read_table(spark, sf_dir, "pages"), SITE_RULES, wildcard_rules
    ).drop("pattern")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and report each document's removed bytes and a digest of the rest.

    Fifty words can be shorter than 400 bytes, so the last two columns apply both thresholds: ``duplicated`` flags a
    duplicate passage of 400 bytes or 50 words, and ``text`` has all such passages removed.
    """
    return remove_repeats(
        _read_documents(spark, sf_dir), min_words=MIN_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "BIGINT(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(passages) > 0 AS duplicated",
        "text",
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, the number of lines each rule removes, and whether it is kept."""
    return clean_by_lines(_read_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "loss",
        md5("clean_text").alias("clean_md5"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document shares a 13-gram with a benchmark item, allowing up to two differing words."""
    return contamination_report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def hilbert_shards(spark: SparkSession, sf_dir: str, n_shards: int = 40) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size.

    Identical texts have the same size and checksum, but are not necessarily co-located: placement also depends on
    language and source, and equal row counts take priority.
    """
    doc_metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(utf8("text")).cast("long") + 16).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    return assign_shards(
        stage(doc_metadata), ["lang", "source", "size"], n_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
        "curve_index",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the votes for all documents and two thirds of the labels."""
    held_out = is_held_out(n_folds=3, fold=1)
    scored = score_toxicity(
        _read_documents(spark, sf_dir),
        read_table(spark, sf_dir, "labels").filter(~held_out),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, and report the inertia and a digest of its centroid."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings")).report()
