"""Jobs that run each corpus operator on a full input table, using the settings in `policy`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm import policy
from rooftree.llm.credentials import KNOWN_SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from rooftree.llm.decontamination import mark_contamination
from rooftree.llm.embeddings import cluster_embeddings
from rooftree.llm.inputs import read_documents, read_table
from rooftree.llm.language import identify_languages, train_language_model
from rooftree.llm.licenses import scan_licenses, standard_rules
from rooftree.llm.minhash import text_classes
from rooftree.llm.mixing import mix_sources
from rooftree.llm.quality import score_quality, train_quality_model
from rooftree.llm.sharding import assign_shards, shard_of
from rooftree.llm.urls import filter_urls
from rooftree.llm.words import null_to_empty
from rooftree.workspace import materialize


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and the positions of the base license phrases."""
    rules = [*policy.BASE_LICENSE_PHRASES, *standard_rules()]
    base_matches = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_documents(spark, data_dir), rules).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    known_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its component and keep flag."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return text_classes(read_documents(spark, data_dir))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix at the target weights, with one row per draw."""
    docs = read_documents(spark, data_dir)
    sampled = mix_sources(
        docs,
        policy.TRAINING_MIX,
        policy.mix_levels(),
        identity=policy.identity_columns(),
    )
    domain = policy.domain_of().alias("domain")
    return sampled.select(
        "doc_id", domain, "lang", "source", "n_tokens", "epoch", "ticket"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grows by one.

    `size` is the text length in bytes plus a separator. `law` is always `key`, meaning that the
    assignment depends only on the id.
    """
    text_bytes = null_to_empty("text").cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(
        materialize(records), policy.N_SHARDS, identity=records.columns
    )
    return sharded.withColumn(
        "grown_shard", shard_of(sharded, "doc_id", policy.N_SHARDS + 1)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the reputation of its host."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in policy.URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), rules, policy.BLOCKED_HOSTS
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.where(~is_held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return mark_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and keep flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(
        docs, policy.labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    return score_quality(docs, model, policy.CLEAN).select(
        "doc_id",
        "expected_grade",
        "probability",
        (F.col("probability") >= policy.MIN_CLEAN_PROBABILITY).alias("kept"),
    )
