"""Shared configuration for the corpus jobs and the pipeline."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.licenses import pinned_phrase
from rooftree.llm.mixing import ANY, MixConfig
from rooftree.llm.urls import ALLOW, BLOCK

# These phrases are reported wherever they occur, even inside a longer notice.
BASE_LICENSE_PHRASES = (
    pinned_phrase("mit", "under the mit license"),
    pinned_phrase("apache-2", "apache license version 2"),
    pinned_phrase("cc-by-nc", "cc by nc"),
)

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Hosts with one of these words in their name are the seeds for distrust propagation.
BLOCKED_HOSTS = (
    r"(^|[.-])(ads|adult|bets|betting|casino|pills|poker|porn|spam|xxx)([.-]|$)"
)

JUNK, TOXIC, CLEAN = range(3)
MIN_CLEAN_PROBABILITY = 0.5

# Sources by domain. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "books": ("src8", "src9", "src10", "src11"),
    "news": ("src12", "src13", "src14", "src15"),
    "science": ("src16", "src17", "src18", "src19"),
}

TRAINING_MIX = MixConfig(
    weights={
        ("web",): 45,
        ("books",): 20,
        ("news",): 15,
        ("science",): 20,
        (ANY, "en"): 50,
        (ANY, "de"): 18,
        (ANY, "fr"): 18,
        (ANY, "es"): 14,
    },
    max_epochs=3,
)

# For a freshly deduplicated corpus: the same weights, with each document sampled at most once.
SINGLE_PASS_MIX = replace(TRAINING_MIX, corpus_share=0.8, max_epochs=1)

N_SHARDS = 8


def domain_of(source: str = "source") -> Column:
    """Map a source to its domain."""
    cases = (
        F.when(F.col(source).isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def mix_levels() -> list[Column]:
    """Return the columns of the mix hierarchy: domain, language, source."""
    return [domain_of(), F.col("lang"), F.col("source")]


def identity_columns() -> list[Column]:
    """Return the keys for seeded ordering. The text hash breaks ties on duplicate or null ids."""
    return [F.col("doc_id"), F.xxhash64("text")]


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert the `quality` and `toxic` flags to a grade: junk, toxic, clean, or null."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))
