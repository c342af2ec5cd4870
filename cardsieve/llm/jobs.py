"""Corpus processing jobs. Each takes a SparkSession and a data directory and processes entire tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.chat import WindowBudget, format_conversations
from cardsieve.llm.context_mixing import ContextMixer
from cardsieve.llm.decontamination import measure_contamination
from cardsieve.llm.frames import is_held_out
from cardsieve.llm.mixing import mix_sources
from cardsieve.llm.packing import pack_documents
from cardsieve.llm.pii import replace_personal_data
from cardsieve.llm.quality import judge_documents
from cardsieve.llm.secret_samples import build_labelled_samples
from cardsieve.llm.secret_scan import RULES, SecretScanner
from cardsieve.llm.simhash import group_near_duplicates
from cardsieve.llm.toxicity import fit_classifier, score_texts
from cardsieve.llm.unigrams import compute_unigram_scores
from cardsieve.operators.joins import skew_aware_join
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import read_table, repartition_for_parsing
from cardsieve.sources.workspace import short_lived_shuffles, materialize_to_parquet

# Weights cycle through 3, 1, 2 in source name order. The budget is 1.5x the corpus, with at most 2 epochs per source.
STANDARD_MIX = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
# Spark redacts this value in its logs because the config key contains "secret".
SURROGATE_SECRET = "spark.cardsieve.surrogates.secret"


def read_documents(spark: SparkSession, data: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data, "documents"))


def packed_sequences(
    spark: SparkSession,
    data: str,
    *,
    length: int = 2048,
    vocabulary: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Tokenise all documents and pack them into training sequences. If ``out`` is set, write them there as a table."""
    sequences = pack_documents(read_documents(spark, data), length, vocabulary)
    return (
        OutputStore(spark, out).table("packed_sequences", sequences)
        if out
        else sequences
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under the context mixing model and a unigram baseline.

    Both models train on 90% of the documents. The rest are ``held_out``, so memorisation cannot inflate their scores.
    """
    docs = read_documents(spark, data)
    train_df = docs.filter(~is_held_out(10))
    baseline = compute_unigram_scores(docs, train_df).dropDuplicates(["key"])
    with short_lived_shuffles(spark):
        scored = materialize_to_parquet(ContextMixer.fit(train_df).score(docs)).join(
            materialize_to_parquet(baseline), "key"
        )
    return scored.select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        *baseline.drop("key").columns,
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained on ``labels``, with 20% ``held_out``."""
    docs = read_documents(spark, data).select("doc_id", "text")
    labels = read_table(spark, data, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    scored = score_texts(
        docs,
        fit_classifier(
            skew_aware_join(docs, labels.filter(~is_held_out(5)), ["doc_id"])
        ),
    )
    return scored.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) as predicted"),
    )


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Report how many words ``STANDARD_MIX`` samples from each document, along with its source's size and target."""
    return mix_sources(read_documents(spark, data), **STANDARD_MIX).report()


def chat_windows(
    spark: SparkSession,
    data: str,
    *,
    budget: dict | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Format all conversations as masked training windows. ``budget`` overrides fields of ``WindowBudget``."""
    return format_conversations(
        read_table(spark, data, "conversations"),
        WindowBudget(**budget or {}),
        vocabulary,
    )


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest ID in its near-duplicate group."""
    return group_near_duplicates(read_documents(spark, data)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def pseudonymised_documents(spark: SparkSession, data: str) -> DataFrame:
    """Return all documents with PII replaced by surrogates.

    The secret key is read from ``spark.cardsieve.surrogates.secret``. If unset, it falls back to a digest of all the
    original texts: reruns are then reproducible, but any change to the corpus changes every surrogate.
    """
    docs = read_documents(spark, data)
    secret = spark.conf.get(SURROGATE_SECRET, None)
    if not secret:
        checksums = (
            F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(28)"))
            for salt in range(4)
        )
        secret = " ".join(map(str, docs.agg(*checksums).first()))
    return replace_personal_data(docs, secret.encode())


def secret_findings(
    spark: SparkSession, data: str, *, sample_documents: int = 2_000
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the rule-based matches.

    The scanner is trained to recognise ordinary identifiers using words from ``sample_documents`` texts.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_documents(spark, data)
    scanner = SecretScanner.fit(build_labelled_samples(docs, sample_documents))
    return scanner.scan(docs).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("random")).cast("long").alias("n_random"),
    )


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item IDs."""
    contamination = measure_contamination(
        read_documents(spark, data), read_table(spark, data, "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's length, repetition and boilerplate metrics, and whether it passes the quality filter."""
    verdicts = judge_documents(read_documents(spark, data))
    return verdicts.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("key", "removed_lines")
