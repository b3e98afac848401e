"""Jobs over stored tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds Parquet datasets: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorium.llm import (best_fit, filter_audit, licenses, lines, mixing, near_duplicates, neighbours, packing, quality,
                           secrets, token_counts, toxicity, whitening)
from sensorium.sources.tables import read_table


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the spans found by their form, and all spans."""
    found = secrets.scan_secrets(read_table(spark, base_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select("doc_id", *map(number, secrets.BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def sequence_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of each document and whether it is good enough to keep."""
    return quality.judge_quality(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "votes", "p_good")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each document loses because many documents share them, and a digest of the rest."""
    return lines.drop_shared_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).select(
        "query_id", "rank", "vec_id", "score")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of each document, named by its smallest id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, base_dir, "documents")).select("doc_id", "class_id")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licenses.scan_licenses(read_table(spark, base_dir, "documents"))
    labels = lambda spans: F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"])))
    at = F.transform("phrases", lambda p: p["word"])
    best = F.greatest(F.array_max(F.transform("notices", lambda n: n["score"])), F.when(F.size("phrases") > 0, 1.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(labels("phrases"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels("phrases"), labels("notices"))), ",").alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of each category of toxicity, and whether the document counts as toxic.

    The threshold is low because labelled toxic texts are rare, which draws probabilities down.
    """
    docs = read_table(spark, base_dir, "documents")
    chain = toxicity.train_toxicity(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.2)


def token_counts_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents repeated at random so that large sources weigh less, in random order."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes, by language, order of the filters and step."""
    rows = filter_audit.document_failures(read_table(spark, base_dir, "documents"))
    return filter_audit.audit_filters(rows, read_table(spark, base_dir, "labels"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 largest components of each embedding, uncorrelated and of unit variance."""
    return whitening.whiten(whitening.grid_vectors(read_table(spark, base_dir, "embeddings")))


def whole_document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens, cut only if it is longer."""
    return best_fit.pack_whole_documents(read_table(spark, base_dir, "documents"))
