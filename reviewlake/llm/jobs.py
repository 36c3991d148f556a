"""Runnable corpus jobs: each takes (spark, tables_dir) and returns its report over whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    decontamination, jaccard_join, language_model, mixing, personal_data, product_codes, quality, repeats, subword_codes,
    target_sampling, toxicity, vectors,
)
from reviewlake.llm.storage import stored
from reviewlake.sources.tables import load

#: From this score on a document counts as toxic.
TOXIC = 0.3


def _fold(folds: int) -> Column:
    """The fold of a document, from its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    return mixing.mix_sources(docs, size=F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.similar_groups(load(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, exact or edited."""
    return decontamination.leaked_items(
        load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The network fitted on all folds of the labels but the held-out one."""
    return toxicity.fit(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels").where(_fold(4) != 2))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, and whether it counts as toxic."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, and whether it counts as good."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, load(spark, tables_dir, "labels").where(_fold(3) != 1))
    return quality.quality_scores(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.personal_spans(load(spark, tables_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("base", "added"))).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats long strings of earlier ones, and a digest of the rest."""
    found = repeats.without_repeats(load(spark, tables_dir, "documents"))
    sizes = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["size"])
    return found.select("doc_id", "n_bytes", sizes.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near copies of every embedding with its label, and whether it stays when copies go."""
    return vectors.similar_vectors(load(spark, tables_dir, "embeddings"))


def document_likelihoods(
    spark: SparkSession, tables_dir: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken",
) -> DataFrame:
    """How likely every document is to a language model; ``vocabulary`` lies in the folder TOKENIZER_DIR."""
    ranks = language_model.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, docs.where(_fold(5) != 1), ranks).withColumn("held_out", _fold(5) == 1)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, what it loses, and what all embeddings of its label lose."""
    table = load(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    books = product_codes.fit_codebooks(table)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(product_codes.encode_vectors(table, books), "vector-codes")
    losses = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def subword_digests(spark: SparkSession, tables_dir: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Digests of every document's subword ids and of what they stand for; ``vocabulary`` lies in TOKENIZER_DIR."""
    rules = subword_codes.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    encoded = subword_codes.encode_texts(load(spark, tables_dir, "documents").select("doc_id", "text"), rules)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    summed = encoded.select(F.col("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return subword_codes.decode_ids(summed, rules).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of the documents most like the benchmark: how like it each one is, and its rank in the draw."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    weights = target_sampling.weighed(docs, load(spark, tables_dir, "benchmark"))
    return target_sampling.drawn(weights).select("doc_id", "n_features", "weight", "score", "rank")
