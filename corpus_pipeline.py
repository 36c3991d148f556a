"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with their columns as they were.
The last stage returns the mix itself. Copies of all texts are written only where they save work or memory.

Documents with null or empty texts pass every stage; the mix draws them at their source's rate.
Repeated rows are judged alike. Where documents are near copies, the smallest doc_id stays; rows without one stay,
too. Empty tables give empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import decontamination, jaccard_join, jobs, mixing, personal_data, toxicity
from reviewlake.llm.storage import released, small_batches, stored
from reviewlake.sources.tables import load


def _beside(docs: DataFrame, *used: str) -> DataFrame:
    """The text and the columns that a stage reads, and all others in ``row``, where no result can replace them."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), *used, "text")


def _as_before(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what ``_beside`` made of them."""
    return df.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _written(docs: DataFrame, stage: str) -> DataFrame:
    """``docs`` written while Python tasks get few texts at a time, which bounds their memory."""
    with small_batches(docs.sparkSession):
        return stored(docs, f"pipeline-{stage}")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = toxicity.toxicity_scores(_beside(docs), jobs.toxicity_model(spark, tables_dir))
    return _as_before(scored.where(F.col("toxicity") < jobs.TOXIC), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of test items."""
    return _written(decontamination.without_leaks(docs, load(spark, tables_dir, "benchmark")), "decontamination")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _written(personal_data.masked(docs), "personal-data")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for."""
    plain = _beside(docs, "doc_id", "source")
    return _as_before(mixing.repeat_rows(mixing.mix_sources(plain), plain.columns), docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Texts that a stage wrote go once nothing reads them any more."""
    docs, unread = load(spark, tables_dir, "documents"), []
    for _, stage in STAGES:
        docs = stage(spark, docs, tables_dir)
        if stage is drop_toxic:  # near copies are looked for in several passes
            docs = _written(docs, "toxicity")
        if stage is not drop_near_copies:  # its result still reads the table before
            released(*unread)
            unread = [] if stage is mix_sources else [docs]
    return docs
