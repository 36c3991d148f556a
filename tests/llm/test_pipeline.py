"""The stages of the corpus pipeline on a few made-up documents."""

from pathlib import Path

import pytest

import corpus_pipeline as pipeline
from reviewlake.workspace import checkpoint_root
from tests.llm.rows import odd_texts, prose

@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Tables with columns named like the results of the stages."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(30, 900)
    texts = odd_texts() + [prose(50, 700 + k) for k in range(30)] + [prose(20, 31) + " " + item, "mail a.b@mail.example.com now"]
    rows = [(i, t, "s" if i % 2 else None, "own", 7, 8, 9) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, toxicity string, size int, copies int, "
                                "removed_id long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, len(texts)


def test_stages_keep_clean_documents_and_all_columns(spark, tables):
    folder, count = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert {(r.toxicity, r["size"], r.copies, r.removed_id) for r in rows} == {("own", 7, 8, 9)}
        kept[name] = {r.doc_id: r.text for r in rows}
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert set(kept["toxicity"]) == set(range(count))
    assert set(range(count)) - set(kept["near copies"]) == {5, 6, 9}
    assert set(range(count)) - set(kept["benchmark decontamination"]) == {count - 2}
    assert kept["personal data"][count - 1] == "mail <email> now"
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept["source mix"]) > count / 2 and all(texts[k] == t for k, t in kept["source mix"].items())


def test_stages_give_python_tasks_few_texts_at_a_time(spark, tables, monkeypatch):
    folder, _ = tables
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []

    def stored(df, job, write=pipeline.stored):
        sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
        return write(df, job)

    monkeypatch.setattr(pipeline, "stored", stored)
    for stage in (pipeline.drop_benchmark_leaks, pipeline.mask_personal_data):
        stage(spark, docs, folder)
    assert len(sizes) == 2 and max(sizes) <= 2000


def test_no_copies_of_all_texts_are_left(spark, tables, monkeypatch):
    folder, count = tables
    root = Path(checkpoint_root(spark).removeprefix("file:"))

    def copies():
        return set(root.glob("reviewlake/pipeline-*/*"))

    before = copies()
    assert pipeline.mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).count() > count / 2
    assert copies() == before
    monkeypatch.setattr(pipeline, "STAGES", [s for s in pipeline.STAGES if s[0] in ("benchmark decontamination", "source mix")])
    assert pipeline.run(spark, folder).count() > count / 2
    assert copies() == before
