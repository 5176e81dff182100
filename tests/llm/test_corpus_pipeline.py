"""The corpus pipeline, stage by stage, on a small corpus and on rows without any text."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_on_documents_and_drop_what_they_reject(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] >= left[1] > left[2] > left[3] == left[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left[-1]


def test_stages_accept_an_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: ids are missing, shared by different texts, and repeated.
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (3, texts[1]), (4, texts[2]), (4, texts[2]), (4, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, table, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, (None, 3, 4, 4)))


def test_sequences_follow_the_mixed_order(spark, tmp_path):
    # Made-up texts of equal length: sources alternate in the mixed order, but not by id.
    rows = [(i, f"{'ab'[i // 200]} " * 600, "ab"[i // 200]) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    stages = dict(corpus_pipeline.STAGES)
    ordered = table.orderBy(F.col("doc_id") % 200, "doc_id")
    ordered.write.parquet(f"{tmp_path}/mixed")
    for docs in (spark.read.parquet(f"{tmp_path}/mixed"), ordered.cache()):
        packed = stages["packing"](spark, docs, "").orderBy("sequence_id", "offset").collect()
        assert [r.doc_id for r in packed if r.offset == 0] == [i + 200 * k for i in range(200) for k in (0, 1)]


def test_languages_found_decide_the_mixed_order(spark, tmp_path):
    # Made-up texts of one source: the second half lacks its language, which the words tell.
    words = {"en": "the house and the garden ", "de": "der Hund und die Katze "}
    rows = [(i, words[lang] * 800, lang if i % 100 < 50 else None, "web") for i, lang in enumerate(["en"] * 100 + ["de"] * 100)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/docs")
    stages = dict(corpus_pipeline.STAGES)
    stages["language"](spark, spark.read.parquet(f"{tmp_path}/docs"), "").write.parquet(f"{tmp_path}/known")
    mixed = stages["mixing"](spark, spark.read.parquet(f"{tmp_path}/known"), "").collect()
    assert len(mixed) == 200
    for start in range(0, 200, 20):
        assert 5 <= sum(row.doc_id < 100 for row in mixed[start : start + 20]) <= 15


def test_documents_stay_when_none_has_a_language(spark):
    rows = [(1, "plain words", None), (2, "漢字", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, table, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, None), (2, None)]
