"""The pipeline's stages take effect and keep the columns of documents."""

from __future__ import annotations

import random

import corpus_pipeline
from retentio.llm.tables import written


def test_stages_filter_and_keep_columns(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefg", k=4)) for _ in range(60)) for _ in range(60)]
    near = texts[3].split()
    near[30] = "other"
    rows = [*texts, texts[3], "\n".join([" ".join(near[:31]), " ".join(near[31:])]), "12 34", None]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t or ""), "x") for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, lines string")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, str(tmp_path)))
        left.append(docs.select("doc_id").distinct().count())
        if stage is not corpus_pipeline.training_sequences:
            assert docs.columns == before.columns
    assert left == [62, 61, 60, 60, 60]


def test_copies_of_short_lines_leave_no_blank_documents(spark):
    rows = ["Contents\n\nfirst part\n\nlast part", "first part\n\n\t\n\nContents", "last part\nnew"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(rows)], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.fresh_lines(spark, docs, "").collect()}
    assert got == {0: rows[0], 2: "new"}


def test_a_short_list_of_rejected_documents_leaves_the_texts_in_place(spark):
    docs = written(spark.range(40).selectExpr("id as doc_id", "if(id = 7, '12 34', concat('some words of text ', id)) as text", "'aa' as lang"))
    left = corpus_pipeline.known_languages(spark, docs, "")
    assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    assert left.where("doc_id = 7").count() == 0
