"""The whole pipeline on a small folder, and its stages on odd rows."""

from __future__ import annotations

import corpus_pipeline
from epiwatch.llm.secrets import redact_secrets


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = all_docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == all_docs.columns, name
        assert 0.5 * before < docs.count() <= before, name
    good = spark.read.parquet(f"{sf001}/labels.parquet").join(docs, "doc_id").selectExpr("avg(quality)").first()[0]
    assert good > 0.99


def test_run_packs_what_is_left(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    sizes = [r.n for r in out.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "n").collect()]
    assert sizes and all(n.bit_count() == 1 and n <= 2048 for n in sizes)


def test_stages_on_odd_rows(spark, sf001):
    long = " ".join(map(str, range(3000)))
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, long, "en", None, 1), (3, long, "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, sf001).count() >= 0


def test_redaction_leaves_other_text(spark):
    # Credentials made up for this test.
    docs = spark.createDataFrame([(1, 'a token = "abcdef123" b', 23), (2, "é plain", 7), (3, None, None)], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in redact_secrets(docs).orderBy("doc_id").collect()] == [(1, 'a [secret]" b', 13), (2, "é plain", 7), (3, None, None)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    copied, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("copied", "other"))
    rows = [(1, copied), (2, copied), (2, other), (None, copied), (None, copied), (1, copied), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(str(t) for _, t in left) == sorted(["None", copied, other])
