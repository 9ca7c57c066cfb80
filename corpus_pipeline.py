"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``:

1. ``quality_rules`` drops short and repetitive texts;
2. ``quality_classifier`` drops texts that a model learned from ``labels`` rejects;
3. ``near_duplicates`` keeps one document of each group of near-copies;
4. ``secrets`` replaces credentials within the texts;
5. ``packing`` cuts the tokens of all documents left into sequences.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiwatch.llm.minhash import near_duplicates
from epiwatch.llm.packing import pack_documents
from epiwatch.llm.quality import fit_quality, score_quality
from epiwatch.llm.repetition import repetition_rules, repetition_statistics
from epiwatch.llm.secrets import redact_secrets
from epiwatch.llm.tokens import tokenizer_path
from epiwatch.session import new_work_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as its own id, so that an operator's result carries the whole row."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repetition_rules(repetition_statistics(_whole_rows(docs))).where("kept").select("doc_id.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(_whole_rows(docs), model).where("score >= 0.3").select("doc_id.*")


def _stored_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``, a number of each row's own that stays the same whenever it is read.

    Ids may repeat or be missing, so a row is known by its file and its place
    there. Documents that do not come straight from Parquet files are stored first.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index")]
    try:
        rows = docs.select(F.struct("*").alias("doc"), *place)
    except AnalysisException:
        folder = new_work_dir(spark, "documents")
        docs.write.parquet(folder)
        rows = spark.read.schema(docs.schema).parquet(folder).select(F.struct("*").alias("doc"), *place)
    files = rows.select("file").distinct().withColumn("n", F.row_number().over(Window.orderBy("file")).cast("long"))
    # One short row a file, fewer than the list of files that Spark's driver holds anyway.
    return rows.join(F.broadcast(files), "file").select("doc", (F.shiftleft("n", 40) + F.col("index")).alias("row"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Texts meet ids in sorted order at every size, never by a broadcast that only small tables allow.
    rows = _stored_rows(spark, docs).hint("merge")
    copies = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("not kept").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
