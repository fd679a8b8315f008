"""From raw documents to training data: filter, de-duplicate, decontaminate, mix and encode a corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; what it
returns is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import written
from blotter.llm.decontamination import without_contamination
from blotter.llm.mixing import mixed
from blotter.llm.near_duplicates import without_near_duplicates
from blotter.llm.token_files import stored_token_ids
from blotter.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on ``labels``, calls toxic."""
    return without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain ten consecutive words of a ``benchmark`` item."""
    return without_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order in which every beginning has the sources' target shares."""
    return mixed(docs).orderBy("mix_slot", "mix_rank").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents in the order in which they are stored; without stored files, by doc_id."""
    try:
        placed = docs.select("doc_id", "text", "_metadata.file_path", "_metadata.row_index")
        # Beyond 99,999 the numbers in file names get longer, so their order as text isn't that of the rows.
        placed = placed.withColumn("part", F.regexp_extract("file_path", r"part-(\d+)", 1).try_cast("long"))
    except AnalysisException:
        return stored_token_ids(docs, ["doc_id"])
    return stored_token_ids(placed, ["part", "file_path", "row_index"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``; returns each document's place among the token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
