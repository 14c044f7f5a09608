"""Prepares the training corpus: drops toxic documents and near copies, masks identifiers, mixes sources, packs.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents again; the last returns packed
sequences.  ``run`` writes each stage's result as a table in the session's
shared folder and hands it on, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.identifiers import masked_text
from tableprep.llm.mixing import mix_sources
from tableprep.llm.near_copies import near_copies
from tableprep.llm.packing import pack_documents
from tableprep.llm.token_counts import default_pieces
from tableprep.llm.toxicity import fit_toxicity, toxicity_scores
from tableprep.operators.joins import number_rows
from tableprep.sources.readers import read_named_table
from tableprep.sources.storage import cut_lineage

TOXIC_FROM = 0.5
#: A name that no column of the documents has.
ROW_ID = "__row_id"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model scores ``TOXIC_FROM`` or more."""
    model = fit_toxicity(docs, read_named_table(spark, sf_dir, "labels"))
    scored = toxicity_scores(docs, model, name="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_FROM).select(*docs.columns)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Adds ``ROW_ID``, different on each row and in the order of ``doc_id``: that id itself where it can serve."""
    unfit = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unfit.isEmpty():
        return docs.withColumn(ROW_ID, F.col("doc_id"))
    return number_rows(docs, ROW_ID, 0, [F.col("doc_id").asc_nulls_last(), F.xxhash64("source", "text")])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one of rows that share both id and text.

    Each row is judged by its own text, also if others have its id.  Documents
    without an id are all kept.
    """
    rows = _with_row_ids(docs)
    named = rows.where("doc_id is not null")
    dropped = near_copies(named, ROW_ID).where(~F.col("kept")).select(ROW_ID)
    kept = rows.join(dropped, ROW_ID, "left_anti")
    # Texts without words are no near copies of each other, but a repeated row is still one document.
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept.select(*docs.columns)
    once = kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
    return once.unionByName(kept.where("doc_id is null")).select(*docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal identifiers by their kinds and brings ``n_chars`` up to date."""
    masked = docs.withColumn("text", masked_text(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    rows = _with_row_ids(docs)
    copies = mix_sources(rows, id_column=ROW_ID).where("copies > 0").select(ROW_ID, F.col("copies").alias("__copies"))
    times = F.sequence(F.lit(1), F.col("__copies"))
    return rows.join(copies, ROW_ID).withColumn("__copy", F.explode(times)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences for training."""
    return pack_documents(docs, default_pieces())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("identifiers", mask_identifiers),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir`` and returns the packed sequences."""
    docs = read_named_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
