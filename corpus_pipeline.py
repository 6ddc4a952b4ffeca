"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go
on, with the columns that they came with; the last one returns the packed
sequences.  ``run`` writes every stage's result as Parquet in the shared
folder and reads it back for the next, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import exact_dedup, near_dedup, packing, repeats, toxicity
from carteira.llm.queries import documents, tokenizer_spec
from carteira.session import run_dir

# Texts that score as much are rejected.
TOXIC = 0.7
# Near copies share most of their runs of so many words; shorter runs also link texts that only share phrases.
NEAR_WORDS = 5
# Passages of so many words that occur elsewhere too are cut.
REPEATED_WORDS = 51


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``wanted``; a null id counts as an id."""
    wanted = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted_id"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(*toxicity.sample_labelled(docs, labels, "doc_id", "text"))
    return toxicity.drop_toxic(docs, model, TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _only(docs, near_dedup.near_duplicates(docs, words=NEAR_WORDS).where("kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages that occur elsewhere too."""
    return repeats.drop_repeats(docs, words=REPEATED_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return packing.pack_documents(docs, tokenizer_spec())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    folder, docs = run_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
