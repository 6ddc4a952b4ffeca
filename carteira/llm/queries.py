"""Each operator over the whole ``documents`` table of a folder.

Every function takes ``(spark, folder)``.  Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import (
    bpe, exact_dedup, language, line_dedup, manifest, near_dedup, packing, quality_rules, repeats, resampling, search, token_files, toxicity,
)
from carteira.session import run_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_spec(name: str = TOKENIZER_FILE) -> str:
    """The JSON text of a tokenizer file; tasks get the text, so only the driver needs the file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of quality rules that adapt to language and source."""
    return quality_rules.judge_quality(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(documents(spark, folder), tokenizer_spec())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.mark_copies(documents(spark, folder))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without lines that repeat an earlier three-line passage."""
    return line_dedup.drop_repeated_lines(documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(documents(spark, folder), tokenizer_spec())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies and the document that stays of each."""
    return near_dedup.near_duplicates(documents(spark, folder))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without 400-byte strings that also start elsewhere."""
    found = repeats.find_repeats(documents(spark, folder))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("bounds") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _remainder(divisor: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text; rows whose fold of three is 1 are held out of training."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(3) != 1)
    model = toxicity.fit(*toxicity.sample_labelled(docs, labels, "doc_id", "text"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each text; rows whose fold of four is 2 are held out of training."""
    docs = documents(spark, folder)
    net = language.train(*language.sample_labelled(docs.where(_remainder(4) != 2), "doc_id", "text", "lang"))
    return language.identify_language(docs, net).select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Texts drawn by how much they resemble those labelled as good."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return resampling.resample(documents(spark, folder), good)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble each benchmark item most, by their words."""
    index = search.build_index(documents(spark, folder))
    return search.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_files_written(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as files of token ids, and return where each document lies in them."""
    path = f"{run_dir(spark, 'tokens')}/orc"
    token_files.write_tokens(documents(spark, folder), path, tokenizer_spec())
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", token_files.tokens_crc32("tokens").alias("ids_crc32"))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof in the dataset's manifest, and whether it still holds.

    Some documents, chosen by their id, get a wrong length before the check, to
    show that a change is found.
    """
    docs = documents(spark, folder)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, now = (manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text")) for n in (F.col("n_chars"), changed))
    proofs = manifest.prove_documents(docs.select("doc_id", "lang", leaf.alias("leaf"), now.alias("now")))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.folded(F.col("now"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
