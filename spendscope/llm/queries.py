"""The document operators applied to whole input tables, with production parameters.

Each query reads its tables from ``base_dir`` and returns one row per input
row: the operator's results, or digests of them where the results are long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import (
    bpe,
    infill,
    jaccard_join,
    language_model,
    merkle,
    packing,
    perplexity,
    quality_model,
    token_files,
    toxicity,
    vector_groups,
    warc,
)
from spendscope.llm import license_scan as license_scans
from spendscope.llm.frames import held_out, new_folder, stored
from spendscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on labels outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id", 5, 0))
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "doc_id", "text", "toxic"))
    return toxicity.score(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = perplexity.fit(perplexity.count_runs(docs))
    measured = stored(perplexity.measure(docs, model, keep=["doc_id", "lang"]), "quality-rules")
    return perplexity.judge(measured, stored(perplexity.language_bands(measured), "perplexity-bands")).drop("lang", "entropy")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, by a discriminant fitted on labels outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id", 5, 0))
    measured = stored(quality_model.statistics(docs, keep=["doc_id"]), "document-statistics")
    model = quality_model.fit(measured.join(labels.groupBy("doc_id").agg(F.max("quality").alias("y")), "doc_id"))
    return quality_model.score(measured, model, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scans.find_spans(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["start"].cast("long"))

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and read the archives back."""
    folder = new_folder(spark, "warc")
    warc.write_archives(read_table(spark, base_dir, "pages").select("page_id", "url", "html"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document, by a model of the documents outside the held-out seventh."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model, rare = language_model.fit(docs.where(~held_out("doc_id", 7, 2)).select("text"))
    return language_model.score(docs, model, rare, keep=["doc_id"]).select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to, and whether it represents the group."""
    return vector_groups.similar_groups(read_table(spark, base_dir, "embeddings"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to searchable files, and read them back."""
    folder = new_folder(spark, "token-files")
    token_files.write_files(read_table(spark, base_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document against the root of all, and try copies of which a seventh has a wrong length."""
    docs = read_table(spark, base_dir, "documents")
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    wrong = fields | {"n_chars": F.col("n_chars") + 1}
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle.row_digest(fields.values()).alias("leaf"),
        F.when(held_out("doc_id", 7, 0), merkle.row_digest(wrong.values())).alias("wrong"),
    )
    leaves = leaves.withColumn("claim", F.coalesce("wrong", "leaf"))
    siblings = F.translate("proof", merkle.LEFT + merkle.RIGHT + merkle.ALONE, "")
    return merkle.prove(leaves, "lang", "doc_id", claim_col="claim").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified"
    )


def infill_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut all documents for fill-in-middle training, and put them together again."""
    cut = infill.transform(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return infill.restore(cut).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )
