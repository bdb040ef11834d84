"""The queries of this package: each applies one operator to a whole table.

Every function takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import (circulant_minhash, decontamination, language, near_duplicates, quality,
                         repeated_text, sentencepiece_codec, toxicity, warc, whitening)
from tabulon.llm.sampling import id_remainder
from tabulon.session import run_dir


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicate_groups(documents(spark, base_dir))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and whether the line-first rules keep it."""
    return quality.judge_documents(documents(spark, base_dir))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = run_dir(spark, "page_archive")
    warc.write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    model_file = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_documents(documents(spark, base_dir), model_file)
    return token_digests(sentencepiece_codec.decode_documents(encoded, model_file))


def token_digests(decoded: DataFrame) -> DataFrame:
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity score, from a model that has not seen the held-out fifth."""
    docs = documents(spark, base_dir)
    held_out = id_remainder(5) == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"),
                                                       "score", "predicted")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language, from a model that has not seen the held-out third."""
    docs = documents(spark, base_dir)
    held_out = id_remainder(3) == 1
    model = language.train_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    return decontamination.benchmark_matches(
        documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def text_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of what is left without it."""
    cut = repeated_text.remove_repeated_text(documents(spark, base_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def manifest_digests(manifest: DataFrame) -> DataFrame:
    """The rows of a dataset manifest with a digest of each proof, and whether the current row passes it."""
    siblings = F.transform("path", lambda level: F.concat(level["before"], level["after"]))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding, one row each, with the quality of the whitening."""
    vectors = whitening.usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    model = whitening.fit_whitening(vectors, components=32, scale=64, offset=1_000_000)
    if model is None or not len(model.variances):
        return vectors.where("false").select(
            "vec_id", *[F.lit(0).cast(kind).alias(name) for name, kind in (
                ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"),
                ("explained", "double"), ("identity_error", "double"))])
    white = whitening.whiten(vectors, model, ["vec_id"])
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(whitening.identity_error(white)).alias("identity_error"))


def document_set_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's near-duplicate group by shared word shingles, and whether it is the one to keep."""
    return circulant_minhash.near_duplicate_sets(documents(spark, base_dir))
