"""Named corpus jobs: one ``(spark, base_dir)`` function each, reading the tables in ``base_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.llm import byte_pairs, language_model, licenses, near_duplicates, packing, quality, secret_scan, token_files, tokens, toxicity, vector_search
from crumbline.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(modulus: int) -> Column:
    """A document's part out of ``modulus``, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses that each document names, where, and how surely."""
    return licenses.summarise_detections(licenses.scan_licenses(_table(spark, base_dir, "documents")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows of the highest inner product for every fiftieth embedding, exactly."""
    vectors = vector_search.whole_vectors(_table(spark, base_dir, "embeddings"))
    return vector_search.search_top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 4096 ids."""
    documents = _table(spark, base_dir, "documents")
    encoded = tokens.encode_documents(documents, tokens.read_tokenizer(tokenizer_dir, "word_bpe_49k.json"), end_id=2)
    packed = packing.pack_sequences(encoded, packing.groups_for(documents))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list from them where each document's ids begin, with a checksum."""
    folder = scratch_path(spark, "tokens")
    tokenizer = tokens.read_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances to the documents' languages and the verdict of the quality rules for each document."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    measured = quality.measure_quality(documents, quality.language_references(documents))
    return measured.select("doc_id", "_quality.*")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep of each."""
    return near_duplicates.group_near_duplicates(_table(spark, base_dir, "documents"), n_words=4, percent=80)


def byte_pair_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of each document's byte-pair ids and of the bytes decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = byte_pairs.parse_ranks(file.read())
    decoded = byte_pairs.encode_bytes(_table(spark, base_dir, "documents"), ranks, decoded=True)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw a third of the labels."""
    documents, held_out = _table(spark, base_dir, "documents"), _fold(3) == 1
    model = toxicity.fit_toxicity(documents, _table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log probability by a model of six sevenths of the corpus."""
    held_out = _fold(7) == 2
    scored = language_model.score_documents(_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys."""
    return secret_scan.summarise_secrets(secret_scan.scan_secrets(_table(spark, base_dir, "documents")))
