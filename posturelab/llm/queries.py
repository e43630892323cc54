"""Applies the corpus operators to a folder of tables: each function takes ``(spark, tables_dir)``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.  Results carry ids and digests in place of
texts, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posturelab.llm import (
    byte_bpe, embedding_dedup, licences, main_text, packing, periodic_runs, personal_data, quality, simhash, token_files, toxicity, warc,
    whitening,
)
from posturelab.workspace import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a tokenizer file: about a megabyte, whatever the corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document: shingles of three words, at most two differing bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that has seen none of the held-out labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model, threshold=0.7).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    decoded = byte_bpe.encode(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decoded=True)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return main_text.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to WARC archives, equal pages as revisits, and lists the records read back."""
    folder = new_run_dir(spark, "archives")
    warc.write(_table(spark, tables_dir, "pages"), folder, revisit_bytes=0)
    return warc.read(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"), cosine=0.95)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer, length=1024, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what the patterns find, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find(docs, personal_data.fit(docs))
    own = F.split("base_spans", ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(own, lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number_of, personal_data.KINDS), F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), F.col("spans")
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in every document."""
    docs = _table(spark, tables_dir, "documents")
    return licences.by_document(docs, licences.scan(docs, licences.fit(docs)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    judged = quality.assess(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def word_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.detect(docs, least=12)
    # The longest run; of equally long ones the first, then the one of the smallest period.
    first = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("first", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("first.start").alias("start"),
        (-F.col("first.shorter")).alias("length"), F.col("first.period").alias("period"),
        F.expr("-1000 * first.shorter div first.period").alias("exponent_milli"),
        digest(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files, and lists what is read back."""
    folder = new_run_dir(spark, "token-files")
    token_files.write(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), folder, end_id=2)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight main components, each scaled to variance one."""
    white, found = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)
    explained = found.variances / found.total if found and found.total else []
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n if found else 0).cast("long").alias("n"), "deviation", "whitened",
        F.try_element_at(F.lit([float(e) for e in explained]).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(found.identity_error if found else 0.0).alias("identity_error"),
    )
