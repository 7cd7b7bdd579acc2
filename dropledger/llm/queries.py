"""The operators applied to a folder of tables, one function per job.

Each takes a session and a folder that holds Parquet tables (``documents.parquet`` and
so on) and returns a DataFrame over the whole table. Tokenizer files are looked up in
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm import (
    byte_bpe,
    embedding_duplicates,
    language_id,
    mixing,
    near_duplicates,
    page_text,
    quality,
    secrets,
    token_alignment,
    token_files,
    vector_search,
    whitening,
)
from dropledger.session import scratch_path
from dropledger.sources.tables import read_table

END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify_languages(texts, model).drop("text")


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE of every document: number of ids, and digests of the ids and of the decoded bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
    decoded = byte_bpe.decode_ids(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("digits", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's word tokens to binary files and list the documents found in them."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "tokens")
    manifest = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder, END_OF_DOCUMENT)
    return token_files.token_file_digests(manifest, folder)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every possible credential in every document, with the forest's verdict; values are hashed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    forest = secrets.fit_forest(secrets.issuer_findings(docs))
    found = secrets.find_secrets(docs, forest).select("doc_id", F.explode("findings").alias("c"))
    return found.select("doc_id", "c.start", F.length("c.value").alias("length"), F.sha2("c.value", 256).alias("value_sha256"), "c.score", "c.is_secret")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources by the square roots of their sizes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.smoothed_shares(docs))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and survivor for every embedding with near copies at a cosine of 0.9."""
    return embedding_duplicates.embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth, searched among all."""
    return vector_search.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document: 2 for clean text, 1 for poor text, 0 for toxic text.

    Learned from the labels of four fifths of the documents.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where("quality is not null and toxic is not null")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    model = quality.fit_quality(docs, labels.where(learned).select("doc_id", grade.alias("grade")))
    return quality.grade_texts(docs, model).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    return page_text.extract_pages(pages, page_text.fit_page_weights(pages)).select("page_id", "url", "text", "n_chars")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four strongest components of all different ones, scaled to unit variance.

    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = whitening.scaled_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    folder = scratch_path(spark, "different-vectors")
    rows.select("x").distinct().write.parquet(folder)
    different = spark.read.parquet(folder)
    fitted = whitening.fit_whitening(different)
    error = whitening.identity_error(whitening.whiten(different, fitted), len(fitted.scatter))
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    found = whitening.whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    groups = token_alignment.token_groups(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    folder = scratch_path(spark, "token-links")
    groups.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links").write.parquet(folder)
    linked = spark.read.parquet(folder)
    return token_alignment.link_support(linked, token_alignment.link_counts(linked))
