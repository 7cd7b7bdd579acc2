"""From raw documents to token ids: the corpus preparation pipeline.

Stages run in order, each on everything its predecessor kept. A stage takes a session,
the documents and the folder of source tables; all but the last return documents with
the columns they came with. Columns beyond those of DOCUMENT travel through a stage in
one column of their own, so they may have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm import byte_bpe, language_id, mixing, near_duplicates, secrets
from dropledger.llm.queries import tokenizer_file
from dropledger.session import scratch_path
from dropledger.sources.tables import read_table


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
OTHERS = "other_columns"


def packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but those of DOCUMENT in one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in DOCUMENT]
    own = [c for c in docs.columns if c in DOCUMENT]
    return docs.select(*own, F.struct(*others).alias(OTHERS)) if others else docs


def unpacked(docs: DataFrame, like: DataFrame) -> list[Column]:
    """The columns of ``like``, taken from packed documents."""
    return [F.col(c) if c in DOCUMENT else docs[OTHERS][c].alias(c) for c in like.columns]


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, followed by as many underscores as keep it apart from the columns of ``docs``."""
    while name in docs.columns:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language; fill in missing language labels.

    Null texts go too; rows with null or repeated ids are judged like all others.
    """
    slim = packed(docs)
    identified = language_id.identify_languages(slim, language_id.fit_languages(slim))
    known = identified.where(F.col("lang_pred") != language_id.UNKNOWN)
    labelled = known.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return labelled.select(unpacked(labelled, docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies; rows with equal ids share their fate."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    slim = packed(docs)
    forest = secrets.fit_forest(secrets.issuer_findings(slim))
    masked = secrets.mask_secrets(secrets.find_secrets(slim, forest))
    return masked.select(unpacked(masked, docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that every stretch holds the sources by their target weights."""
    slim = packed(docs)
    ordered = mixing.in_mix_order(mixing.mix_sources(slim, mixing.smoothed_shares(slim)))
    return ordered.select(unpacked(ordered, docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's byte-level BPE ``ids`` and its ``mix_slot``.

    Files are read in any order, so the order of the mix is kept as a column: sorting by
    ``mix_slot`` restores it. Where documents have columns of these names, the added ones
    end in an underscore.
    """
    slim = packed(docs)
    mixed = mixing.mix_sources(slim, mixing.smoothed_shares(slim)).drop("mix_block")
    encoded = byte_bpe.encode_texts(mixed, tokenizer_file("byte_bpe_50k.tiktoken"))
    added = [F.col(c).alias(free_name(c, docs)) for c in ("mix_slot", "ids")]
    return encoded.select(*unpacked(encoded, docs), *added)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
