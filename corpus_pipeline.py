"""From raw documents to packed training sequences.

Four stages, each a function of (spark, docs, data_dir). All but the last return the columns of
``documents``: rejected documents and surplus copies are gone, secrets are masked in the text. The
last one packs what is left into sequences and returns where every piece of a document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.packing import pack_documents, vocabulary_path
from orderlens.llm.quality import fit_document_quality
from orderlens.llm.secrets import redact_secrets
from orderlens.llm.storage import discard_copy, new_copy, table, written

#: Documents that score less are rejected.
ACCEPTED_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(fit_document_quality(spark, docs, data_dir).score("text") >= ACCEPTED_QUALITY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more over five-word shingles.

    Documents that share an id stay or go together.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked and ``n_chars`` following the text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, each to what the one before has stored.

    A stage's copy of the corpus goes as soon as the next one is stored. The last copy stays in the shared folder,
    because the returned frame reads it.
    """
    docs, copy = table(spark, data_dir, "documents"), None
    for _, stage in STAGES[:-1]:
        before, copy = copy, new_copy(spark)
        docs = written(stage(spark, docs, data_dir), copy)
        if before is not None:
            discard_copy(spark, before)
    return STAGES[-1][1](spark, docs, data_dir)
