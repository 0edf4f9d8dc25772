"""From raw documents to packed training sequences, stage by stage.

Every stage takes all documents that the one before it kept.  Results are
written as Parquet between stages, so that each can be inspected and a later
one repeated.  Run with ``run(spark, tables_dir)``, where ``tables_dir`` holds
``documents.parquet`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatspell.llm.ngram_join import link_similar
from heatspell.llm.packing import pack_documents
from heatspell.llm.prefilter import without
from heatspell.llm.quality_rules import apply_quality_rules
from heatspell.llm.repeated_spans import remove_repeats
from heatspell.llm.source_mixing import mix_documents
from heatspell.llm.storage import stored
from heatspell.llm.token_report import report_tokens
from heatspell.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


#: Bytes that Spark hands to Python at once.  Its default of 64 MB is held several times over in every task.
ARROW_BYTES = 1 << 20
#: Repeated passages of more than 50 words go.  So many words of prose take about 315 bytes, and hardly ever less than this.
PASSAGE_BYTES = 224


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines.

    As the first stage it also sets the session's Arrow batches, and numbers
    the rows: ids may be missing or repeated.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)
    named = docs.select(F.struct("doc_id", "lang", "source", "n_chars").alias("doc"), "source", "text")
    # Near copies are still there, and must not make their own lines look shared.
    kept = apply_quality_rules(named, id_column="doc", near_copies_count_once=True).where("kept")
    return kept.select(
        "doc.doc_id",
        F.col("own_text").alias("text"),
        "doc.lang",
        "doc.source",
        F.when(F.col("boilerplate_words") > 0, F.length("own_text")).otherwise(F.col("doc.n_chars")).cast("bigint").alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; of several rows with that id, one."""
    # Rows without an id come last.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("key")
    linked = link_similar(docs.select(key, "text"), id_column="key")
    copies = stored(linked.where("component_id.row != key.row").select("key.row"), "near-copies")
    return without(docs, copies, "row").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that also occur elsewhere; those with nothing left go."""
    named = docs.select(F.struct("doc_id", "lang", "source", "text", "n_chars").alias("doc"), "text")
    kept = remove_repeats(named, PASSAGE_BYTES, id_column="doc").where("n_removed = 0 or n_removed < n_bytes")
    # A passage may end inside a character; what is left of it goes too.
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    changed = F.col("n_removed") > 0
    return kept.select(
        "doc.doc_id",
        F.when(changed, text).otherwise(F.col("doc.text")).alias("text"),
        "doc.lang",
        "doc.source",
        F.when(changed, F.length(text)).otherwise(F.col("doc.n_chars")).cast("bigint").alias("n_chars"),
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample, as large as the corpus, in which sources, languages and topics have evened-out shares.

    Documents of rare combinations may occur several times.  Texts without
    words go; missing sources, languages and topics count as values.
    """
    drawn = mix_documents(docs, carried=("text", "n_chars")).where("copies > 0")
    return drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens; missing and empty texts take one end mark."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per source, language and topic before the first stage and after each, up to those that get packed."""
    docs = read_table(spark, tables_dir, "documents")
    kept = {"documents": docs}
    for name, stage in STAGES[:-1]:
        docs = kept[name] = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return report_tokens(kept)
