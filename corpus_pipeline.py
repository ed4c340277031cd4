"""From raw documents to packed training sequences.

Every stage takes what the stage before kept, as a table of documents, and the
last returns the sequences. Stages read no column but those of documents, so
further columns are left out. Rows are told apart by id and text together, so
null and repeated ids do no harm, and an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncepair.llm import credentials, mixing, packing, simhash, toxicity
from oncepair.llm.queries import repeating_weights, vocabulary
from oncepair.llm.saved import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _row_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic, by a model of all labelled ones."""
    docs = docs.select(*COLUMNS)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_on(docs, labels)
    return toxicity.score(docs, model, name="toxicity").where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    keyed = docs.select(*COLUMNS, _row_key().alias("key"))
    groups = saved(simhash.near_duplicates(keyed, "key", shingle=3, max_bits=3), "groups")
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    kept = keyed.join(copies, "key", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    # Equal rows share a key; only then do they have to be told apart by their number.
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["key"])).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    keyed = docs.select(*COLUMNS, _row_key().alias("key"))
    found = saved(credentials.scan(keyed, "key").where(F.size("secrets") > 0)
                  .select(F.col("doc_id").alias("key"), "secrets").dropDuplicates(["key"]), "secrets")

    # A secret's span is cut out by position; the text between secrets stays.
    def cut(state: Column, span: Column) -> Column:
        begin = F.greatest(state["done"], span["start"])
        between = F.substring(F.col("text"), state["done"] + 1, begin - state["done"])
        mark = F.when(span["start"] >= state["done"], F.lit("[secret]")).otherwise("")
        return F.struct(F.concat(state["text"], between, mark).alias("text"),
                        F.greatest(state["done"], span["end"]).alias("done"))

    clean = F.aggregate("secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("done")), cut,
                        lambda state: F.concat(state["text"], F.substring(
                            F.col("text"), state["done"] + 1, F.length("text"))))
    return (keyed.join(found, "key", "left")
            .withColumn("text", F.when(F.col("secrets").isNull(), F.col("text")).otherwise(clean))
            .withColumn("n_chars", F.when(F.col("secrets").isNull(), F.col("n_chars"))
                        .otherwise(F.length("text").cast("long")))
            .select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of the words.

    Documents stay whole: one that the mix takes in part is in when at least
    half of it is, or when it is the first of its source, so that no source with a
    share is lost. Documents without words have no part in the shares and stay.
    """
    keyed = docs.select(*COLUMNS, _row_key().alias("key"))
    taken = mixing.words_taken(mixing.mix(keyed, repeating_weights, doc_id="key"))
    least = F.max(((F.col("start") == 0) & (F.col("taken") > 0)).cast("int"))
    copies = taken.groupBy(F.col("doc_id").alias("key")).agg(F.greatest(F.coalesce(F.round(
        F.try_divide(F.sum("taken"), F.sum("size"))), F.lit(1)), least).cast("int").alias("copies"))
    return (keyed.join(copies.where("copies > 0"), "key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, every source in proportion in each."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
