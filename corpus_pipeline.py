"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the stage before it kept and returns a
DataFrame.  :func:`run` writes every result as a table and starts the next stage
from that table, so a failure repeats one stage only.  ``sf_dir`` is the folder of
the corpus tables; the toxicity stage reads its ``labels`` from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadline.llm.mixing import mix_sources, repeat_documents, word_count
from leadline.llm.ngram_join import near_duplicates
from leadline.llm.pieces import decoder, encoder
from leadline.llm.quality import quality
from leadline.llm.queries import labelled, tokenizer_model
from leadline.llm.toxicity import fit, toxicity
from leadline.llm.words import prepare
from leadline.session import saved_table
from leadline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality(docs, out="_quality").filter("_quality.kept").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble examples labelled toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    index = fit(labelled(docs.select("doc_id", "text"), labels), "doc_id", "text", "toxic")
    return toxicity(docs, index, out="_toxicity").filter("_toxicity.predicted = 0").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and all documents without an id."""
    groups = near_duplicates(docs, "doc_id").filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.filter("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target of words."""
    sizes = docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    return repeat_documents(docs, "doc_id", mix_sources(sizes))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text back."""
    prepare(spark)
    model = tokenizer_model()
    coded = docs.select("doc_id", "source", "text", encoder(model)("text").alias("ids"))
    same = decoder(model)("ids") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("restored"))


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", one_of_each),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the corpus in ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir))
    return docs
