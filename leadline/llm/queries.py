"""The corpus operators applied to the standard tables.

Every function takes ``(spark, tables_dir)``, works on the whole table and
returns one row per document, page or vector.  The operators do the work; these
functions choose the columns and production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import language
from .archives import read_archives, write_archives
from .divergence import source_divergence
from .html_text import main_text
from .importance import resample
from .licenses import license_statements
from .mixing import mix_sources, word_count
from .near_vectors import near_vectors
from .ngram_join import near_duplicates
from .personal_data import BASE_NAMES, personal_data
from .pieces import decoder, encoder, read_model
from .quality import MEASURES, quality
from .toxicity import MAX_EXAMPLES, fit, toxicity
from .words import prepare


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base measures and verdict of the quality rules for every document."""
    judged = quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(F.col("quality")[c].alias(c) for c in (*MEASURES, "base_failed", "kept")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = toxicity(docs, fit(labelled(docs, labels), "doc_id", "text", "toxic"))
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", "toxicity.predicted")


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of the labelled documents, with their texts."""
    rows = labels.filter("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    return docs.join(F.broadcast(rows), "doc_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and its group of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")))
    return mixed.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    prepare(spark)
    model = tokenizer_model()
    ids = read_table(spark, tables_dir, "documents").select("doc_id", encoder(model)("text").alias("ids"))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                      F.sha2(decoder(model)("ids"), 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    trees = language.fit(docs.filter(~held_out), "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text(read_table(spark, tables_dir, "pages"), "url", "html", "text")
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    index = write_archives(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    return read_archives(spark, index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                              "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; one vector of each group is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document, an empty list where it has none."""
    found = license_statements(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_statements"), "licenses")


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each language's sources differ: distances and telling terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


DOCUMENT_DIVERGENCE_SQL = r"""
with docs as (
    select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents),
words as (
    select id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from docs),
kept as (select lang, term from words group by all having count(distinct id) >= 10),
found as (select lang, source, term, count(*) as n from words group by all),
counts as (
    select g.lang, g.source, k.term, coalesce(f.n, 0)::hugeint as n
    from (select distinct lang, source from docs) g join kept k using (lang) left join found f using (lang, source, term)),
totals as (select lang, null as source, term, sum(n)::hugeint as n from counts group by lang, term),
shares as (
    select *, 1 + 1000000000 * (n + 2) // (sum(n) over w + 2 * count(*) over w) as p
    from (select * from counts union all select * from totals) window w as (partition by lang, source)),
distances as (
    select a.lang, a.source, b.source as item, a.n, b.source is null as whole, a.term, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) as f
    from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source is distinct from b.source
    where a.source is not null and (b.source is not null or (a.n > 0 and a.p > b.p))),
pairs as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(d.value, 0) as value
    from (select distinct lang, source from docs) a join (select distinct lang, source from docs) b on a.lang = b.lang and a.source <> b.source
    left join (select lang, source, item, sum(f) as value from distances where not whole group by all) d
        on d.lang = a.lang and d.source = a.source and d.item = b.source)
select lang, source, part, item, value::bigint as value,
    row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from (select * from pairs union all select lang, source, 'term', term, f from distances where whole)
qualify part = 'pair' or rank <= 10
"""


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_NAMES),
                        F.sha2(listed(of(*BASE_NAMES)), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn towards the word distribution of the benchmark texts, with all weights."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
