"""Jobs over the text and embedding tables of one folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import common, decontamination, embeddings, language, mixing, pages, personal, phrases, quality
from transitlens.llm import secrets, shards, simhash, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int, key: str = "doc_id") -> Column:
    """The fold of a row by its key: rows of one fold are held out of all fitting."""
    return F.crc32(F.col(key).cast("string")) % folds


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the labelled ones outside fold 1 of 3."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(3) == 1
    model = language.fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language("text", model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with equal label and a cosine of 0.98 or more."""
    found = embeddings.link_embeddings(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 3-word shingles, 3 differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def _labelled(spark: SparkSession, folder: str, label: str, folds: int, held: int, rows_per_label: int) -> DataFrame:
    """A bounded sample of documents with a label, none from the held-out fold.

    The labels are sampled before the texts are read, so the broadcast side
    has about twice ``rows_per_label`` rows at any scale.
    """
    labels = _table(spark, folder, "labels").where(_fold(folds) != held).select("doc_id", label)
    sample = common.labelled_sample(labels, label, "doc_id", rows_per_label)
    return _table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labelled ones outside fold 2 of 4."""
    model = quality.fit_quality_model(_labelled(spark, folder, "quality", 4, 2, 1500))
    return (_table(spark, folder, "documents")
            .select("doc_id", (_fold(4) == 2).alias("held_out"), quality.quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: those in known formats, their digest, and random strings besides.

    The character models learn from the strings of all documents.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.labelled_strings(docs))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("format_spans", 256).alias("base_sha256"), "spans", "n_random")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain formats, and places of all kinds."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    formats, everything = personal.span_list(personal.FORMATS), personal.span_list(personal.FORMATS + personal.OTHERS)
    return found.select("doc_id", *[F.size(kind.name).cast("long").alias(f"n_{kind.name}") for kind in personal.FORMATS],
                        F.sha2(formats, 256).alias("base_sha256"), everything.alias("spans"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words in each language of the documents."""
    found = phrases.top_phrases(phrases.collocations(_table(spark, folder, "documents")), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes; equal texts share a shard."""
    found = shards.shard_report(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _toxic_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    return toxicity.fit_lexicon(_labelled(spark, folder, "toxic", 5, 0, 3000))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a lexicon learnt from labelled ones outside fold 0 of 5."""
    lexicon = _toxic_lexicon(spark, folder)
    return (_table(spark, folder, "documents")
            .select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity("text", lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that the lexicon learnt from the folder's labels finds toxic."""
    return docs.where(toxicity.toxicity(docs["text"], _toxic_lexicon(spark, folder)) < 0.5)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))
