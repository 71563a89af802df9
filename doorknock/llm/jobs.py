"""Jobs over a table folder: each reads ``documents`` (and what else it needs) and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorknock.llm.decontamination import benchmark_overlaps
from doorknock.llm.fingerprints import compare_fingerprints
from doorknock.llm.language_id import predict_languages, train_languages
from doorknock.llm.language_model import score_texts
from doorknock.llm.line_dedup import drop_repeated_lines
from doorknock.llm.mixing import mix_sources
from doorknock.llm.passage_dedup import drop_repeated_passages
from doorknock.llm.personal_data import KINDS, find_personal_data
from doorknock.llm.sharding import shard_documents
from doorknock.llm.similarity_join import near_duplicate_groups
from doorknock.llm.toxicity import ToxicityModel, toxicity_scores, train_toxicity
from doorknock.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Documents kept from training: one part in ``parts`` by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    # Documents kept from training are left out on both sides, so their texts never move to meet a label.
    return train_toxicity(*(read_table(spark, root, name).where(~_held_out(5, 0)) for name in ("documents", "labels")))


def _joined_spans(spans: Column) -> Column:
    """kind:start:end of every span, by kind and start, joined by commas."""
    order = F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["text"]), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined_spans(F.col("base")), 256).alias("base_sha256"),
                        _joined_spans(F.concat("base", "added")).alias("spans"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under models of the documents not held out."""
    held = _held_out(7, 2)
    scores = score_texts(read_table(spark, root, "documents").withColumn("train", ~held))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, root, "documents")
    found = predict_languages(docs, train_languages(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, likeness to an edited version and to the next document."""
    found = compare_fingerprints(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next", "common_start")


def lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once lines that many documents repeat are dropped."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def passages_kept(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that an earlier document holds are removed."""
    kept = drop_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the passage's place."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    scores = toxicity_scores(read_table(spark, root, "documents"), _toxicity_model(spark, root))
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingle set size and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix: documents repeated so that small sources weigh more, in shuffled order."""
    return mix_sources(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, equal numbers of rows in each shard."""
    placed = shard_documents(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scores = toxicity_scores(docs, _toxicity_model(spark, root)).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(scores, "doc_id", "left_anti").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    others = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = benchmark_overlaps(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in shuffled order."""
    return mix_sources(docs, copy_column=None).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The shard manifest of the finished corpus: one row per document copy with its shard and slot."""
    return shard_documents(docs)
