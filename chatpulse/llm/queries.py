"""Queries that run the corpus operators on a data directory's full tables with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.decontamination import flag_contaminated
from chatpulse.llm.kneser_ney import train_ngram_model
from chatpulse.llm.licenses import CORE_NOTICES, scan_licenses
from chatpulse.llm.packing import pack_documents
from chatpulse.llm.quality import evaluate_quality, trusted_documents
from chatpulse.llm.sharding import assign_shards
from chatpulse.llm.simhash import near_duplicate_groups
from chatpulse.llm.tables import is_held_out, read_corpus_table, training_labels
from chatpulse.llm.toxicity import fit_toxicity_model, score_toxicity
from chatpulse.llm.url_filter import apply_url_rules

#: The crawl policy, as (host, path, verdict) rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's allow or block verdict and the matching rule for each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(
        metadata, F.col("size"), F.col("text_hash"), F.col("doc_id"), shards=8
    )
    # Byte-balanced shards are recomputed from scratch when the shard count changes.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component's min id (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 256, 512 and 1,024 tokens."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksummed = pieces.withColumn("token_ids", F.crc32("token_ids"))
    return checksummed.withColumnRenamed("token_ids", "ids_crc32")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of its words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``keep`` flag using a model of trusted documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted = trusted_documents(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, train_ngram_model(trusted))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document.

    The base columns count only exact matches of the core notices. ``labels`` covers all notices,
    including fuzzy matches, and ``score`` is ``1 - edits / phrase length`` for the best match.
    """
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    core_phrases = [notice.phrase for notice in CORE_NOTICES]
    base_matches = F.filter(
        "notices",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(core_phrases),
    )
    similarities = F.transform(
        "notices", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _label_list(base_matches).alias("base_labels"),
        _label_list(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        "notices",
    )


def _label_list(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
