"""Filter low-quality documents by their perplexity under a model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.copies import with_duplicate_groups
from chatpulse.llm.documents import document_key, drop_documents
from chatpulse.llm.kneser_ney import SHUFFLE_CLEANUP_CONF, NgramModel, group_fold
from chatpulse.llm.perplexity import compute_perplexities
from chatpulse.operators.joins import lookup_join
from chatpulse.scratch import stage
from chatpulse.session import fallback_settings


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled with a ``quality`` of 1, with their duplicate groups."""
    trusted_ids = labels.filter(F.col("quality") == 1).select("doc_id").distinct()
    texts = docs.select("doc_id", "text", "lang")
    return with_duplicate_groups(
        lookup_join(texts, trusted_ids, ["doc_id"], "left_semi")
    )


def evaluate_quality(
    docs: DataFrame, model: NgramModel, quantile: float = 0.7, tolerance: float = 3.0
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep``.

    Perplexities are comparable only within a language, so each has its own threshold: ``tolerance``
    times the perplexity ``quantile`` of its ``trusted_documents`` that ``model`` was trained on.
    These are split into two folds, and each fold is scored by a model trained on the other. A
    duplicate group stays in one fold and counts once, so neither junk nor duplicates bias the
    threshold. A language without trusted text in both folds falls back to the quantile over the
    groups of all its documents, which assumes that at least that fraction is of good quality.

    Null is treated as a separate language. Texts without tokens are rejected and do not affect the
    thresholds. The output has one row per distinct id, text and language.
    """
    return _compute_verdicts(docs, model, quantile, tolerance).drop("key")


def drop_low_quality(
    docs: DataFrame, model: NgramModel, quantile: float = 0.7, tolerance: float = 3.0
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    rejected = _compute_verdicts(docs, model, quantile, tolerance).filter(
        ~F.col("keep")
    )
    return drop_documents(docs, document_key("lang"), rejected)


def _compute_verdicts(
    docs: DataFrame, model: NgramModel, quantile: float, tolerance: float
) -> DataFrame:
    keyed = docs.select("doc_id", "lang", document_key("lang").alias("key"), "text")
    baselines = docs.sparkSession.createDataFrame([], "language long, level double")
    if model.without_fold:
        baselines = _baseline_log_perplexities(
            _score_out_of_fold(model), quantile
        ).filter("folds = 2")
        baselines = stage(baselines.drop("folds"))
    scored = _score_perplexity(keyed, model)

    unmatched = lookup_join(
        scored.filter("n_tokens > 1"), baselines, ["language"], "left_anti"
    )
    if not unmatched.isEmpty():
        texts = keyed.withColumn("language", F.xxhash64("lang"))
        groups = with_duplicate_groups(
            lookup_join(texts, baselines, ["language"], "left_anti")
        )
        unmatched = unmatched.join(groups.select("key", "copy_group").distinct(), "key")
        baselines = baselines.unionByName(
            _baseline_log_perplexities(unmatched, quantile).drop("folds")
        )

    threshold = tolerance * F.exp(F.col("level") / 1000)
    thresholds = baselines.select("language", threshold.alias("threshold"))
    with_thresholds = lookup_join(scored, thresholds, ["language"], "left").drop(
        "language"
    )
    has_text = F.col("n_tokens") > 1
    return with_thresholds.withColumn(
        "keep", has_text & (F.col("perplexity") <= F.col("threshold"))
    )


def _score_perplexity(docs: DataFrame, model: NgramModel) -> DataFrame:
    # Serialize the other columns into the key to avoid a second scan of the documents.
    key_schema = docs.drop("text").schema
    key = F.to_json(F.struct(*key_schema.names)).alias("key")
    with fallback_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stage(
            compute_perplexities(docs.select(key, "text"), model)
            .withColumn("identity", F.from_json("key", key_schema))
            .select("identity.*", "n_tokens", "perplexity")
            .withColumn("language", F.xxhash64("lang"))
        )


def _score_out_of_fold(model: NgramModel) -> DataFrame:
    """Score each trusted text with a model trained on neither that text nor its duplicates."""

    def score_fold(fold: int) -> DataFrame:
        held_out = model.trusted.filter(group_fold() == fold).withColumn(
            "text_hash", F.xxhash64("text")
        )
        fold_model = model.without_fold[fold]
        return _score_perplexity(
            held_out.select("lang", "copy_group", "text_hash", "text"), fold_model
        )

    return score_fold(0).unionByName(score_fold(1)).filter("n_tokens > 1")


def _baseline_log_perplexities(scored: DataFrame, quantile: float) -> DataFrame:
    """Return each language's quantile of per-group mean log perplexity, scaled by 1000."""
    # Rounding up to a thousandth reduces the exact percentile to a small histogram per language.
    mean_log_perplexity = F.ceil(F.avg(F.floor(1000 * F.log("perplexity")) + 1))
    groups = scored.groupBy("language", "copy_group").agg(
        mean_log_perplexity.alias("level")
    )
    return groups.groupBy("language").agg(
        F.percentile("level", quantile).alias("level"),
        F.size(F.collect_set(group_fold())).alias("folds"),
    )
