"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and writes Parquet to the cluster's shared storage,
so losing an executor requires recomputing at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.llm.decontamination import drop_contaminated
from chatpulse.llm.kneser_ney import train_ngram_model
from chatpulse.llm.packing import pack_documents
from chatpulse.llm.quality import drop_low_quality, trusted_documents
from chatpulse.llm.simhash import drop_near_duplicates
from chatpulse.llm.tables import read_corpus_table, training_labels
from chatpulse.llm.toxicity import drop_toxic, fit_toxicity_model
from chatpulse.scratch import new_scratch_path
from chatpulse.sources.files import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity for their language."""
    trusted_docs = trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_ngram_model(trusted_docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability above 0.5."""
    return drop_toxic(docs, fit_toxicity_model(docs, training_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token IDs into pieces and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, run_stage in STAGES:
        docs = write_table(run_stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
