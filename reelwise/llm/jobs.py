"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from reelwise.llm.chat import format_chats
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.domains import fit_domain_classifier
from reelwise.llm.embeddings import link_similar_vectors
from reelwise.llm.jaccard import jaccard_join
from reelwise.llm.language import fit_language_model, identify_languages
from reelwise.llm.licences import scan_licences
from reelwise.llm.lines import remove_repeated_lines
from reelwise.llm.mixing import Mixture, fit_mixture, build_sampling_plan
from reelwise.llm.substrings import remove_repeated_substrings
from reelwise.llm.token_shards import DEFAULT_SHUFFLE_KEY, write_training_shards
from reelwise.llm.tokenizer import Vocabulary
from reelwise.sources.dataset import table_path
from reelwise.sources.workspace import output_folder

# Target share of training tokens for each domain.
DOMAIN_TARGETS = {"clean": 0.90, "low_quality": 0.08, "toxic": 0.02}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("doc")


def fit_domain_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that meet `DOMAIN_TARGETS`, using ``quality`` and ``toxic`` labels."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("quality") == 1) & (col("toxic") == 0), "clean")
    )
    domain_labels = labels.select("doc_id", domain.alias("domain"))
    classifier = fit_domain_classifier(docs, domain_labels, list(DOMAIN_TARGETS))
    return fit_mixture(docs, classifier, DOMAIN_TARGETS)


def soft_domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate that meets the targets."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_domain_mixture(docs, read_table(spark, data_dir, "labels"))
    posterior_by_domain = {
        name: col("posterior")[i] for i, name in enumerate(mixture.classifier.domains)
    }
    posteriors = (
        posterior_by_domain.get(name, lit(0.0)).alias(f"p_{name}")
        for name in DOMAIN_TARGETS
    )
    return build_sampling_plan(docs, mixture).select(
        "doc_id", "n_tokens", *posteriors, "rate", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    normalised_text = regexp_replace(
        "kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(coalesce(trim(normalised_text), lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within an edit distance of 2 from an earlier line in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and their most restrictive category."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, applying minimum-cost role repairs."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity of at least 0.9 and pick one to keep per cluster."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))


def shard_documents(
    docs: DataFrame,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
    key: str = DEFAULT_SHUFFLE_KEY,
) -> DataFrame:
    """Write documents as shuffled shards, and return their index with each shard's ``path``."""
    folder = output_folder(docs.sparkSession, output_dir, "training-shards")
    index = write_training_shards(docs, folder, Vocabulary.load(vocabulary_path), key)
    return index.withColumn("path", concat(lit(f"{folder}/shards/shard="), "shard"))


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_path: str | None = None,
    key: str = DEFAULT_SHUFFLE_KEY,
) -> DataFrame:
    """Write documents as token ids in training order; return one row per 2,048-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    return shard_documents(docs, output_dir, vocabulary_path, key)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
