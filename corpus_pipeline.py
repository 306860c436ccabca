"""Five-stage pipeline that turns raw documents into shuffled token shards.

Each stage takes the Spark session, the previous stage's output, and the data directory holding
the auxiliary tables. Every stage but the last returns rows of its input with the schema unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import jobs
from reelwise.llm.decontamination import drop_contaminated
from reelwise.llm.jaccard import drop_near_duplicates
from reelwise.llm.language import fit_language_model, filter_by_language_score
from reelwise.llm.mixing import resample
from reelwise.llm.staging import stage_to_parquet, workbench


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches one of the languages in the ``lang`` column.

    Texts that are null or contain no letters are dropped, as are all rows if none has a language.
    Rows are scored on text alone, so duplicates and nulls in other columns have no effect.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id (nulls first) in each group of near-duplicates.

    Texts with no words never match other documents and are kept. Duplicate rows are kept at most
    once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that each domain gets its target share of the same total token count.

    Texts with no words are dropped. If no document is labelled, each remaining row is kept once.
    """
    return resample(
        docs, jobs.fit_domain_mixture(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows with text to shards, including duplicates, and return one row per sequence."""
    return jobs.shard_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("soft_domain_mixing", mix_domains),
    ("training_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, staging intermediate results to Parquet.

    Each intermediate result is about the size of the corpus and is deleted at the end. The shards
    and their index are retained. An empty table runs through all stages and yields an empty index.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workbench(spark) as persist_result:
        for _, stage in intermediate_stages:
            docs = stage_to_parquet(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
