from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql.functions import desc

import corpus_pipeline
from reelwise.llm import jobs, jobs_sql
from reelwise.llm.staging import stage_to_parquet
from reelwise.llm.token_shards import read_sequences
from reelwise.sources import workspace
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted

REFERENCE_SQL_BY_JOB = {
    jobs.ngram_jaccard_join: jobs_sql.JACCARD_COMPONENTS_SQL,
    jobs.substring_dedup: jobs_sql.SUBSTRING_DEDUP_SQL,
    jobs.benchmark_decontamination: jobs_sql.BENCHMARK_HITS_SQL,
}
JOBS_WITHOUT_SQL = [
    jobs.soft_domain_mixing,
    jobs.language_id,
    jobs.line_dedup,
    jobs.licence_scan,
    jobs.chat_formatting,
    jobs.embedding_dedup,
    jobs.training_shards,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows_dir(session, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "benchmark", "labels", "conversations", "embeddings"):
        jobs.read_table(session, small_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_exact_jobs_match_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "job", [*REFERENCE_SQL_BY_JOB, *JOBS_WITHOUT_SQL], ids=lambda job: job.__name__
)
def test_empty_input_produces_empty_output(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []


def test_each_stage_removes_only_expected_documents(spark, small_dir):
    source_df = jobs.read_table(spark, small_dir, "documents")
    words = (
        source_df.filter("lang = 'en'").orderBy(desc("n_chars")).first().text.split()
    )
    benchmark_text = jobs.read_table(spark, small_dir, "benchmark").first().text
    new_text, other_text = (" ".join(words[::-step]) for step in (2, 3))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "1 2 3"),
        (-5, new_text),
        (-5, new_text),
        (-4, f"{new_text} the"),
    ]
    edge_cases += [
        (-6, f"{' '.join(words[::-5])} {benchmark_text}"),
        (None, f"{other_text} " * 500),
    ]
    edge_cases_df = make_df(
        spark, [(*row, None, None, None) for row in edge_cases], source_df.schema
    )
    docs = with_conflicting_columns(source_df.union(edge_cases_df))

    stage_ids = [[row.doc_id for row in docs.select("doc_id").collect()]]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage_to_parquet(stage(spark, docs, small_dir))
        assert output_df.columns == docs.columns
        assert set(collect_sorted(output_df)) <= set(collect_sorted(docs))
        docs = output_df
        stage_ids.append([row.doc_id for row in docs.select("doc_id").collect()])
    low_score_ids, duplicate_ids, contaminated_ids, _ = (
        set(a) - set(b) for a, b in zip(stage_ids, stage_ids[1:])
    )
    assert low_score_ids == {-1, -2, -3}
    duplicates_df = jobs.ngram_jaccard_join(spark, small_dir).filter("NOT kept")
    assert duplicate_ids == {-4, *(row.doc_id for row in duplicates_df.collect())}
    assert stage_ids[2].count(-5) == 1
    contaminated_df = jobs.benchmark_decontamination(spark, small_dir).filter(
        "contaminated"
    )
    assert (
        contaminated_ids
        == {-6, *(row.doc_id for row in contaminated_df.collect())} - duplicate_ids
    )
    assert len(set(stage_ids[4])) < len(stage_ids[3]) and len(set(stage_ids[4])) < len(
        stage_ids[4]
    )

    index = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(stage_ids[4])


def test_pipeline_leaves_only_shards_and_index_on_disk(spark, small_dir, tmp_path):
    with patch.object(workspace, "shared_folder", return_value=str(tmp_path)):
        index = corpus_pipeline.run(spark, small_dir)
    (scratch_dir,), (output_dir,) = tmp_path.glob("reelwise-scratch/*"), tmp_path.glob(
        "reelwise-output/*"
    )
    assert spark.read.parquet(str(scratch_dir)).columns == index.columns
    assert read_sequences(spark, str(output_dir)).count() == index.count() > 0
