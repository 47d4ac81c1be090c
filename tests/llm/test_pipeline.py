import pytest

import corpus_pipeline
from reeltrack.llm.corpus import TABLE_SCHEMAS
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents, make_edge_case_documents, random_text

BENCHMARK_ITEM = random_text(6, 20)


def write_corpus(spark, corpus_dir, texts: dict, benchmark_rows: list[tuple]) -> str:
    make_documents(spark, texts).write.parquet(str(corpus_dir / "documents"))
    make_df(spark, TABLE_SCHEMAS["labels"], []).write.parquet(
        str(corpus_dir / "labels")
    )
    make_df(spark, TABLE_SCHEMAS["benchmark"], benchmark_rows).write.parquet(
        str(corpus_dir / "benchmark")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = {n: f"Subscribe now\n{random_text(n)}" for n in range(10, 16)}
    texts |= {
        1: "too short",
        20: random_text(10) + " more",
        21: f"{random_text(21)} {BENCHMARK_ITEM}",
    }
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), texts, [(1, BENCHMARK_ITEM)]
    )


def test_pipeline_applies_every_stage(spark, corpus, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    clean_ids = range(10, 16)
    stage_dfs = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    ids_per_stage = [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    assert ids_per_stage == [
        {*clean_ids, 20, 21},
        {*clean_ids, 20, 21},
        {*clean_ids, 21},
        {*clean_ids},
        {*clean_ids},
    ]
    decontaminated_df = spark.read.parquet(str(tmp_path / "decontamination"))
    assert_rows(
        decontaminated_df,
        [(n, random_text(n), "en", "web", len(random_text(n))) for n in clean_ids],
    )
    checks_df = result_df.selectExpr(
        "doc_id", "n_tokens = size(token_ids)", "round_trips"
    )
    assert_rows(checks_df, [(n, True, True) for n in clean_ids])


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [4, 4, 4, None, 7]),
        ("line_dedup", [1, 2, 3, 4, 4, 4, None, 7, 8, 9]),
        ("near_dedup", [1, 2, 3, 4, 4, None, 7, 8, 9]),
        ("decontamination", [1, 2, 3, 4, 4, 4, 7, 8, 9]),
        ("byte_pair_encoding", [1, 2, 3, 4, 4, 4, None, 7, 8, 9]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus, name, ids):
    docs_df = make_edge_case_documents(spark)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus)
    assert_rows(result_df.toArrow().select(["doc_id"]), [(doc_id,) for doc_id in ids])
    assert result_df.columns == docs_df.columns or name == "byte_pair_encoding"


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])), [])
