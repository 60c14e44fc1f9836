"""Tests that queries exactly match their DuckDB reference SQL, where one exists."""

import math
import random

import pytest

from meterbook.llm import queries, queries_sql
from meterbook.operators.bounded import create_literal_df
from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def folders(spark, test_data, tmp_path_factory):
    rng = random.Random(1)
    passages = [
        generate_text(i, rng.choice([3, 9, 10, 25, 49, 50, 51, 120])) for i in range(30)
    ]
    texts = [
        rng.choice([" ", "\n", " \t", ", "]).join(rng.sample(passages, 3))
        for _ in range(60)
    ]
    vectors = [
        [rng.choice([-0.5, 0.0, 0.01, 0.3]) for _ in range(3)] for _ in range(90)
    ]
    invalid_vectors = [None, [1.0, None, 1.0], [math.nan] * 3, [math.inf] * 3]
    tables = {
        "documents": documents(
            spark,
            enumerate(
                [*EDGE_CASE_TEXTS, *texts, texts[0].upper(), *texts[:3]], start=-5
            ),
        ),
        "benchmark": create_literal_df(
            spark,
            list(enumerate([*passages[:12], *EDGE_CASE_TEXTS])),
            "item_id long, text string",
        ),
        "embeddings": create_literal_df(
            spark,
            list(enumerate(invalid_vectors + vectors)),
            "vec_id long, embedding array<float>",
        ),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, df in tables.items():
        df.write.parquet(f"{edge_case_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty_dir}/{name}.parquet")
    return {
        "generated": f"{test_data}/sf0.001",
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.mark.parametrize("data", ["generated", "odd", "empty"])
@pytest.mark.parametrize(
    "name", ["nearest_vectors", "repeated_passages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, folders, name, data):
    assert_matches_sql(
        getattr(queries, name)(spark, folders[data]),
        getattr(queries_sql, name.upper()),
        folders[data],
    )
