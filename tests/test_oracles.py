"""Exact results checked against independent DuckDB SQL over the same tables."""

import os

import pytest

from tabforge.plans import cars, loans, policies, reviews

from .oracle import assert_same, duck

MORE_CASES = [
    ("box_stats", loans.box_stats, loans.BOX_FIGURES_SQL),
    ("encode_one_hot", policies.encode_one_hot, policies.ONE_HOT_SQL),
    ("impute_mode", policies.impute_mode, policies.MODE_FILLED_SQL),
    ("low_cardinality_columns", cars.low_cardinality_columns, cars.FEW_VALUES_SQL),
    ("word_lengths", reviews.word_lengths, reviews.WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_matches_sql(spark, data_root, name, job, sql):
    path = os.path.join(data_root, "sf0.01")
    assert_same(job(spark, path).toPandas(), duck(path, sql))
