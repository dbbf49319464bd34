"""Corpus jobs over the given tables against their SQL."""

from slalom.llm import queries
from tests.helpers import assert_same, duck


def test_exact_copies_match_sql(spark, small, odd):
    for base in (small, odd):
        assert_same(queries.exact_copies(spark, base), duck(base), queries.EXACT_COPIES_SQL)
