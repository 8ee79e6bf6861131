"""Check that built-in corpus queries with a plain SQL equivalent return exactly the same rows."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightledger.llm import queries
from nightledger.plain_sql import load_plain_sql
from tests.llm.support import generate_overlapping_docs
from tests.support import to_multiset

QUERIES_WITH_SQL = [
    queries.near_duplicate_components,
    queries.nearest_embeddings,
    queries.repeated_passage_removal,
    queries.earlier_string_removal,
]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    """Write synthetic overlapping texts and embeddings with many ties and some invalid vectors."""
    data_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(3)
    rows = generate_overlapping_docs(11)
    rows += [(600, "Two WORDS"), (601, "two\twords"), (602, f"{rows[1][1]} end")]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), data_dir / "documents.parquet"
    )
    vectors = [rng.choices([-0.3, 0.0, 0.001, 0.7], k=4) for _ in range(300)]
    vectors[49:52] = None, [1.0, None], [float("nan"), 9.0]
    vectors[99:102] = [float("inf")], [], [5.0]
    columns = [range(len(vectors)), pa.array(vectors, pa.list_(pa.float32()))]
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding"]), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_plain_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_plain_sql(query.__name__))
        columns = expected.columns
        rows = expected.fetchall()
    actual = query(spark, data_dir)
    assert rows and (actual.columns, to_multiset(actual)) == (
        columns,
        to_multiset(rows),
    )
