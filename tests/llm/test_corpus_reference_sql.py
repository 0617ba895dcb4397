"""Jobs whose whole result plain SQL can state, against that SQL in DuckDB."""

import pytest

from kirana.checking import compare, duckdb_result, spark_rows
from kirana.llm import exact_dedup

JOBS = {
    "exact copies": (exact_dedup.label_document_copies, exact_dedup.LABEL_DOCUMENT_COPIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_as_sql(spark, data_root, name, folder):
    job, sql = JOBS[name]
    data_dir = f"{data_root}/{folder}"
    result = compare(*spark_rows(job(spark, data_dir)),
                     *duckdb_result(sql, data_dir, tables=("documents",)))
    assert result == []
