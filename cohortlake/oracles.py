"""Access to the reference SQL of the queries, and a DuckDB runner for it over a folder of Parquet tables."""

from __future__ import annotations

import os

from cohortlake.plans.reference_sql import ORACLES

TABLES = [
    "arm_config", "arm_docs", "enrolment_records", "patient_docs", "assignment_docs", "id_mapping", "seq_files",
    "published_files",
]


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the landed tables registered as views under their names."""
    return dict(ORACLES)


def run_oracle(folder: str, sql: str):
    """Run reference SQL in DuckDB over ``<folder>/<table>.parquet`` and return a pandas frame."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()
