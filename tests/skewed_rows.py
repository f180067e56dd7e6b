"""Skewed copies of the sample tables, where one hot key holds at least a third of the rows."""

from pathlib import Path

from tests.awkward_rows import TABLES
from tests.support import run_sql

_REPLACEMENTS = {
    "account_orders": "if(id % 3 = 0, 1, user_id) AS user_id",
    "payments": "if(id % 3 = 0, 1, if(id % 5 = 0, -1, order_id)) AS order_id",
    "order_imports": "if(row_no % 9 > 0, 1, user_id) AS user_id",
    "payment_imports": "if(row_no % 9 > 0, 1, order_id) AS order_id",
    "delete_requests": "if(request_no % 3 = 0, 1, account_id) AS account_id",
    "job_queue": r"""
        if(job_no % 9 = 0, payload, regexp_replace(
            payload, '"id":\d+(.*)"email":"[^"]*"', '"id":1\1"email":"probe@x"')) AS payload""",
    "worker_logs": """
        if(hash(log_file) % 2 = 0, '2023-12-20-worker-0.log', log_file) AS log_file,
        line_no + 10000 * dense_rank() OVER (ORDER BY log_file) AS line_no""",
}


def write_skewed_tables(sample_dir: str, output_dir: Path) -> str:
    for name in (table.name for table in TABLES):
        columns = f"* REPLACE ({_REPLACEMENTS[name]})" if name in _REPLACEMENTS else "*"
        run_sql(
            sample_dir,
            f"COPY (SELECT {columns} FROM {name}) TO '{output_dir / name}.parquet'",
        )
    return str(output_dir)
