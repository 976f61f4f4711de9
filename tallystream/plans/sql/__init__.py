"""Reference implementations of the plans in plain DuckDB SQL, not optimized for scale.

The statements read the input tables as views of the same names, and may use the CTEs in
``_common.sql``. Timestamps are returned as timezone-naive UTC. The tests compare each plan's
output with its reference query.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent

# Jobs whose stored table must equal the result of a batch plan.
_PLAN_ALIASES = {
    "quarantine_stream_job": "dlq_events",
    "clean_stream_job": "transactions_clean",
    "fraud_alert_stream_job": "fraud_alerts",
    "user_balances_job": "user_balances",
    "stream_balance_upsert": "user_balances",
}


def build_statement(query: str) -> str:
    """Prepend the shared CTEs to a query to build a self-contained statement."""
    common_sql = (_SQL_DIR / "_common.sql").read_text(encoding="utf-8")
    return f"{common_sql}SELECT * FROM (\n{query})"


def load_statements(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Load the SQL statements in ``sql_dir``, keyed by plan name and alias."""
    paths = sorted(sql_dir.glob("[!_]*.sql"))
    statements = {
        path.stem: build_statement(path.read_text(encoding="utf-8")) for path in paths
    }
    return statements | {
        job: statements[plan]
        for job, plan in _PLAN_ALIASES.items()
        if plan in statements
    }
