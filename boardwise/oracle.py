"""Reference SQL (DuckDB dialect) stating what some reports return.

Each statement reads the landed tables registered as views under their own
names and recomputes a report independently of the Spark code, so tests can
compare the two.
"""

from boardwise.operators.shred import READ_BOARDS_SQL

ORACLE_SQL: dict[str, str] = {
    "read_boards": READ_BOARDS_SQL,
}
