"""Keyed upsert of a DataFrame into an external SQL table through DB-API.

``df.write.jdbc`` has no upsert mode, so each task opens one connection,
sends its rows as batched, parameterised ``INSERT ... ON DUPLICATE KEY`` (or
``ON CONFLICT``) statements and commits once: a task's rows land atomically
and a retried task rewrites the same values.  Input keys must be unique.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

_PLACEHOLDER = {"mysql": "%s", "postgres": "%s", "sqlite": "?"}
_QUOTE = {"mysql": "`", "postgres": '"', "sqlite": '"'}


def _quote(name: str, dialect: str) -> str:
    q = _QUOTE[dialect]
    return q + name.replace(q, q + q) + q


def upsert_statement(table: str, columns, key_columns, dialect: str = "mysql") -> str:
    """The parameterised upsert statement for one row of ``columns``."""
    if dialect not in _PLACEHOLDER:
        raise ValueError(f"unsupported dialect: {dialect}")
    cols = list(columns)
    keys = list(key_columns)
    updates = [c for c in cols if c not in keys]
    quoted = ", ".join(_quote(c, dialect) for c in cols)
    params = ", ".join([_PLACEHOLDER[dialect]] * len(cols))
    head = f"INSERT INTO {_quote(table, dialect)} ({quoted}) VALUES ({params})"
    if dialect == "mysql":
        sets = ", ".join(f"{_quote(c, dialect)} = VALUES({_quote(c, dialect)})" for c in updates)
        return f"{head} ON DUPLICATE KEY UPDATE {sets}"
    sets = ", ".join(f"{_quote(c, dialect)} = excluded.{_quote(c, dialect)}" for c in updates)
    conflict = ", ".join(_quote(c, dialect) for c in keys)
    return f"{head} ON CONFLICT ({conflict}) DO UPDATE SET {sets}"


def upsert_partitions(
    df: DataFrame,
    connect: Callable[[], object],
    table: str,
    key_columns,
    dialect: str = "mysql",
    batch_size: int = 1000,
) -> None:
    """Upsert every row of ``df``; one connection and one transaction per task.

    ``connect`` is a picklable zero-argument function returning a DB-API
    connection; it runs on the executors.
    """
    columns = df.columns
    statement = upsert_statement(table, columns, key_columns, dialect)

    def write_partition(rows):
        conn = connect()
        try:
            cursor = conn.cursor()
            batch = []
            for row in rows:
                batch.append(tuple(row[c] for c in columns))
                if len(batch) >= batch_size:
                    cursor.executemany(statement, batch)
                    batch = []
            if batch:
                cursor.executemany(statement, batch)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    df.foreachPartition(write_partition)
