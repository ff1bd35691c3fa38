"""Publishing result tables in the Spark catalog, with a backup and a restore.

A Spark overwrite is not atomic (it drops the table before writing the new
rows) and Spark refuses to overwrite a table that the new rows are read from,
so every replacement stages the rows in a new table first and then swaps names
with ``ALTER TABLE ... RENAME TO``. Nothing is dropped before every rename has
succeeded: if the write or a rename fails, each table has its old name and rows
again and the staging table is gone. One writer per table is assumed; between
two renames there is a short moment in which the table name does not resolve.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sibling(name: str, suffix: str) -> str:
    """A new table name in the same database as ``name``."""
    return f"{name}__{suffix}_{uuid.uuid4().hex[:10]}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(old)} RENAME TO {_quote(new)}")


def _drop(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def _rename_all(spark: SparkSession, renames: list[tuple[str, str]]) -> None:
    """Rename tables in the given order; if one fails, undo the earlier ones and raise."""
    done: list[tuple[str, str]] = []
    try:
        for old, new in renames:
            _rename(spark, old, new)
            done.append((old, new))
    except Exception:
        for old, new in reversed(done):
            _rename(spark, new, old)
        raise


def _take_name(spark: SparkSession, source: str, name: str) -> None:
    """Rename ``source`` to ``name``; a table already called that is dropped once it is replaced."""
    if not table_exists(spark, name):
        _rename(spark, source, name)
        return
    replaced = _sibling(name, "replaced")
    _rename_all(spark, [(name, replaced), (source, name)])
    _drop(spark, replaced)


@contextmanager
def _staged(df: DataFrame, name: str, fmt: str = "parquet") -> Iterator[str]:
    """Write ``df`` to a new table beside ``name``; it is dropped if the write or the block fails."""
    staging = _sibling(name, "staging")
    try:
        df.write.format(fmt).saveAsTable(staging)
        yield staging
    except Exception:
        _drop(df.sparkSession, staging)
        raise


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace a table's rows and schema with ``df``, which may read from ``name``; errors propagate."""
    with _staged(df, name, fmt) as staging:
        _take_name(df.sparkSession, staging, name)


def snapshot_table(spark: SparkSession, name: str, backup: str, refresh: bool = False) -> bool:
    """Copy ``name`` to ``backup`` unless the backup exists.

    With ``refresh=True`` an existing backup is replaced by the current rows.
    Returns True when a copy was written.
    """
    if table_exists(spark, backup) and not refresh:
        return False
    with _staged(spark.table(name), backup) as staging:
        _take_name(spark, staging, backup)
    return True


def restore_from_backup(spark: SparkSession, name: str, backup: str) -> None:
    """Put ``backup`` back in place of ``name``.

    Raises ``FileNotFoundError`` when there is no backup. Afterwards the backup
    no longer exists separately.
    """
    if not table_exists(spark, backup):
        raise FileNotFoundError(f"no backup table {backup}; {name} left unchanged")
    _take_name(spark, backup, name)


def publish_with_backup(spark: SparkSession, df: DataFrame, name: str, backup: str,
                        fmt: str = "parquet") -> None:
    """Replace table ``name`` with ``df`` and keep the previous rows as ``backup``.

    The backup of an earlier publish is dropped last, when all tables have
    their new names.
    """
    older_backup = None
    with _staged(df, name, fmt) as staging:
        renames = [(staging, name)]
        if table_exists(spark, name):
            renames.insert(0, (name, backup))
            if table_exists(spark, backup):
                older_backup = _sibling(backup, "previous")
                renames.insert(0, (backup, older_backup))
        _rename_all(spark, renames)
    if older_backup is not None:
        _drop(spark, older_backup)
