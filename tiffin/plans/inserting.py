"""Insert already typed rows into a single store table, without the validation of a full load."""

from pyspark.sql import DataFrame

from tiffin.operators.rows import keep_first_per_key, filter_to_batch_keys
from tiffin.sources.store import StoreTransaction, TableStore


def append_rows(df: DataFrame, store: TableStore, table: str) -> int:
    """Append all rows to a table, creating it if needed, and return the number of rows appended."""
    with store.draft() as txn:
        return _append(txn, table, df)


def insert_if_absent(
    df: DataFrame, store: TableStore, table: str, key: str, order_by: str
) -> DataFrame:
    """Insert the first row, sorted by ``order_by``, for each key not already in the table.

    Existing rows are never updated, so the operation is idempotent. Returns the inserted rows.
    """
    with store.draft() as txn:
        existing_keys_df = filter_to_batch_keys(txn[table].select(key), df, key)
        _append(
            txn,
            table,
            keep_first_per_key(df, [key], order_by).join(
                existing_keys_df, key, "left_anti"
            ),
        )
    return txn.added_since(txn.base, table)


def _append(txn: StoreTransaction, table: str, df: DataFrame) -> int:
    n_rows = txn.append(table, df).count()
    if not n_rows:
        txn.revert(table)
    return n_rows
