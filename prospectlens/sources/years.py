"""Rows stored apart by year, so that readers open only the years they need and single years can be replaced.

Each year is a folder of its own under the store.  A year sent again takes the
place of the old one by a rename after all its files are written; other
years aren't touched.  After a stop part way every year is complete, old or new, and running
the job again brings all of them up to date.  Files keep every column as it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SWAP_SECONDS, TableFolder, new_version

#: The column that names the folders; the rows' own year column stays in the files.
FOLDER = "stored_year"


def _finish_swaps(store: TableFolder, patience: float = 0.0) -> None:
    """Complete what a stopped run left: years whose new content is written but not in place."""
    if not store.fs.exists(store.path):
        return
    for status in store.fs.listStatus(store.path):
        name = status.getPath().getName()
        if name.startswith(f".{FOLDER}=") and ".ready-" in name:
            year = store.inside(name[1:name.index(".ready-")])
            year.finish_swap(patience)


def replace_years(rows: DataFrame, store_path: str, year_col: str = "fiscal_year") -> None:
    """Store all rows of the years that occur in `rows`, in place of what the store held for them.

    A missing year (NULL) is a year of its own.  A large year is written by many tasks.
    """
    store = TableFolder(rows.sparkSession, store_path)
    _finish_swaps(store)
    version = new_version()
    arriving = store.companion("writing", version)
    placed = rows.withColumn(FOLDER, F.col(year_col)).hint("rebalance", FOLDER)
    placed.write.partitionBy(FOLDER).parquet(arriving.toString())
    store.fs.mkdirs(store.path)
    for status in store.fs.listStatus(arriving):
        name = status.getPath().getName()
        if name.startswith(f"{FOLDER}="):
            year = store.inside(name)
            ready = year.companion("ready", version)
            year.rename(status.getPath(), ready)
            year.put_in_place(ready)
    store.fs.delete(arriving, True)


def read_years(spark: SparkSession, store_path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored rows, or those of the years from `first` to `last`; only these years' files are opened."""
    _finish_swaps(TableFolder(spark, store_path), SWAP_SECONDS)
    rows = spark.read.parquet(store_path)
    if first is not None:
        rows = rows.where(F.col(FOLDER) >= first)
    if last is not None:
        rows = rows.where(F.col(FOLDER) <= last)
    return rows.drop(FOLDER)
