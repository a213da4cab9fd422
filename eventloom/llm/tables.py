"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from eventloom.schema import Columns
from eventloom.sources.tables import read_parquet, get_table_path

DOCUMENT_COLUMNS: Columns = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_COLUMNS: Columns = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
PAGE_COLUMNS: Columns = {"page_id": "bigint", "url": "string", "html": "string"}

CORPUS_TABLES: dict[str, Columns] = {
    "documents": DOCUMENT_COLUMNS,
    "labels": LABEL_COLUMNS,
    "pages": PAGE_COLUMNS,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` from ``data_dir``."""
    return read_parquet(
        spark, get_table_path(data_dir, table_name), CORPUS_TABLES[table_name]
    )
