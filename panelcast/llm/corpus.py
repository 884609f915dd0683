"""Shared helpers for reading documents and filtering them by an operator's results.

A document is a row with an integer ``doc_id`` and a ``text``. Operators select only the columns
they need, so extra columns never cause name collisions. Ids may be null or duplicated, so results
are joined back on the id together with a 64-bit hash of the text.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.sieve import bloom_filter_join
from panelcast.operators.relational import project
from panelcast.sources import files

# Null becomes an empty string, and invalid UTF-8 bytes become replacement characters.
TEXT = "make_valid_utf8(coalesce(string(text), ''))"
TEXT_HASH = f"xxhash64({TEXT})"
# Null-safe join key: null struct fields compare equal, so rows without an id still match.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', text_hash)"

_COMPUTED_DOCUMENT_KEY = (
    f"named_struct('doc_id', bigint(doc_id), 'text_hash', {TEXT_HASH})"
)
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning if it is too small to yield one input split per core."""
    docs = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        files.get_size_bytes(spark, f"{folder}/documents.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs


def select_texts(docs: DataFrame, /, **exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, and one column per named SQL expression."""
    return project(docs, [], doc_id="bigint(doc_id)", text=TEXT, **exprs)


def among(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``chosen`` on ``doc_id`` and ``text_hash``."""
    return bloom_filter_join(docs, _COMPUTED_DOCUMENT_KEY, _keys(chosen), "left_semi")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id`` and ``text_hash``."""
    return bloom_filter_join(docs, _COMPUTED_DOCUMENT_KEY, _keys(rejected), "left_anti")


def _keys(df: DataFrame) -> DataFrame:
    return project(df, [], key=DOCUMENT_KEY).distinct()
