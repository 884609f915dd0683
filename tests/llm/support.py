"""Shared helpers for building small test corpora and comparing results."""

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panelcast.llm.byte_bpe import DEFAULT_VOCABULARY
from panelcast.operators.relational import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """text_hash document words spans block bit original kept size leader component
    host found toxic ids length evidence score rare value start redacted _pool _salt
    key slot bitmap row centre""".split()
)

# Two texts that collide under Spark's 32-bit `hash`.
HASH_COLLISION_TEXTS = ("acdee fsiqlk", "afrir coszyo")


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, with little overlap between seeds."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgknprvz" for vowel in "aeiouéö"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and duplicate ids, and a duplicate row."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n "),
        (first_id + 3, generate_text(9_100, 40_000)),
        (first_id + 4, generate_text(9_200, 60)),
        (first_id + 4, generate_text(9_200, 60)),
        (first_id + 5, generate_text(9_300, 60)),
        (first_id + 5, generate_text(9_400, 70)),
        (-first_id, "😀 \x00 İİ ß\u00a0\u2028 é 漢字"),
        (None, generate_text(9_500, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and all conflicting columns."""
    df = create_local_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
    )
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    ).repartition(3)


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with :func:`sort_rows`."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _library() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path())


def library_ids(text: str | None) -> list[int]:
    """Return the reference token ids for ``text`` from the ``tokenizers`` library."""
    return _library().encode(text or "", add_special_tokens=False).ids
