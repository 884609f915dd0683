"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py TABLES OUTPUT

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
The first stage drops null and empty texts, and the second drops duplicate rows. Rows with a null id
are evaluated on their text, and empty input produces empty output. No stage truncates long texts or
depends on the names of other columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.corpus import read_documents, read_table
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.packing import DEFAULT_PAYLOAD, pack_documents
from panelcast.llm.quality import drop_low_quality
from panelcast.llm.queries import IDS_DIGEST
from panelcast.llm.secret_scan import redact_secrets
from panelcast.session import build_session
from panelcast.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts count as too short, and there is no maximum length. Duplicate rows are
    kept or dropped together, and other columns pass through unchanged.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (similarity >= 80%).

    Rows with the same id and text are reduced to one. Texts are compared in full, and null or empty
    texts never match another text. Other columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table.

    Texts are searched in full, and null or empty texts are kept. Duplicate rows are kept or dropped
    together, and other columns pass through unchanged.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker, without dropping any documents.

    Texts are scanned in full, and null or empty texts are left as is. Duplicate rows get the same
    markers, and other columns pass through.
    """
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their CRC and its sequence position.

    Long texts are split into several chunks, and a null or empty text becomes a single end token.
    Chunks of equal length are packed in id order, and duplicate rows are packed independently.
    Other columns are dropped.
    """
    return pack_documents(docs, payload=IDS_DIGEST | DEFAULT_PAYLOAD)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing the output of each stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
