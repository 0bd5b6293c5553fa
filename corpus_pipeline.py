"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.corpus import read_table
from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.pii.examples import generate_synthetic_examples
from riskframe.llm.pii.redaction import Detector, redact
from riskframe.llm.quality import drop_low_quality
from riskframe.llm.queries import build_training_pieces
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and empty texts. No text is dropped just for being long.

    Duplicate rows get the same result. Rows with a null id, language or source are also checked.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by comparing full texts, keeping the lowest id in each group.

    Null ids sort last. Exact duplicates collapse to one row; null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item anywhere in their text.

    Null and empty texts are kept. Duplicate rows get the same result, regardless of id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags throughout each text and recompute ``n_chars``.

    All rows are kept, including duplicates. Null texts and texts without PII are unchanged.
    """
    return redact(docs, Detector.fit(generate_synthetic_examples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each piece with its position and token ids.

    Every row is packed, regardless of id. A null or empty text yields only the end token, and a
    long text spans multiple sequences.
    """
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
