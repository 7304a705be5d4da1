"""Pipeline that turns raw documents into one shuffled, tokenised training epoch.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables, and processes the full
output of the previous stage. All stages except the last preserve the input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.llm.mixing import mix_sources
from jobstrata.llm.pieces import encode_pieces
from jobstrata.llm.pii import fit_tagger, redact_pii
from jobstrata.llm.pii_examples import synthetic_examples
from jobstrata.llm.quality import fit_importance, resample
from jobstrata.llm.shingle_join import drop_near_duplicates
from jobstrata.llm.tables import good_documents, load, toxic_documents
from jobstrata.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from jobstrata.sources.scratch import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled as good as the target distribution.

    Drops null and blank texts, and texts containing words characteristic of the documents labelled as toxic. Duplicate
    rows are kept or dropped together. Without usable labels, all rows that contain words are kept.
    """
    model = fit_importance(
        docs, good_documents(spark, sf_dir), toxic_documents(spark, sf_dir)
    )
    return _filter_by_operator(
        docs, lambda df: resample(df, model).filter("selected"), "doc_id", "text"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Exact duplicates are reduced to one row. Null and blank texts never match, so they are all kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute `n_chars`. Keeps all rows and preserves nulls."""
    return redact_pii(docs, fit_tagger(synthetic_examples(spark))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size.

    A document may be sampled any number of times, regardless of its text, and keeps its id. Null is a separate source.
    """
    return _filter_by_operator(docs, mix_sources, "doc_id", "source")


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `piece_ids` and `n_pieces`. Null text yields null ids; duplicate documents get identical ids."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded.withColumn(
        "n_pieces", F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long")
    )


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Return the rows `operator` selects, unchanged. Columns are aliased to avoid collisions with those it adds."""
    temp_cols = [f"own_{index}" for index in range(len(docs.columns))]
    return (
        operator(docs.select(*input_cols, "*").toDF(*input_cols, *temp_cols))
        .select(*temp_cols)
        .toDF(*docs.columns)
    )
