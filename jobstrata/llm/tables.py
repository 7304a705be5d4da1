"""Input tables for the corpus queries, each stored as `NAME.parquet` in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as good quality and not labelled as toxic."""
    labels_df = load(spark, data_dir, "labels")
    return labels_df.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as toxic, regardless of quality."""
    return load(spark, data_dir, "labels").filter(F.col("toxic") == 1).select("doc_id")
