"""Queries that apply each corpus operator to a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.llm.embedding_dedup import near_duplicate_vectors
from jobstrata.llm.language import fit_languages
from jobstrata.llm.mixing import mix_sources
from jobstrata.llm.pieces import decode_pieces, encode_pieces
from jobstrata.llm.pii import find_pii, fit_tagger
from jobstrata.llm.pii_examples import synthetic_examples
from jobstrata.llm.pii_patterns import PATTERN_KINDS
from jobstrata.llm.prefix_forest import nearest_neighbours
from jobstrata.llm.quality import fit_importance, resample
from jobstrata.llm.shingle_join import jaccard_components
from jobstrata.llm.tables import good_documents, load, toxic_documents
from jobstrata.llm.token_counts import count_tokens
from jobstrata.llm.vocabularies import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from jobstrata.llm.warc_reader import read_warc
from jobstrata.llm.warc_writer import hex_to_base32, write_warc
from jobstrata.sources.scratch import scratch_folder

CONTEXT_TOKENS = 2_048
QUERY_ID_STRIDE = 50


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity 0.95, its cluster, and whether it is the one retained."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"), threshold=0.95)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, sampling each source in proportion to the square root of its size."""
    return mix_sources(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of pattern-matched PII, and all its PII spans as kind:start:end."""
    detections = find_pii(
        load(spark, data_dir, "documents"), fit_tagger(synthetic_examples(spark))
    )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(F.col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(F.concat("pattern_spans", "tagged_spans")).alias("spans"),
        F.size("tagged_spans").cast("long").alias("n_tagged"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50, excluding the vector itself."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours(embeddings, queries, k=5).orderBy("query_id", "rank")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(
        load(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record metadata.

    For a response record, the size and digest are computed from the payload. A revisit record has no payload, so
    the original's size and digest are read from its HTTP and WARC headers.
    """
    path = f"{scratch_folder(spark)}/archives"
    write_warc(load(spark, data_dir, "pages"), path)
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return (
        read_warc(spark, path)
        .withColumn("sha1", F.sha1("payload"))
        .select(
            headers["page-id"].cast("long").alias("page_id"),
            F.when(is_response, F.octet_length("payload"))
            .otherwise(content_length)
            .alias("payload_bytes"),
            F.when(is_response, hex_to_base32(F.col("sha1")))
            .otherwise(declared_digest)
            .alias("payload_digest"),
            "record_type",
            headers["refers-to-page-id"].cast("long").alias("refers_to"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the `held_out` quarter of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = load(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = fit_languages(docs.filter(~F.col("held_out"))).identify(docs)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "typicality",
        "rejected",
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard_components(
        load(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled SentencePiece ids, and whether they round-trip to the original text."""
    model_file = get_tokenizer_path(PIECE_MODEL)
    return decode_pieces(
        encode_pieces(load(spark, data_dir, "documents"), model_file), model_file
    ).select(
        "doc_id",
        "piece_ids",
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for a high-quality, non-toxic target, and whether it is sampled."""
    docs = load(spark, data_dir, "documents")
    resampled = resample(
        docs,
        fit_importance(
            docs, good_documents(spark, data_dir), toxic_documents(spark, data_dir)
        ),
    )
    return resampled.select(
        "doc_id",
        "log_weight",
        "sampling_key",
        F.col("selected").alias("kept"),
        "ruled_out_words",
    )
