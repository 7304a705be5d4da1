"""Full-text search with Okapi BM25."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.text import words
from jobstrata.layers.gold import dedup_by_content
from jobstrata.sources.scratch import materialize

# Standard BM25 parameters: K1 controls term frequency saturation and B controls document length normalization.
K1 = 1.2
B = 0.75


def ranked_search(
    snapshot: DataFrame, query: str = "data engineer python stream", limit: int = 50
) -> DataFrame:
    """Return the top jobs in a Silver snapshot for `query`, ranked by BM25 score over title and description.

    Each text is reduced to its length and query term frequencies before any shuffle.
    """
    terms = sorted(set(re.findall("[a-z0-9]+", query.lower())))
    if not terms:
        raise ValueError("the search phrase holds no word")

    def count_occurrences(term: Column) -> Column:
        return F.size("words") - F.size(F.array_remove("words", term))

    with_term_counts = snapshot.withColumn(
        "words", words(F.concat_ws(" ", "title", "description"))
    ).withColumns(
        {
            "length": F.size("words"),
            "counts": F.array(*(count_occurrences(F.lit(term)) for term in terms)),
        }
    )
    jobs = materialize(
        dedup_by_content(with_term_counts).select(
            "job_id", "company", "title", "length", "counts"
        )
    )

    doc_freqs = (F.count_if(F.col("counts")[index] > 0) for index in range(len(terms)))
    idfs = F.array(*(F.ln(1 + (F.count("*") - n + 0.5) / (n + 0.5)) for n in doc_freqs))
    corpus_stats = jobs.agg(
        F.struct(idfs.alias("rarities"), F.avg("length").alias("mean_length"))
    ).scalar()

    length_norm = K1 * (1 - B + B * F.col("length") / F.col("corpus.mean_length"))
    term_scores = F.zip_with(
        "corpus.rarities",
        "counts",
        lambda idf, tf: idf * (K1 + 1) * tf / (tf + length_norm),
    )
    scored = (
        jobs.filter(F.array_max("counts") > 0)
        .withColumn("corpus", corpus_stats)
        .withColumn(
            "score", F.aggregate(term_scores, F.lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("rank", -F.round("score", 9))
    )
    top_hits = scored.orderBy("rank", "job_id").limit(limit)
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("rank", "job_id", "company", "title", "score"))
    )
    hits = top_hits.agg(sorted_hits.alias("hits")).select(
        F.posexplode("hits").alias("index", "hit")
    )
    return hits.select((F.col("index") + 1).alias("place"), "hit.*").drop("rank")
