"""Test each stage of the corpus pipeline. The low-quality text, email address and secret are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from jobstrata.llm.tables import SCHEMAS, load
from jobstrata.llm.vocabularies import PIECE_MODEL, get_tokenizer_path
from jobstrata.sources.scratch import materialize
from tests.builders import make_arrow_table, collect_dicts, rows
from tests.llm.corpora import generate_text

CONFLICTING_COLUMNS = (
    "row",
    "copy",
    "selected",
    "log_weight",
    "identity",
    "key",
    "shuffle_key",
    "a.b",
)


def write_tables(output_dir, **tables):
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    texts = {n: generate_text(n, 120) for n in range(200)}
    texts |= {200 + n: generate_text(n, 90).replace(" ", "### ") for n in range(60)}
    texts |= {300: texts[5], 301: f"{texts[6]} Anon.", 302: None, 303: ""}
    texts |= {304: generate_text("long", 6_000), None: generate_text("x", 99)}
    texts[7] += " ann@example.org password=4be1f09c77d2a6e35b"
    sources = ["hot", "hot", "rare", None]
    docs = [
        {"doc_id": n, "text": text, "source": sources[(n or 0) % 4]}
        for n, text in texts.items()
    ]
    labels = [{"doc_id": n, "quality": int(n < 200)} for n in range(0, 260, 2)] + [
        {"doc_id": 1},
        {"quality": 1},
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"), documents=[*docs, docs[8]], labels=labels
    )

    df = load(spark, data_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir))
        results[name] = collect_dicts(df)
    return results


def sorted_doc_ids(records):
    return sorted((record["doc_id"] for record in records), key=str)


def test_filters_low_quality_and_blank_texts_then_deduplicates(stages):
    assert sorted_doc_ids(stages["quality"]) == sorted(
        [*range(200), 8, 300, 301, 304, None], key=str
    )
    assert sorted_doc_ids(stages["near_duplicates"]) == sorted(
        [*range(200), 304, None], key=str
    )


def test_redacts_only_pii(stages):
    before = {record["doc_id"]: record["text"] for record in stages["near_duplicates"]}
    after = {record["doc_id"]: record["text"] for record in stages["pii"]}
    assert after == before | {7: f"{generate_text(7, 120)} <EMAIL> password=<SECRET>"}
    assert all(record["n_chars"] == len(record["text"]) for record in stages["pii"])


def test_mixed_epoch_is_tokenized_losslessly(stages):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert all(record in stages["pii"] for record in stages["mixing"])
    assert (
        sorted_doc_ids(stages["sentencepiece"])
        == sorted_doc_ids(stages["mixing"])
        != sorted_doc_ids(stages["pii"])
    )
    assert all(
        processor.decode(record["piece_ids"]) == record["text"]
        for record in stages["sentencepiece"]
    )


def test_every_stage_preserves_extra_columns(stages):
    for name, records in stages.items():
        added_columns = ["piece_ids", "n_pieces"] if name == "sentencepiece" else []
        assert list(records[0]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
            *added_columns,
        ]
        assert {
            record[column] for record in records for column in CONFLICTING_COLUMNS
        } == {"mine"}


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(spark, write_tables(tmp_path, documents=[], labels=[]))
        )
        == []
    )
