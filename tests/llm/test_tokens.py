"""Validate token counting and subword sampling against the reference tokenizer libraries."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobstrata.llm import queries, token_counts, transducer
from jobstrata.llm.lattice import PieceModel
from jobstrata.llm.pieces import decode_pieces, encode_pieces
from jobstrata.llm.token_counts import (
    StateMaps,
    count_batch_tokens,
    count_tokens,
    prefix_scan,
)
from jobstrata.llm.transducer import CountingTransducer
from jobstrata.llm.vocabularies import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from tests.builders import bag, make_dataframe, read_table, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df

EDGE_CASE_FRAGMENTS = [
    *"'srevlmdtA!. 7\n\x1c\x85́İΣ漢🚀▁",
    "'ll",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_BATCHES = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=200).map("".join),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def machine():
    return CountingTransducer(Path(get_tokenizer_path(WORD_TOKENIZER)).read_text())


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@settings(max_examples=150, deadline=None, database=None)
@given(TEXT_BATCHES)
def test_token_counts_match_reference_tokenizer(machine, library_counts, texts):
    assert count_batch_tokens(machine, texts).tolist() == library_counts(texts)


def test_token_counts_match_reference_on_stress_inputs_with_low_memory_limits(
    library_counts, monkeypatch
):
    monkeypatch.setattr(transducer, "TABLE_BITS", 14)
    monkeypatch.setattr(transducer, "MAX_STATES", 100)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 300)
    tokenizer_json = Path(get_tokenizer_path(WORD_TOKENIZER)).read_text()
    rng = random.Random(0)
    vocabulary = [
        token.removesuffix("</w>")
        for token in json.loads(tokenizer_json)["model"]["vocab"]
    ]
    batches = [
        ["".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(300)],
        [f"b{unit * 9_000}" for unit in ("a", "ha", "!", "-", "'", "abc", "😂")],
        [
            f"a{chr(code_point)}{chr(code_point + 1)}1"
            for code_point in range(0, 0x20000, 23)
            if not 0xD7FF <= code_point <= 0xDFFF
        ],
    ]
    low_memory_transducer = CountingTransducer(tokenizer_json)
    for texts in batches:
        assert count_batch_tokens(
            low_memory_transducer, texts
        ).tolist() == library_counts(texts)


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    maps = StateMaps(rng.integers(4, size=(4, 37)), rng.integers(9, size=(4, 37)))
    scanned = prefix_scan(maps)
    states = np.arange(4)
    totals = 0
    for chunk in range(37):
        states, totals = (
            maps.targets[states, chunk],
            totals + maps.counts[states, chunk],
        )
        assert (scanned.targets[:, chunk] == states).all() and (
            scanned.counts[:, chunk] == totals
        ).all()


def test_count_tokens_handles_edge_cases(spark, library_counts):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 500_000)]
    counts_df = count_tokens(
        make_texts_df(spark, texts).withColumn("n_tokens", F.lit("x")),
        get_tokenizer_path(WORD_TOKENIZER),
    )
    assert bag(counts_df, "doc_id", "n_tokens") == list(
        enumerate(library_counts(texts))
    )
    assert (
        rows(count_tokens(make_texts_df(spark, []), get_tokenizer_path(WORD_TOKENIZER)))
        == []
    )
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(counts_df, get_tokenizer_path("byte_bpe_50k.json"))


def test_token_counts_query_matches_reference_tokenizer(
    spark, sample_dir, library_counts
):
    docs = read_table(sample_dir, "documents")
    counts = library_counts([doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), n, n > 2_048)
        for doc, n in zip(docs, counts)
    ]
    assert bag(queries.token_counts(spark, sample_dir)) == sorted(expected)


@settings(max_examples=150, deadline=None, database=None)
@given(TEXT_BATCHES, st.sampled_from([0.0, 0.5, 50.0]))
def test_sampled_pieces_round_trip_with_model_and_sentencepiece(
    model, processor, texts, alpha
):
    pieces = model.sample(
        pa.array(texts), np.arange(len(texts), dtype=np.uint64), alpha
    )
    assert (
        model.decode(pieces)
        == [processor.decode(ids) for ids in pieces.to_pylist()]
        == texts
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_sampled_segmentations_match_exact_distribution(model, processor, alpha):
    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:length]):
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in enumerate_segmentations(suffix[length:])
                )

    weights = {
        ids: math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations("▁thé▁to▁to")
    }
    seeds = np.random.default_rng(0).integers(2**63, size=60_000).astype(np.uint64)
    observed_counts = Counter(
        map(
            tuple,
            model.sample(pa.array(["thé to to"] * 60_000), seeds, alpha).to_pylist(),
        )
    )
    assert set(observed_counts) <= set(weights)
    for ids, weight in weights.items():
        expected = 60_000 * weight / sum(weights.values())
        assert abs(observed_counts[ids] - expected) < 5 * math.sqrt(expected) + 2


def test_pieces_depend_only_on_key_text_and_seed(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 200)] * 3,
        generate_text(2, 500_000),
        "a" * 5_000,
    ]
    path = get_tokenizer_path(PIECE_MODEL)
    records = [*enumerate(texts), *[(None, texts[-3])] * 2]
    docs_df = make_dataframe(spark, "doc_id bigint, text string", records).withColumn(
        "piece_ids", F.lit("x")
    )
    encoded = bag(encode_pieces(docs_df, path))
    assert (
        encoded
        == bag(encode_pieces(docs_df.repartition(5), path))
        != bag(encode_pieces(docs_df, path, seed=1))
    )
    assert [ids for *_, ids in encoded[:2]] == [None, []] and encoded[-1] == encoded[-2]
    assert len({tuple(ids) for _, text, ids in encoded if text == texts[-3]}) == 4
    assert (
        bag(decode_pieces(encode_pieces(docs_df, path), path), "doc_id", "decoded")
        == records
    )
    assert rows(encode_pieces(make_texts_df(spark, []), path)) == []


def test_decode_pieces_handles_invalid_and_special_ids(spark, processor):
    id_lists = [
        None,
        [],
        [None],
        [-1],
        [10**6],
        [processor.eos_id()],
        [processor.piece_to_id("<0xFF>")],
    ]
    id_lists.append(processor.encode("framed", add_bos=True, add_eos=True))
    decoded_df = decode_pieces(
        make_dataframe(spark, "n int, piece_ids array<int>", enumerate(id_lists)),
        get_tokenizer_path(PIECE_MODEL),
    )
    assert bag(decoded_df, "n", "decoded") == list(
        enumerate([None, "", None, None, None, "", "�", "framed"])
    )


def test_sampled_pieces_query_is_lossless(spark, sample_dir):
    lossless = rows(queries.sampled_pieces(spark, sample_dir), "lossless")
    assert lossless == [(True,)] * len(read_table(sample_dir, "documents"))
