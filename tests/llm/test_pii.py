"""Test PII detection and redaction. All addresses, numbers, names and secrets are fictitious."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobstrata.llm import queries
from jobstrata.llm.crf import WINDOW, ChainModel, TokenSequences
from jobstrata.llm.pii import find_pii, fit_tagger, redact_pii
from jobstrata.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_example_lines,
    synthetic_examples,
)
from jobstrata.llm.pii_patterns import pattern_spans
from tests.builders import bag, collect_dicts, read_table, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            digit if n % 2 == 0 else 2 * digit % 9 or digit
            for n, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(synthetic_examples(spark))


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (0٣é\n",
                "@b.c",
                "1.2.",
                "256",
                "007",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_time_search_matches_reference_patterns(parts):
    assert pattern_spans("".join(parts)) == find_reference_spans("".join(parts))


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = np.array([0, 1, 5, 8])
    tags = rng.integers(3, size=8)
    sequences = TokenSequences(
        rng.integers(1, 5, size=(4, 2)), rng.integers(4, size=8), bounds
    )
    model = ChainModel(
        *(
            rng.normal(size=shape).astype(np.float32)
            for shape in [(len(WINDOW), 5, 3), (3, 3)]
        )
    )

    def iter_path_scores():
        scores = model.scores(sequences, slice(None)).astype(float)
        for start, stop in pairwise(bounds):
            paths = product(range(3), repeat=stop - start)
            yield {
                p: scores[range(start, stop), p].sum()
                + model.transitions[(0, *p[:-1]), p].sum()
                for p in paths
            }

    def compute_loss():
        true_paths = (tuple(tags[start:stop]) for start, stop in pairwise(bounds))
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[true_path]
            for scores, true_path in zip(iter_path_scores(), true_paths)
        )

    assert model.viterbi(sequences).tolist() == [
        tag for scores in iter_path_scores() for tag in max(scores, key=scores.get)
    ]
    for params, gradient in zip(
        (model.weights, model.transitions), model.gradients(sequences, tags)
    ):
        for index in np.ndindex(params.shape):
            baseline_loss = compute_loss()
            params[index] += 0.002
            assert (compute_loss() - baseline_loss) / 0.002 == pytest.approx(
                gradient[index], abs=0.03
            )
            params[index] -= 0.002


def test_tagger_is_accurate_on_held_out_lines(tagger):
    texts, expected_spans = zip(*generate_example_lines(1_000, seed=1))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(tagger.find(texts), expected_spans)
            ]
        )
        > 0.98
    )


def test_redaction_masks_only_pii(spark, tagger):
    cases = {
        "🚀 mail ann.lee@example.org, from 192.0.2.7": "🚀 mail <EMAIL>, from <IP>",
        'set token = "9f2c41d07be35a68c1d4" and go': 'set token = "<SECRET>" and go',
        "ask Mrs. Orla Quibbet about it": "ask Mrs. <PERSON> about it",
        "to 4111111111111111@example.org now": "to <EMAIL> now",
        "or +1 (202) 555-0143 4111111111111111 then": "or <PHONE_NUMBER> <CARD_NUMBER> then",
        "word " * 30_000 + "+44 20 7946 0958": "word " * 30_000 + "<PHONE>",
    }
    non_pii_texts = [
        "order 4111111111111112 of version 2.0, commit 9f2c41d07be35a68c1d4",
        "at " * 80,
        "Le " * 80,
    ]
    cases |= {
        text: text
        for text in [
            *EDGE_CASE_TEXTS,
            *non_pii_texts,
            generate_text(0, 2_000),
            "a" * 10**6,
            "7" * 10**5,
        ]
    }
    docs_df = make_texts_df(spark, [*cases] * 2).withColumn("spans", F.lit("mine"))
    assert bag(redact_pii(docs_df, tagger)) == [
        (n, text, "mine") for n, text in enumerate([*cases.values()] * 2)
    ]


def test_handles_null_labels_conflicting_columns_and_empty_input(spark, tagger):
    null_labels_df = spark.createDataFrame(
        [(None, None), ("", None), ("a b", [None, (None, 0, 1)])], LABELLED_SCHEMA
    )
    docs_df = make_texts_df(spark, [None, "é a@b.c"]).withColumn(
        "pattern_spans", F.lit(0)
    )
    for train_df in (null_labels_df, null_labels_df.limit(0)):
        actual = rows(
            find_pii(docs_df, fit_tagger(train_df)), "pattern_spans", "tagged_spans"
        )
        assert actual == [([], []), ([{"kind": "email", "start": 2, "end": 7}], [])]
    assert rows(find_pii(make_texts_df(spark, []), tagger)) == []


def test_query_preserves_pattern_spans_and_adds_secrets(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(sample_dir, "documents")
    }
    actual = collect_dicts(queries.personal_data(spark, sample_dir))
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row["doc_id"]]
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        )
        assert row["base_sha256"] == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row["spans"].startswith(expected_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            expected_spans.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert row["spans"].count("secret") == text.lower().count('token = "')
        assert re.search("[0-9]", text) or not row["spans"]
