"""Compare each code path of the generic operators with brute-force reference results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobstrata.operators import joins, lexicon, set_filters
from jobstrata.operators.components import connected_components
from jobstrata.operators.lexicon import Lexicon
from jobstrata.operators.nearest_sets import candidates, find_nearest_sets
from jobstrata.operators.quantiles import exact_quantiles
from jobstrata.operators.similar_texts import (
    find_prefix_candidates,
    find_similar_texts,
    find_spanning_pairs,
)
from tests import brute_force
from tests.builders import bag, make_dataframe, rows

ITEMS_SCHEMA = "item string, owner string, members array<string>"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [None, "BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_join_broadcasts_only_within_size_limits(spark, monkeypatch, how, limit):
    if limit:
        monkeypatch.setattr(joins, limit, 1)
    large_df = make_dataframe(
        spark,
        "id int, key string",
        enumerate(["hot"] * 300 + ["rare", "unknown", None]),
    )
    lookup_df = make_dataframe(
        spark,
        "key string, value int",
        [("hot", 1), ("rare", 2), ("unused", 3), (None, 4)],
    )
    with monkeypatch.context() as patched:
        patched.delattr(type(lookup_df), "toArrow")
        joined_df = joins.lookup_join(large_df, lookup_df, ["key"], ["id"], how)
    assert bag(joined_df) == bag(large_df.join(lookup_df, "key", how))
    assert ("broadcast" in joined_df._jdf.queryExecution().analyzed().toString()) == (
        limit is None
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_sparse_join_is_exact_despite_filter_false_positives(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    large_df = make_dataframe(
        spark,
        "key int, id int",
        [(key, n) for n, key in enumerate([None, *range(400), *[7] * 200])],
    )
    lookup_df = make_dataframe(
        spark, "key int, value int", [(key, 1) for key in [None, *range(0, 500, 7)]]
    )
    assert bag(joins.sparse_join(large_df, lookup_df, ["key"], ["id"], how)) == bag(
        large_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("whole_words", [False, True])
@pytest.mark.parametrize("inline_entries", [0, 1000])
def test_lexicon_matches_brute_force(spark, monkeypatch, whole_words, inline_entries):
    monkeypatch.setattr(lexicon, "INLINE_ENTRIES", inline_entries)
    rng = random.Random(3)

    def make_random_text(max_length):
        return "".join(rng.choices("abB+  .\\é🚀%?\n", k=rng.randint(1, max_length)))

    entries = [(rng.choice("XYZ"), make_random_text(3)) for _ in range(80)] * 2
    texts = [None, "", *(make_random_text(14) for _ in range(150))] * 2
    matcher = Lexicon.from_table(
        make_dataframe(spark, "kind string, term string", entries),
        "kind",
        "term",
        whole_words,
    )
    df = make_dataframe(spark, "n int, text string", enumerate(texts))

    expected_matches = [
        sorted(
            {
                entry
                for entry in entries
                if brute_force.contains_phrase(text, entry[1], whole_words)
            }
        )
        for text in texts
    ]
    expected_labels = [
        (n, sorted({label for label, _ in matches}))
        for n, matches in enumerate(expected_matches)
    ]
    assert (
        bag(matcher.with_labels(df, "text", "kinds"), "n", "kinds") == expected_labels
    )
    assert bag(matcher.per_match(df, "text", "kind"), "n", "kind") == [
        (n, label) for n, matches in enumerate(expected_matches) for label, _ in matches
    ]


@pytest.mark.parametrize("chunk_edges", [40, 100_000])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)] + [
        ("hub", f"leaf{n}") for n in range(400)
    ]
    edges += [
        (str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(200)
    ] + [("loop", "loop"), ("", "0")]
    rng.shuffle(edges)
    node_labels = rows(
        connected_components(
            make_dataframe(spark, "a string, b string", [*edges, (None, "hub")]),
            chunk_edges,
        )
    )
    assert len(node_labels) == len(dict(node_labels))
    assert brute_force.groups(node_labels) == brute_force.components(edges)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        "one": [5.0],
        "two": [1.0, 1e9],
        "ties": rng.integers(1, 4, 101).astype(float),
        "narrow": 1 + rng.random(200) / 1e6,
        "wide": rng.lognormal(0, 3, 998),
    }
    df = make_dataframe(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    quantiles = {"low": 0.0, "p25": 0.25, "p90": 0.9, "high": 1.0}
    assert {
        key: values
        for key, *values in rows(exact_quantiles(df, ["key"], "value", quantiles))
    } == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], rel=1e-12
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("crowded_above", [1, 5, 1000])
def test_similar_texts_match_brute_force_with_shared_boilerplate(spark, crowded_above):
    rng = random.Random(11)
    boilerplate = [f"common{n}" for n in range(30)]
    texts = {"a b a b", "a b a b a", "just three words"}
    for _ in range(25):
        suffix = [f"w{rng.randrange(500)}" for _ in range(12)]
        texts |= {
            " ".join(
                boilerplate + suffix[: rng.randint(6, 12)] + ["end"] * rng.randint(0, 3)
            )
            for _ in range(4)
        }
    df = make_dataframe(
        spark, "text_id string, text string", [(text, text) for text in texts]
    )
    assert bag(find_similar_texts(df, crowded_above)) == sorted(
        brute_force.similar_pairs({text: text for text in texts})
    )


def test_prefix_filter_prunes_pairs_just_below_similarity_threshold(spark):
    boilerplate = [f"common{n}" for n in range(67)]
    texts = {
        str(n): " ".join(boilerplate + [f"own{n}x{k}" for k in range(9 + n % 6)])
        for n in range(300)
    }
    texts["short"] = " ".join(
        [*boilerplate, "one", "two", "three", "four", "five", "six", "seven"]
    )
    df = make_dataframe(spark, "text_id string, text string", texts.items()).withColumn(
        "chain", F.col("text_id")
    )
    candidate_pairs = {tuple(sorted(pair)) for pair in rows(find_prefix_candidates(df))}
    assert (
        candidate_pairs
        == {pair[:2] for pair in brute_force.similar_pairs(texts)}
        != set()
    )


def test_prefix_filter_yields_few_candidates_without_rare_shingles(spark):
    rng = random.Random(19)
    sentences = [" ".join(f"s{n}w{k}" for k in range(8)) for n in range(16)]
    texts = {str(n): " ".join(rng.sample(sentences, 7)) for n in range(500)}
    texts["longer"] = f"{texts['0']} and more"
    clauses = [" ".join(f"c{n}w{k}" for k in range(8)) for n in range(400)]
    texts |= {f"essay{n}": " ".join(rng.sample(clauses, 200)) for n in range(5)}
    df = make_dataframe(spark, "text_id string, text string", texts.items()).withColumn(
        "chain", F.col("text_id")
    )
    candidate_pairs = [tuple(sorted(pair)) for pair in rows(find_prefix_candidates(df))]
    assert (
        set(candidate_pairs)
        >= {pair[:2] for pair in brute_force.similar_pairs(texts)}
        != set()
    )
    assert len(candidate_pairs) < len(texts) / 5


@pytest.mark.parametrize("part_entries", [3, 1000])
def test_prefix_candidates_include_all_similar_pairs_across_components(
    spark, monkeypatch, part_entries
):
    monkeypatch.setattr(set_filters, "PART_ENTRIES", part_entries)
    rng = random.Random(23)
    words = [f"w{n}" for n in range(400)]
    spans = [(rng.randrange(6), rng.randint(3, 30)) for _ in range(300)]
    spans += [(rng.randrange(20), length) for length in range(80, 230, 4)]
    texts = {
        n: " ".join(words[start : start + length])
        for n, (start, length) in enumerate(spans)
    }
    components = {n: rng.choice([-1, -1, -1, -2, n]) for n in texts}
    df = make_dataframe(
        spark,
        "text_id int, text string, chain int",
        [(n, texts[n], components[n]) for n in texts],
    )
    candidate_pairs = {tuple(sorted(pair)) for pair in rows(find_prefix_candidates(df))}
    assert (
        candidate_pairs
        >= {
            (a, b)
            for a, b, _ in brute_force.similar_pairs(texts)
            if components[a] != components[b]
        }
        != set()
    )
    assert all(components[a] != components[b] for a, b in candidate_pairs)


def test_spanning_pairs_preserve_connected_components_with_few_edges(spark):
    words = [f"w{n}" for n in range(150)]
    texts = {f"copy{n}": " ".join([*words[:60], f"own{n}"]) for n in range(600)}
    texts |= {
        f"drift{n}": " ".join(words[n : n + 60]) for n in [*range(1, 40, 2), 60, 62]
    }
    expected = brute_force.similar_pairs(texts)
    actual = rows(
        find_spanning_pairs(
            make_dataframe(spark, "text_id string, text string", texts.items())
        )
    )
    assert set(actual) <= expected and len(actual) < 5 * len(texts)
    assert brute_force.components(
        pair[:2] for pair in actual
    ) == brute_force.components(pair[:2] for pair in expected)


def test_nearest_sets_approximate_brute_force_for_small_sets(spark):
    rng = random.Random(13)
    owners = ["big", "big", "big", "", *"abc"]
    items = [
        (
            f"item{n:03}",
            rng.choice(owners),
            sorted(rng.sample("stuvwxyz", rng.randint(0, 7))),
        )
        for n in range(200)
    ]
    items += [(f"copy{n:03}", "big", ["s", "t"]) for n in range(100)] + [
        ("far", "a", ["q"]),
        ("near", "b", ["q", "r"]),
    ]
    brute_force.assert_nearest(
        rows(find_nearest_sets(make_dataframe(spark, ITEMS_SCHEMA, items), 3)),
        items,
        3,
        share=0.99,
    )


def make_random_items(count, sizes):
    rng = random.Random(17)
    skills = [f"skill{n}" for n in range(45)]
    owners = ["big"] * 50 + [f"small{n}" for n in range(100)]
    return [
        (f"item{n}", rng.choice(owners), sorted(rng.sample(skills, rng.choice(sizes))))
        for n in range(count)
    ]


@pytest.mark.parametrize("sizes", [range(3, 31), [11]])
def test_nearest_sets_approximate_brute_force_across_set_sizes(spark, sizes):
    items = make_random_items(1_000, sizes)
    brute_force.assert_nearest(
        rows(find_nearest_sets(make_dataframe(spark, ITEMS_SCHEMA, items), 5)),
        items,
        5,
        share=0.95,
    )


def test_candidate_count_scales_roughly_linearly(spark):
    base_count, doubled_count = (
        candidates(
            make_dataframe(spark, ITEMS_SCHEMA, make_random_items(n, [11])), 2, orders=8
        ).count()
        for n in (3_000, 6_000)
    )
    assert doubled_count < 2.4 * base_count
