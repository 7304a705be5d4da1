"""Small synthetic test corpora. All texts, addresses, numbers and keys are fictitious."""

import random

from jobstrata.llm.tables import SCHEMAS
from tests.builders import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 34 !!",
    "nul\x00byte and breaks",
    "é é İ ß ΣΑΣ 漢字かな 🚀👩‍👩‍👧 \U0010ffff",
    "  ▁mark  and   spaces ",
    "it's <|endoftext|>we'll",
]


def words(seed, count, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(
    seed, word_count, syllables=("th", "er", "an", "ing", "on", "st", "ble")
):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(word_count)
        ).capitalize()
        + "."
    )


def make_texts_df(spark, texts):
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def documents(spark, records):
    return make_dataframe(spark, SCHEMAS["documents"], records)


def make_vectors_df(spark, records):
    return make_dataframe(spark, "vec_id bigint, embedding array<double>", records)


def brute_force_components(ids, has_edge):
    """Return each row's degree and the minimum ID in its connected component. `has_edge` takes two row indices."""
    adjacency = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    component_ids = {}
    for start in range(len(ids)):
        visited, stack = {start}, [] if start in component_ids else [start]
        while stack:
            unvisited = set(adjacency[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        min_id = min(
            (ids[row] for row in visited if ids[row] is not None), default=None
        )
        component_ids = dict.fromkeys(visited, min_id) | component_ids
    return [(len(adjacency[row]), component_ids[row]) for row in range(len(ids))]
