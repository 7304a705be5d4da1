"""Brute-force reference implementations for testing the operators."""

import re
from collections import defaultdict
from itertools import combinations


def contains_phrase(text, phrase, whole_words=True):
    word_char = "[a-z0-9+#]" if whole_words else "(?!)"
    if text is None or phrase not in text.lower():
        return False
    return bool(
        re.search(f"(?<!{word_char}){re.escape(phrase)}(?!{word_char})", text.lower())
    )


def key_form(text):
    return " ".join(re.findall("[a-z0-9]+", (text or "").lower()))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def groups(member_labels):
    """Group (member, label) pairs by label and return the member sets."""
    members_by_label = defaultdict(set)
    for member, label in member_labels:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def similar_pairs(texts):
    """Return (smaller ID, larger ID, similarity) for pairs with three-word shingle Jaccard similarity >= 0.8."""
    tokens = {doc_id: key_form(text).split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(zip(words, words[1:], words[2:]))
        for doc_id, words in tokens.items()
        if len(words) >= 3
    }
    scored_pairs = (
        (a, b, jaccard(shingles[a], shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


def assert_nearest(actual, items, k, share):
    """Assert valid, ranked neighbours (`k` per item if available) with at least `share` of the optimal total score."""
    items_by_id = {
        item_id: (owner, set(features)) for item_id, owner, features in items
    }
    neighbours, optimal_score = defaultdict(list), 0
    for item_id, rank, neighbour_id, similarity in sorted(actual):
        assert rank == len(neighbours[item_id]) + 1
        neighbours[item_id].append((-similarity, neighbour_id))
    for item_id, (owner, features) in items_by_id.items():
        candidates = {
            (-jaccard(features, other_features), other_id)
            for other_id, (other_owner, other_features) in items_by_id.items()
            if other_owner != owner and features & other_features
        }
        assert neighbours[item_id] == sorted(
            candidates.intersection(neighbours[item_id])
        )
        assert len(neighbours[item_id]) == min(k, len(candidates))
        optimal_score -= sum(
            neg_similarity for neg_similarity, _ in sorted(candidates)[:k]
        )
    assert sum(similarity for *_, similarity in actual) >= share * optimal_score - 1e-9
