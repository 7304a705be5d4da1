"""Dictionary-based matching of labelled phrases in text, without pairwise row comparisons."""

import hashlib
import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.evaluation import evaluate_once, pushdown_barrier
from jobstrata.functions.text import ALPHANUMERIC
from jobstrata.operators.joins import salted_join

INLINE_ENTRIES = 2_000
MAX_INLINE_CHARS = 200_000

# Characters that cannot be adjacent to a whole-word match, so 'c' does not match 'c++' or 'c#'.
_WORD_CHARACTER = f"[{ALPHANUMERIC}+#]"
_ENTRIES_SCHEMA = "array<struct<label: string, phrase: string>>"
_PROBES_SCHEMA = "array<struct<entry: struct<label: string, phrase: string>, anchor: string, regex: string>>"


@dataclass(frozen=True)
class Lexicon:
    """Labelled phrases matched as literal substrings of lower-cased text. Null text matches nothing.

    A small lexicon is inlined in the query plan as a literal and matched row by row without a join.
    A larger one remains a DataFrame and is equi-joined to the substrings of each text.
    """

    entries: tuple[tuple[str, str], ...] | DataFrame
    whole_words: bool = False

    @classmethod
    def of(
        cls, phrases_by_label: Mapping[str, Iterable[str]], whole_words: bool = False
    ) -> "Lexicon":
        """Build a lexicon from an in-memory mapping of labels to phrases."""
        pairs = {
            (label, phrase)
            for label, phrases in phrases_by_label.items()
            for phrase in phrases
        }
        return cls(tuple(sorted(pairs)), whole_words)

    @classmethod
    def from_table(
        cls, df: DataFrame, label: str, phrase: str, whole_words: bool = False
    ) -> "Lexicon":
        """Build a deduplicated lexicon from two columns of a DataFrame of any size."""
        entries = df.select(
            F.col(label).alias("label"), F.col(phrase).alias("phrase")
        ).dropna()
        head = entries.limit(INLINE_ENTRIES + 1).collect()
        if (
            len(head) > INLINE_ENTRIES
            or sum(len(text) for entry in head for text in entry) > MAX_INLINE_CHARS
        ):
            return cls(entries.distinct(), whole_words)
        return cls(tuple(sorted(set(map(tuple, head)))), whole_words)

    def fingerprint(self) -> str:
        """Return a short hash of the entries for change detection."""
        content = self.entries
        if isinstance(content, DataFrame):
            content = content.agg(F.bit_xor(F.xxhash64("label", "phrase"))).first()
        return hashlib.sha256(json.dumps(content).encode()).hexdigest()[:16]

    def with_matches(self, df: DataFrame, text: str, name: str) -> DataFrame:
        """Add column `name` with the sorted array of (label, phrase) entries matched in column `text`."""
        empty_matches = F.array().cast(_ENTRIES_SCHEMA)
        if isinstance(self.entries, tuple):
            return df.withColumn(
                name, F.coalesce(self._inline_matches(text), empty_matches)
            )
        keyed = df.withColumn("_text_id", F.coalesce(F.sha2(text, 256), F.lit("")))
        matches = (
            self._joined_matches(keyed.select("_text_id", text).distinct(), text)
            .groupBy("_text_id")
            .agg(F.sort_array(F.collect_list(F.struct("label", "phrase"))).alias(name))
        )
        joined = salted_join(
            keyed, matches, ["_text_id"], spread_by=df.columns, how="left"
        )
        return joined.select(*df.columns, F.coalesce(name, empty_matches).alias(name))

    def with_labels(self, df: DataFrame, text: str, name: str) -> DataFrame:
        """Add column `name` with the sorted array of distinct matched labels."""
        return self.with_matches(df, text, name).withColumn(
            name, F.array_distinct(f"{name}.label")
        )

    def per_label(self, df: DataFrame, text: str, name: str) -> DataFrame:
        """Return one row per input row and matched label, with the label in column `name`."""
        return (
            self.with_labels(df, text, name)
            .withColumn(name, pushdown_barrier(name))
            .withColumn(name, F.explode(name))
        )

    def per_match(self, df: DataFrame, text: str, name: str) -> DataFrame:
        """Like `per_label`, but return one row per matched phrase. Also supports streaming DataFrames."""
        if isinstance(self.entries, tuple):
            return df.withColumn(name, F.explode(self._inline_matches(text)["label"]))
        return self._joined_matches(df, text).select(
            *df.columns, F.col("label").alias(name)
        )

    def _inline_matches(self, text: str) -> Column:
        if self.whole_words:
            return evaluate_once(F.lower(text), self._standing_alone)
        entries = _json_literal(
            [{"label": label, "phrase": phrase} for label, phrase in self.entries],
            _ENTRIES_SCHEMA,
        )
        return evaluate_once(
            F.lower(text),
            lambda lowered: F.filter(entries, lambda e: lowered.contains(e["phrase"])),
        )

    def _standing_alone(self, lowered: Column) -> Column:
        """Match whole words. Tokenize once, then run a phrase's regex only if its longest word is present."""
        probes = _json_literal(
            [_probe(*entry) for entry in self.entries], _PROBES_SCHEMA
        )

        def match_entries(anchors: Column) -> Column:
            candidates = F.filter(
                probes,
                lambda p: (p["anchor"] == "") | F.array_contains(anchors, p["anchor"]),
            )
            return F.filter(
                candidates,
                lambda p: p["regex"].isNull() | F.regexp_like(lowered, p["regex"]),
            )["entry"]

        words = F.regexp_extract_all(lowered, F.lit(f"{_WORD_CHARACTER}+"), 0)
        return evaluate_once(F.array_intersect(words, probes["anchor"]), match_entries)

    def _joined_matches(self, df: DataFrame, text: str) -> DataFrame:
        """Match phrases by joining the substrings of each text to the entries.

        Each text emits a given substring only once, among hundreds of others, which avoids join key skew.
        """
        lengths = self.entries.agg(F.collect_set(F.length("phrase"))).first()[0]
        patterns = F.lit(
            [_substring_pattern(length, self.whole_words) for length in lengths]
        )
        substrings = F.flatten(
            F.transform(
                patterns,
                lambda pattern: F.regexp_extract_all(F.lower(text), pattern, 1),
            )
        )
        candidates = df.withColumn("phrase", F.explode(F.array_distinct(substrings)))
        return candidates.join(self.entries.hint("merge"), "phrase")


def _json_literal(items: list[dict], schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(items)), schema)


def _probe(label: str, phrase: str) -> dict:
    """Build a whole-word probe: the longest word as an anchor, plus a regex unless the anchor is the entire phrase."""
    anchor = max(re.findall(f"{_WORD_CHARACTER}+", phrase), key=len, default="")
    literal = re.escape(phrase)
    regex = f"{literal}(?!{_WORD_CHARACTER})(?<!{_WORD_CHARACTER}{literal})"
    return {
        "entry": {"label": label, "phrase": phrase},
        "anchor": anchor,
        "regex": None if anchor == phrase else regex,
    }


def _substring_pattern(length: int, whole_words: bool) -> str:
    """Build a regex that captures all overlapping substrings of `length`, never starting inside a surrogate pair."""
    lookbehind, lookahead = (
        (f"(?<!{_WORD_CHARACTER})", f"(?!{_WORD_CHARACTER})")
        if whole_words
        else ("", "")
    )
    return rf"(?s){lookbehind}(?!\p{{Cs}})(?=(.{{{length}}}){lookahead})"
