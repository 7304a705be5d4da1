"""Text cleaning, normalization and tokenization."""

import html
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Listed explicitly because Java matches a list of characters faster than the ranges a-z0-9.
ALPHANUMERIC = string.ascii_lowercase + string.digits
UNICODE_ALPHANUMERIC = r"\p{L}\p{Nd}"

# Unicode whitespace, including non-breaking spaces and the ASCII separator control characters.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_SLICE_BYTES = 2**20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first value that is neither null nor '', otherwise ''. Whitespace counts as non-empty."""
    empty = F.lit("")
    return F.coalesce(*(F.nullif(text, empty) for text in texts[:-1]), texts[-1], empty)


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def key_form(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII letters and digits, collapsing each run of other characters to one space."""
    return _normalize_text(text, ALPHANUMERIC)


def unicode_key_form(text: Column | str, keep: str = "") -> Column:
    """Normalize text like `key_form`, but preserve all Unicode letters and digits and the characters in `keep`."""
    return _normalize_text(text, UNICODE_ALPHANUMERIC + keep)


def _normalize_text(text: Column | str, allowed_chars: str) -> Column:
    return F.trim(
        F.regexp_replace(F.lower(null_to_empty(text)), f"[^{allowed_chars}]+", " ")
    )


def words(text: Column | str, allowed_chars: str = ALPHANUMERIC) -> Column:
    """Tokenize lowercased text into runs of `allowed_chars`. Null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(f"[{allowed_chars}]+"), 0
    )


def word_ngrams(folded: Column | str, length: int) -> Column:
    """Return the distinct n-grams of `length` words from text already normalized by `key_form` or `unicode_key_form`."""
    ngram_pattern = " ".join(["[^ ]++"] * length)
    return F.array_distinct(
        F.regexp_extract_all(folded, F.lit(f"(?<![^ ])(?=({ngram_pattern}))[^ ]++"), 1)
    )


def looks_remote(*texts: Column | str) -> Column:
    """Return whether any of the values contains 'remote', ignoring case; never null."""
    return F.lower(F.concat_ws(" ", *texts)).contains("remote")


def percent_encode(text: Column | str) -> Column:
    """Percent-encode text as a URL path segment, leaving only RFC 3986 unreserved characters unescaped."""
    encoded = F.url_encode(text)
    for form_encoding, path_encoding in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(path_encoding))
    return encoded


def html_to_text(markup: Column | str) -> Column:
    """Convert HTML, which may itself be entity-encoded, to plain text. Null returns ''.

    Entities are decoded once, before tags are stripped, because some feeds escape their entire markup.
    Spark has no HTML5 entity decoder, so this runs in an Arrow UDF. Arrow's linear-time kernels also
    strip tags and collapse whitespace several times faster than Java's regular expressions would.
    Every step copies the text, so each batch is processed in slices of about 1 MB, split on row boundaries.
    """

    def strip_html(batch: pa.Array) -> pa.Array:
        # Truncate numeric entities: Python rejects integers with thousands of digits, and eight already exceed Unicode.
        sanitized = pc.replace_substring_regex(batch, r"&#0*(\d{1,8})\d*", r"&#\1")
        decoded = pa.array(map(html.unescape, sanitized.to_pylist()), batch.type)
        stripped = pc.utf8_trim_whitespace(
            pc.replace_substring_regex(decoded, "<[^>]+>", " ")
        )
        return pc.binary_join(
            pc.utf8_split_whitespace(stripped), pa.scalar(" ", batch.type)
        )

    @F.arrow_udf("string")
    def strip_html_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy(), dtype=np.int64)
                // _SLICE_BYTES
            )
            for start, stop in pairwise(
                [*np.unique(slice_ids, return_index=True)[1], len(batch)]
            ):
                yield strip_html(batch[start:stop])

    return strip_html_udf(null_to_empty(markup))
