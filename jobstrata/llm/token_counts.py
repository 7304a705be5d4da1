"""Exact token counts without producing tokens (data-parallel state machines: Mytkowicz et al., ASPLOS 2014).

Texts are split into fixed-size chunks, possibly mid-word, and all chunks run through the compiled tokenizer in
parallel. Each chunk yields a map from its possible entry states to its exit state and emitted token count.
Composing these maps is associative, so a parallel prefix scan yields the cumulative count at every chunk.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobstrata.llm.batches import Columns, with_kernel_columns
from jobstrata.llm.texts import to_code_points, to_strings
from jobstrata.llm.transducer import START_STATE, CountingTransducer
from jobstrata.llm.vocabularies import read_vocabulary

# Prime, so that chunks start at every phase of a repeating pattern and all its states are discovered early.
CHUNK_CHARS = 127
CHUNKS_PER_SCAN = 2**15
_UNUSED = -1


def count_tokens(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add or replace `n_tokens`, the number of tokens the `tokenizers` library produces for the full text.

    No BOS or EOS token is added, and a special token literal in the text counts as one token. Null and blank texts
    count as 0. Rows are counted independently, so duplicates get the same count and empty input gives empty output.
    The file must define a lowercasing BPE tokenizer with an end-of-word suffix; others fail before any task starts.
    """
    definition = read_vocabulary(tokenizer_file).decode()
    _get_transducer(definition)
    broadcast_definition = df.sparkSession.sparkContext.broadcast(definition)

    def count_batch(texts: pa.Array) -> Columns:
        return [
            count_batch_tokens(
                _get_transducer(broadcast_definition.value), to_strings(texts)
            )
        ]

    return with_kernel_columns(df, count_batch, "n_tokens bigint", text)


def count_batch_tokens(transducer: CountingTransducer, texts: list[str]) -> np.ndarray:
    """Return each text's token count. Texts are padded with spaces to end the last word and fill the last chunk."""
    transducer.trim()
    prepared, special_counts = zip(*map(transducer.prepare, texts))
    code_points, bounds = to_code_points(
        [text + " " * (CHUNK_CHARS - len(text) % CHUNK_CHARS) for text in prepared]
    )
    chunks = code_points.reshape(-1, CHUNK_CHARS)
    state = START_STATE
    cumulative_counts = [np.zeros(1, np.int64)]
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        maps, final_states = _build_chunk_maps(
            transducer, chunks[start : start + CHUNKS_PER_SCAN], state
        )
        prefix_maps = prefix_scan(maps)
        state = final_states[prefix_maps.targets[0, -1]]
        cumulative_counts.append(cumulative_counts[-1][-1] + prefix_maps.counts[0])
    return (
        np.diff(np.concatenate(cumulative_counts)[bounds // CHUNK_CHARS])
        + special_counts
    )


class StateMaps(NamedTuple):
    """Transition maps with one column per chunk and one row per entry state. Targets index the next column's rows."""

    targets: np.ndarray
    counts: np.ndarray


def prefix_scan(maps: StateMaps) -> StateMaps:
    """Compose each map with all preceding maps, in a logarithmic number of vectorized steps."""
    targets = maps.targets.copy()
    counts = maps.counts.copy()
    stride = 1
    while stride < targets.shape[1]:
        prev_targets = targets[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], prev_targets, axis=0
        )
        targets[:, stride:] = np.take_along_axis(
            targets[:, stride:], prev_targets, axis=0
        )
        stride *= 2
    return StateMaps(targets, counts)


def _build_chunk_maps(
    transducer: CountingTransducer, chunks: np.ndarray, state: int
) -> tuple[StateMaps, np.ndarray]:
    """Return the chunks' transition maps and the state IDs indexed by the last chunk's targets.

    The first pass runs the first chunk from `state` and the others from the start state. Each exit state becomes an
    entry state of the next chunk until no new states appear. This usually converges in two or three passes.
    """
    entry_states = np.full((1, len(chunks) + 1), START_STATE)
    entry_states[0, 0] = state
    targets, counts = [], []
    while len(active := np.flatnonzero(entry_states[-1, :-1] != _UNUSED)):
        states, emitted = entry_states[-1, active], 0
        for code_points in np.ascontiguousarray(chunks[active].T):
            states, step_counts = transducer.step(states, code_points)
            emitted += step_counts
        is_new = (entry_states[:, active + 1] != states).all(axis=0)
        entry_states = np.vstack([entry_states, np.full(len(chunks) + 1, _UNUSED)])
        entry_states[-1, active[is_new] + 1] = states[is_new]
        target, count = np.zeros((2, len(chunks)), np.int64)
        target[active], count[active] = (entry_states[:, active + 1] == states).argmax(
            axis=0
        ), emitted
        targets.append(target)
        counts.append(count)
    padding = np.zeros((len(entry_states) - len(targets), len(chunks)), np.int64)
    return (
        StateMaps(np.vstack([*targets, padding]), np.vstack([*counts, padding])),
        entry_states[:, -1],
    )


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> CountingTransducer:
    """Return a transducer cached per worker process, so that later tasks reuse its compiled transitions."""
    return CountingTransducer(definition)
