"""Build the SentencePiece segmentation lattice for a batch of texts, and sample from it.

All operations work on UTF-8 bytes, with the model's whitespace marker replaced by a plain space. A literal marker
in the text therefore matches no piece, uses byte fallback, and round-trips unchanged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from jobstrata.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    time_major_layout,
    mix64,
    segment_sums,
)
from jobstrata.llm.texts import to_binary_array, to_utf8_bytes

SPACE_MARK = "\u2581"


class _ForwardPosteriors(NamedTuple):
    """The candidate `pieces` ending at each byte of the segments, and their `cumulative` posterior probabilities."""

    pieces: np.ndarray
    cumulative: np.ndarray


class PieceModel:
    """An array-backed SentencePiece vocabulary with byte fallback. The ID `size` is a sentinel for "no piece".

    A unigram model's scores are log probabilities. A BPE model stores only merge ranks, so its pieces are assigned
    Zipf probabilities based on their position in the vocabulary.
    """

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self.size = len(model)
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_pieces.tolist())):
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = {
            piece: model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        }
        piece_bytes = normal_pieces | {
            piece: bytes([byte])
            for byte, piece in enumerate(self._byte_pieces.tolist())
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size + 1)],
            pa.large_binary(),
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._leading_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
        self._opens_with_space = np.array(
            [
                normal_pieces.get(piece, b"")[:1] == b" "
                for piece in range(self.size + 1)
            ]
        )

        scores = np.array([model.get_score(piece) for piece in normal_pieces])
        if (scores == scores.round()).all():
            zipf = 1 / (np.array(list(normal_pieces)) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.append(np.full(self.size, scores.min()), -np.inf)
        self.log_probabilities[list(normal_pieces)] = scores
        self._index(normal_pieces)

    def _index(self, normal_pieces: dict[int, bytes]) -> None:
        """Build a trie of the reversed pieces, and record which byte pairs occur inside any piece."""
        nodes = {b"": 0}
        for piece_bytes in normal_pieces.values():
            for start in reversed(range(len(piece_bytes))):
                nodes.setdefault(piece_bytes[start:], len(nodes))
        self._trie = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        self._spanned = np.zeros(1 << 16, bool)
        for suffix, node in nodes.items():
            if suffix:
                self._trie[nodes[suffix[1:]], suffix[0]] = node
            if len(suffix) > 1:
                self._spanned[suffix[0] << 8 | suffix[1]] = True
        self._piece_at = np.full(len(nodes), self.size, np.min_scalar_type(self.size))
        self._piece_at[
            [nodes[piece_bytes] for piece_bytes in normal_pieces.values()]
        ] = list(normal_pieces)

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample one segmentation per text, weighted by the product of its piece probabilities to the power `alpha`.

        The lattice splits into independent segments wherever no piece can span two adjacent bytes. Forward filtering
        runs once per distinct segment; backward sampling then runs per occurrence, with random draws determined by
        the text's seed and the byte offset.
        """
        data, offsets = to_utf8_bytes(texts)
        if self._leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ) & _is_utf8_start_byte(data[1:])
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        unique_data, unique_offsets = to_utf8_bytes(segments.dictionary)
        posteriors = self._filter_forwards(unique_data, unique_offsets, alpha)

        sampled = np.full(len(data), self.size, posteriors.pieces.dtype)
        rng_streams = np.repeat(
            seeds - offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA,
            np.diff(segment_offsets.searchsorted(offsets)),
        )
        starts, positions = segment_offsets[:-1], segment_offsets[1:] - 1
        shifts = unique_offsets[1:][segments.indices.to_numpy()] - segment_offsets[1:]
        while len(positions):
            draws = (
                mix64(rng_streams + positions.view(np.uint64) * GOLDEN_GAMMA) >> 40
            ).astype(np.float32) / 2**24
            nodes = positions + shifts
            slots = (posteriors.cumulative.take(nodes, axis=0) > draws[:, None]).argmax(
                axis=1
            )
            sampled[positions] = pieces = posteriors.pieces[slots, nodes]
            positions = positions - self._lengths.take(pieces)
            active = np.flatnonzero(positions >= starts)
            starts, positions, shifts, rng_streams = (
                array[active] for array in (starts, positions, shifts, rng_streams)
            )
        is_piece_end = sampled != self.size
        list_offsets = pa.array(
            lengths_to_offsets(segment_sums(is_piece_end, offsets, np.int32)),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            list_offsets, sampled[is_piece_end].astype(np.int32), mask=texts.is_null()
        )

    def decode(self, sequences: pa.Array) -> list[str | None]:
        """Decode each list of piece IDs to text, or None if the list is null or has a null or out-of-range ID."""
        offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
        pieces = sequences.flatten().fill_null(-1).to_numpy()
        unknown = (pieces < 0) | (pieces >= self.size)
        pieces = np.append(np.where(unknown, self.size, pieces), self.size)
        data, piece_offsets = to_utf8_bytes(self._spellings.take(pieces))
        starts = piece_offsets[offsets[:-1]]
        first_non_empty = pieces[
            piece_offsets[:-1].searchsorted(starts, side="right") - 1
        ]
        starts += self._leading_space & self._opens_with_space[first_non_empty]
        valid_mask = sequences.is_valid().to_numpy(zero_copy_only=False) & (
            segment_sums(unknown, offsets, np.int32) == 0
        )
        return [
            data[start:stop].tobytes().decode(errors="replace") if is_valid else None
            for start, stop, is_valid in zip(
                starts, piece_offsets[offsets[1:]], valid_mask
            )
        ]

    def _filter_forwards(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _ForwardPosteriors:
        pieces = self._pieces_ending(data, offsets)
        log_weights = np.append(alpha * self.log_probabilities[:-1], -np.inf)
        log_totals = np.zeros(len(data))
        cumulative = np.empty(pieces.shape[::-1], np.float32)
        order, steps = time_major_layout(offsets)
        for depth, step in enumerate(steps):
            nodes = order[step][pieces[0, order[step]] != self.size]
            candidates = pieces.take(nodes, axis=1)
            lengths = self._lengths.take(candidates)
            logits = log_weights.take(candidates) + log_totals.take(nodes - lengths) * (
                lengths <= depth
            )
            max_logits = logits.max(axis=0)
            masses = np.exp((logits - max_logits).astype(np.float32))
            for slot in range(1, len(masses)):
                masses[slot] += masses[slot - 1]
            log_totals[nodes], cumulative[nodes] = (
                max_logits + np.log(masses[-1]),
                (masses / masses[-1]).T,
            )
        return _ForwardPosteriors(pieces, cumulative)

    def _pieces_ending(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pieces ending at each byte, one column per byte. Out-of-vocabulary characters use byte fallback."""
        positions = np.arange(len(data))
        depths = positions - np.repeat(offsets[:-1], np.diff(offsets))
        edge_counts = np.zeros(len(data), np.intp)
        edges = []

        def add_edges(ends: np.ndarray, pieces: np.ndarray) -> None:
            edges.append((edge_counts[ends], ends, pieces))
            edge_counts[ends] += 1

        char_offsets = np.append(np.flatnonzero(_is_utf8_start_byte(data)), len(data))
        widths = np.diff(char_offsets)
        width_at = np.repeat(widths, widths)
        in_vocabulary = np.zeros(len(data), bool)
        nodes, length = np.zeros(len(data), np.intp), 0
        while len(positions):
            nodes = self._trie[nodes, data[positions - length]]
            length += 1
            pieces = self._piece_at.take(nodes)
            matches = np.flatnonzero(pieces != self.size)
            add_edges(ends := positions[matches], pieces[matches])
            in_vocabulary[ends[width_at[ends] == length]] = True
            active = np.flatnonzero((nodes > 0) & (depths[positions] >= length))
            positions = positions[active]
            nodes = nodes[active]
        fallback_positions = np.flatnonzero(
            np.repeat(~in_vocabulary[char_offsets[1:] - 1], widths)
        )
        add_edges(fallback_positions, self._byte_pieces[data[fallback_positions]])

        table = np.full(
            (edge_counts.max(initial=1), len(data)), self.size, self._piece_at.dtype
        )
        for slots, ends, pieces in edges:
            table[slots, ends] = pieces
        return table


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80
