"""Word probabilities under a unigram model of subword pieces, marginalized over all segmentations.

Each word is prefixed with a space. Its lattice has a node at every byte boundary and an edge for every
matching piece. No piece crosses a space, so a text's lattice is the concatenation of its word lattices.
"""

import math
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from stayline.llm.arrays import lengths_to_offsets, chunk_ranges, texts_to_bytes

END = b""

_BYTES_AT_ONCE = 1 << 18
_LONG_WORD = 1 << 13


class Edges(NamedTuple):
    """Lattice edges: the first and last byte position of each match, and the id of the matched piece."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Read a SentencePiece model and return its pieces with probabilities normalized to sum to 1.

    A unigram vocabulary's scores are log probabilities. A BPE vocabulary's scores are integer ranks,
    which are converted to probabilities using Zipf's law. The result always includes ``END`` and every
    single byte, so that any word can be segmented; those missing from the model get the minimum weight.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    piece_scores = {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    pieces = sorted(
        (piece for piece in piece_scores if b" " not in piece[1:]),
        key=piece_scores.get,
        reverse=True,
    )
    scores = np.array([piece_scores[piece] for piece in pieces])
    weights = (
        1 / np.arange(1, len(pieces) + 1)
        if (scores == scores.round()).all()
        else np.exp(scores)
    )
    required = [END, *(bytes([byte]) for byte in range(256))]
    vocabulary = dict.fromkeys(required, weights.min()) | dict(zip(pieces, weights))
    total = sum(vocabulary.values())
    return {piece: float(weight / total) for piece, weight in vocabulary.items()}


class LatticeBuilder:
    """Builds and marginalizes word lattices in batches. ``pieces`` must include every single byte.

    Pieces are matched with a trie that stores each node's children in a slice of one shared array.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]])
        labels = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_label = np.full(len(node_ids), 255)
        max_label = np.full(len(node_ids), -1)
        np.minimum.at(min_label, parents, labels)
        np.maximum.at(max_label, parents, labels)
        child_offsets = 256 + lengths_to_offsets(
            np.maximum(max_label - min_label + 1, 0)
        )

        self._base = (child_offsets[:-1] - min_label).astype(np.int32)
        self._children = np.zeros(child_offsets[-1] + 256, np.int32)
        self._children[self._base[parents] + labels] = np.arange(1, len(node_ids))
        self._parent = np.concatenate([[-1], parents]).astype(np.int32)
        self._piece = np.full(len(node_ids), -1, np.int32)
        self._piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def log_likelihoods(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of each word's marginal probability."""
        log_probs = [
            _forward_pass(edges, log_weights, bounds)[1]
            for _, edges, bounds in self._lattices(words)
        ]
        return np.concatenate([np.empty(0), *log_probs])

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by ``counts``."""
        expected_counts = np.zeros(len(log_weights))
        for start, edges, bounds in self._lattices(words):
            end = bounds[-1]
            reversed_edges = Edges(
                end - 1 - edges.last, end - 1 - edges.first, edges.piece
            )
            log_alpha, log_probs = _forward_pass(edges, log_weights, bounds)
            log_beta, _ = _forward_pass(reversed_edges, log_weights, end - bounds[::-1])
            word_idx = np.repeat(np.arange(len(log_probs)), np.diff(bounds))[
                edges.first
            ]
            posterior = np.exp(
                log_alpha[edges.first]
                + log_weights[edges.piece]
                + log_beta[reversed_edges.first]
                - log_probs[word_idx]
            )
            expected_counts += np.bincount(
                edges.piece, posterior * counts[start + word_idx], len(expected_counts)
            )
        return expected_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[int, Edges, np.ndarray]]:
        """Yield, per chunk, the index of its first word, its edges and the offsets of its space-prefixed words."""
        data, bounds = texts_to_bytes(words)
        data = np.insert(data, bounds[:-1], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        for start, stop in chunk_ranges(np.diff(bounds), _BYTES_AT_ONCE):
            yield start, self._edges(data[bounds[start] : bounds[stop]]), bounds[
                start : stop + 1
            ] - bounds[start]

    def _edges(self, data: np.ndarray) -> Edges:
        """Traverse the trie from every byte at once. A space ends any traversal, so one is appended as a sentinel."""
        first = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        data = np.append(data, np.uint8(ord(" ")))
        edges_by_depth = []
        while len(first):
            children = self._children[
                self._base[nodes] + data[first + len(edges_by_depth)]
            ]
            active = np.flatnonzero(self._parent[children] == nodes)
            first, nodes = first[active], children[active]
            matched = np.flatnonzero(self._piece[nodes] >= 0)
            edges_by_depth.append(
                (
                    first[matched],
                    first[matched] + len(edges_by_depth),
                    self._piece[nodes[matched]],
                )
            )
        return Edges(*map(np.concatenate, zip(*edges_by_depth)))


def _forward_pass(
    edges: Edges, log_weights: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward log probability of the word prefix before each byte, and that of each full word."""
    forward_fn = (
        _forward_scalar if np.diff(bounds).max() > _LONG_WORD else _forward_vectorized
    )
    return forward_fn(edges, log_weights, bounds)


def _forward_vectorized(
    edges: Edges, log_weights: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass vectorized across words. Step ``n`` advances all words longer than ``n`` bytes."""
    edge_spans = edges.last - edges.first
    incoming = np.full((edge_spans.max() + 1, bounds[-1]), -np.inf)
    incoming[edge_spans, edges.last] = log_weights[edges.piece]
    lookback = np.arange(len(incoming))[:, None]

    log_alpha = np.zeros(bounds[-1])
    log_probs = np.zeros(len(bounds) - 1)
    active_words = np.arange(len(log_probs))
    for step in range(np.diff(bounds).max()):
        positions = bounds[active_words] + step
        path_scores = log_alpha[positions - lookback[: step + 1]] + incoming[
            : step + 1
        ].take(positions, axis=1)
        max_scores = path_scores.max(axis=0)
        log_probs[active_words] = max_scores + np.log(
            np.exp(path_scores - max_scores).sum(axis=0)
        )
        active_words = active_words[positions + 1 < bounds[active_words + 1]]
        log_alpha[bounds[active_words] + step + 1] = log_probs[active_words]
    return log_alpha, log_probs


def _forward_scalar(
    edges: Edges, log_weights: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass with Python scalars, which is far faster when one long word accounts for most steps."""
    log_alpha, log_alpha_next = (
        array("d", [initial]) * int(bounds[-1]) for initial in (0.0, -math.inf)
    )
    word_starts = set(bounds.tolist())
    for chunk in np.array_split(
        np.argsort(edges.last), 1 + len(edges.last) // _BYTES_AT_ONCE
    ):
        weights = log_weights[edges.piece[chunk]]
        for first, last, weight in zip(
            edges.first[chunk].tolist(), edges.last[chunk].tolist(), weights.tolist()
        ):
            if first not in word_starts:
                log_alpha[first] = log_alpha_next[first - 1]
            path_score = log_alpha[first] + weight
            acc = log_alpha_next[last]
            log_alpha_next[last] = max(path_score, acc) + math.log1p(
                math.exp(-abs(path_score - acc))
            )
    return np.asarray(log_alpha), np.asarray(log_alpha_next)[bounds[1:] - 1]
