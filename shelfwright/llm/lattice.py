"""Subword segmentation lattices, with the forward-backward algorithm in log space."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfwright.llm.arrays import find_sorted, offsets_to_parent_indices, run_offsets
from shelfwright.llm.texts import Texts


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model over distinct UTF-8 pieces (`spellings`), including every single byte.

    The scores are natural logarithms of probabilities that sum to one.
    """

    spellings: list[bytes]
    scores: np.ndarray

    def log_likelihoods(self, words: Texts) -> np.ndarray:
        """Return each word's log-probability, marginalised over all its segmentations."""
        lattice = _Lattice(self, words)
        return lattice.forward()[lattice.last_nodes]

    def expected_counts(self, words: Texts, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations (E-step)."""
        lattice = _Lattice(self, words)
        alpha = lattice.forward()
        beta = lattice.backward()
        scale = (np.log(frequencies) - alpha[lattice.last_nodes])[lattice.owners]
        counts = np.exp(
            alpha[lattice.sources] + lattice.scores + beta[lattice.targets] + scale
        )
        return np.bincount(lattice.pieces, counts, len(self.spellings))

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted transitions, encoded as `node * 256 + byte`, and their piece ids (-1 if none).

        Transition i leads to node i + 1.
        """
        prefixes = {
            piece[: i + 1] for piece in self.spellings for i in range(len(piece))
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: i for i, prefix in enumerate([b"", *prefixes])}
        piece_ids = {piece: i for i, piece in enumerate(self.spellings)}
        transitions = [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        return np.array(transitions), np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes]
        )


def read_unigram_model(path: str) -> UnigramModel:
    """Load the vocabulary of a SentencePiece model file, replacing its word marker with a space.

    Unigram model scores are already log-probabilities. BPE model scores are negated ranks, which
    are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.minimum(np.abs(scores), len(ids)))
    pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
    return build_unigram_model(dict(zip(pieces, scores)))


def build_unigram_model(scores: dict[bytes, float]) -> UnigramModel:
    """Build a normalised model. Missing bytes get the lowest score so any text can be segmented."""
    min_score = min(scores.values(), default=0.0)
    scores = {bytes([code]): min_score for code in range(256)} | scores
    values = np.array(list(scores.values()), float)
    return UnigramModel(list(scores), values - np.logaddexp.reduce(values))


class _Lattice:
    """The segmentation lattices of a batch of words. A word of n bytes has n + 1 nodes.

    Edges are sorted by end offset within their word. Each step processes all edges at one offset.
    """

    def __init__(self, model: UnigramModel, words: Texts):
        transitions, piece_ids = model.trie
        word_idx = offsets_to_parent_indices(words.offsets)
        starts = np.arange(len(word_idx))
        remaining_bytes = words.offsets[word_idx + 1] - starts
        nodes = np.zeros_like(starts)
        edges = [(starts[:0],) * 3]
        while len(starts):
            length = len(edges)
            matches = find_sorted(
                transitions, nodes * 256 + words.codes[starts + length - 1]
            )
            is_piece = (matches >= 0) & (piece_ids[matches] >= 0)
            piece_starts = starts[is_piece]
            edges.append(
                (piece_starts, piece_starts + length, piece_ids[matches[is_piece]])
            )
            can_extend = (matches >= 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = matches[can_extend] + 1
        starts, ends, pieces = map(np.concatenate, zip(*edges))

        depths = ends - words.offsets[word_idx[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self.owners = word_idx[starts[order]]
        self.pieces = pieces[order]
        self.sources, self.targets = (
            starts[order] + self.owners,
            ends[order] + self.owners,
        )
        self.scores = model.scores[self.pieces]
        self._steps = run_offsets(depths[order]).tolist()
        node_offsets = words.offsets + np.arange(len(words) + 1)
        self._first_nodes = node_offsets[:-1]
        self.last_nodes = node_offsets[1:] - 1
        self._n_nodes = node_offsets[-1]

    def forward(self) -> np.ndarray:
        """Return the log-probability of all paths from the start of a word to each of its nodes."""
        steps = map(slice, self._steps, self._steps[1:])
        return self._sweep(self._first_nodes, self.sources, self.targets, steps)

    def backward(self) -> np.ndarray:
        """Return the log-probability of all paths from each node to the end of its word."""
        steps = map(slice, self._steps[-2::-1], self._steps[::-1])
        return self._sweep(self.last_nodes, self.targets, self.sources, steps)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        steps: Iterable[slice],
    ) -> np.ndarray:
        log_probs = np.full(self._n_nodes, -np.inf)
        log_probs[start_nodes] = 0
        for step in steps:
            np.logaddexp.at(
                log_probs, dst[step], log_probs[src[step]] + self.scores[step]
            )
        return log_probs
