"""Vectorised Viterbi segmentation of words into vocabulary pieces.

Words of equal length are decoded as a batch. Lattice edges are found by looking up substring hashes
in the sorted piece index, and one vectorised argmax per position computes the backpointers.

For a unigram model the best path is the one with the highest total score. BPE scores are merge
ranks, so their sum is meaningless. For BPE, an edge is allowed only if merging would keep its piece
and the previous one as separate tokens. Exactly one path remains, which is the BPE segmentation.
"""

import numpy as np

from daybook.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    batch_slices,
    mix64,
    lengths_to_offsets,
    runs,
)

UNKNOWN = -1
_NO_PIECE = -2
# An out-of-vocabulary character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10
_MAX_CHARS_PER_BATCH = 1 << 16
_TABLE_BITS = 20


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _character_hashes(chars: np.ndarray) -> np.ndarray:
    return mix64(chars.astype(np.uint64) + GOLDEN_GAMMA)


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _TABLE_BITS).view(np.int64)


def _bigram_slots(hashes: np.ndarray) -> np.ndarray:
    return _hash_slots(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])


class Lattice:
    """Viterbi decoder over a hash-indexed vocabulary. Piece IDs follow the input order."""

    def __init__(self, pieces: list[str], scores: list[float], by_merging: bool):
        self.lengths = np.array([len(piece) for piece in pieces])
        self.scores = np.array(scores, np.float32)
        char_hashes = _character_hashes(code_points("".join(pieces)))
        starts = lengths_to_offsets(self.lengths)[:-1]
        self.hashes = np.zeros(len(pieces), np.uint64)
        for pos in range(self.lengths.max()):
            active = self.lengths > pos
            self.hashes[active] = (
                self.hashes[active] * GOLDEN_GAMMA + char_hashes[starts[active] + pos]
            )
        self._piece_of_key = np.argsort(self.hashes).astype(np.int32)
        self._keys = SortedHashIndex(self.hashes[self._piece_of_key])
        self._may_join = np.zeros(1 << _TABLE_BITS, bool)
        self._may_join[np.delete(_bigram_slots(char_hashes), starts[1:] - 1)] = True
        self._merges = _MergeHistory(pieces, scores) if by_merging else None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece ID for each hash, or a negative value if there is no match."""
        piece_ids = np.full(hashes.size, _NO_PIECE, np.int32)
        found, key_indices = self._keys.find(hashes.ravel())
        piece_ids[found] = self._piece_of_key[key_indices]
        return piece_ids.reshape(hashes.shape)

    def cut(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment words and return each piece's last character index and its ID or ``UNKNOWN``."""
        hashes = _character_hashes(chars)
        # Also split words at character bigrams that do not occur in any piece.
        is_start = np.ones(len(chars) + 1, bool)
        is_start[1:-1] = ~self._may_join[_bigram_slots(hashes)]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts)
        by_length = np.argsort(lengths, kind="stable")

        piece_ids = np.empty(len(chars), np.int32)
        for run_start, run_length in zip(*runs(lengths[by_length])):
            same_length = by_length[run_start : run_start + run_length]
            for batch in batch_slices(lengths[same_length], _MAX_CHARS_PER_BATCH):
                positions = (
                    np.arange(lengths[same_length[0]])[:, None]
                    + starts[same_length[batch]]
                )
                piece_ids[positions] = self._trace(
                    self._backpointers(self._edges(hashes[positions]))
                )
        ends = np.flatnonzero(piece_ids != _NO_PIECE)
        return ends, piece_ids[ends]

    def _edges(self, char_hashes: np.ndarray) -> np.ndarray:
        """Return lattice edges as piece IDs, indexed by [end position, piece length - 1, word]."""
        length, num_words = char_hashes.shape
        edges = np.full(
            (length, min(length, self.lengths.max()), num_words), _NO_PIECE, np.int32
        )
        substring_hashes = char_hashes
        for offset in range(edges.shape[1]):
            edges[offset:, offset] = self.find(substring_hashes)
            substring_hashes = (
                substring_hashes[:-1] * GOLDEN_GAMMA + char_hashes[offset + 1 :]
            )
        edges[:, 0] = np.maximum(edges[:, 0], UNKNOWN)
        return edges

    def _backpointers(self, edges: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path for every prefix of every word."""
        length, max_piece_length, num_words = edges.shape
        scores = np.append(
            self.scores, np.float32([-np.inf, self.scores.min() - _UNKNOWN_PENALTY])
        )
        best_scores = np.zeros((length + 1, num_words), np.float32)
        last_ids = np.full((length + 1, num_words), UNKNOWN, np.int32)
        word_idx = np.arange(num_words)
        for end in range(1, length + 1):
            starts = slice(max(0, end - max_piece_length), end)
            piece_ids = edges[end - 1, : end - starts.start][::-1]
            totals = best_scores[starts] + scores[piece_ids]
            if self._merges:
                is_pair = (piece_ids >= 0) & (last_ids[starts] >= 0)
                is_valid = self._merges.leave_apart(
                    self, last_ids[starts][is_pair], piece_ids[is_pair]
                )
                totals[is_pair] = np.where(is_valid, 0, -np.inf)
            best = totals.argmax(axis=0)
            best_scores[end], last_ids[end] = (
                totals[best, word_idx],
                piece_ids[best, word_idx],
            )
        return last_ids[1:]

    def _trace(self, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each word, keeping only the pieces on the best path."""
        path = np.full_like(backpointers, _NO_PIECE)
        word_idx = np.arange(backpointers.shape[1])
        positions = np.full(len(word_idx), len(backpointers) - 1)
        while len(word_idx):
            piece_ids = path[positions, word_idx] = backpointers[positions, word_idx]
            positions = positions - np.where(
                piece_ids == UNKNOWN, 1, self.lengths[piece_ids]
            )
            word_idx = word_idx[positions >= 0]
            positions = positions[positions >= 0]
        return path


class _MergeHistory:
    """The merge sequence of each BPE piece, as its first and last symbols before each merge."""

    def __init__(self, pieces: list[str], scores: list[float]):
        id_by_piece = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        score_by_piece = dict(zip(pieces, scores))
        states, first_states, is_complete = [], [], []
        for piece in pieces:
            first_states.append(len(states))
            symbols = list(piece)
            while True:
                pair_scores = [
                    score_by_piece.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(pair_scores, default=-np.inf)
                states.append(
                    (id_by_piece[symbols[0]], id_by_piece[symbols[-1]], best_score)
                )
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            is_complete.append(len(symbols) == 1)
        heads, tails, merge_scores = zip(*states)
        self._heads = np.int32(heads)
        self._tails = np.int32(tails)
        self._offers = np.float32(merge_scores)
        self._first_states = np.array(first_states)
        self._is_complete = np.array(is_complete)
        self._powers = GOLDEN_GAMMA ** np.arange(
            max(map(len, pieces)) + 1, dtype=np.uint64
        )
        self._remembered = None

    def leave_apart(
        self, lattice: Lattice, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether running BPE on each concatenated pair yields the same two pieces."""
        if self._remembered is None:
            self._remembered = np.full(1 << _TABLE_BITS, -1)
        pair_keys = left.astype(np.int64) << 31 | right
        slots = _hash_slots(pair_keys)
        entries = self._remembered[slots]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            results = self._replay(lattice, new_keys >> 31, new_keys & (1 << 31) - 1)
            entries[is_miss] = self._remembered[slots[is_miss]] = (
                new_keys << 1 | results
            )[inverse]
        return entries & 1 == 1

    def _replay(
        self, lattice: Lattice, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Replay both pieces' merges in rank order and check that no cross-boundary merge wins."""
        is_valid = self._is_complete[left] & self._is_complete[right]
        pair_idx = np.flatnonzero(is_valid)
        left = self._first_states[left[pair_idx]]
        right = self._first_states[right[pair_idx]]
        while len(pair_idx):
            tail, head = self._tails[left], self._heads[right]
            shifted = lattice.hashes[tail] * self._powers[lattice.lengths[head]]
            cross_piece = lattice.find(shifted + lattice.hashes[head])
            cross_score = np.where(
                cross_piece >= 0, lattice.scores[cross_piece], -np.inf
            )
            left_score = self._offers[left]
            right_score = self._offers[right]
            # Ties go to the leftmost merge.
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pair_idx[merges_across]] = False
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
        return is_valid
