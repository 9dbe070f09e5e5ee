"""Executor-side segmentation of a character stream into pieces, with memory use independent of stream length."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from tickerloom.llm.piece_model import NORMAL, UNKNOWN, USER_DEFINED, PieceModel

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18

# The best path to a character boundary, as (score, last piece). The piece's length serves as the backpointer.
Path = tuple[float, str]


class StreamingViterbi:
    """Finds the best path through the lattice of a model's pieces.

    For a unigram model, this is the path with the highest total score. BPE scores only rank merges, so summing them
    would produce token sequences that no model was trained on. For BPE, a piece may follow another only if re-merging
    their characters reproduces the same two pieces. Exactly one path satisfies this throughout, and it matches running
    BPE on the whole text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, model: PieceModel) -> None:
        usable_ids = [
            id_
            for id_, kind in enumerate(model.kinds)
            if kind in (NORMAL, USER_DEFINED)
        ]
        self._ids = {model.pieces[id_]: id_ for id_ in usable_ids}
        self._scores = {model.pieces[id_]: model.scores[id_] for id_ in usable_ids}
        self._is_bpe = model.is_bpe
        self._byte_ids = model.byte_ids()
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._unknown_score = (
            0.0 if model.is_bpe else min(self._scores.values()) - _UNKNOWN_PENALTY
        )
        self._longest = max(map(len, self._ids))
        # Maps each piece prefix to its suffixes that are complete pieces, longest first. Values are computed lazily.
        self._endings = dict.fromkeys(
            piece[:length] for piece in self._ids for length in range(len(piece) + 1)
        )
        self._stable_pairs: dict[tuple[str, str], bool] = {}

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the token ids of the best path, each once no later character can change it.

        The window is the longest suffix of the input that is a prefix of some piece. Only paths ending within it
        survive, and their common prefix is emitted at intervals of the maximum piece length.
        """
        ids = self._ids
        suffix_pieces = self._endings
        max_length = self._longest
        is_bpe = self._is_bpe
        is_stable = self._stable
        paths: list[Path] = [(0.0, "")]
        window = ""
        for count, character in enumerate(characters, 1):
            window += character
            while window not in suffix_pieces:
                window = window[1:]
            best_score, best_piece = -math.inf, ""
            for piece, length, score in suffix_pieces[window] or self._list_endings(
                window
            ):
                prev_score, prev_piece = paths[-length]
                if prev_score + score > best_score and (
                    not is_bpe or is_stable(prev_piece, piece)
                ):
                    best_score, best_piece = prev_score + score, piece
                    if is_bpe:
                        break
            if character not in ids and paths[-1][0] + self._unknown_score > best_score:
                best_score = paths[-1][0] + self._unknown_score
                best_piece = character
            paths.append((best_score, best_piece))
            if count % max_length == 0:
                convergence_point = _find_convergence_point(paths, len(window) + 1)
                yield from self._ids_up_to(paths, convergence_point)
                del paths[:convergence_point]
        yield from self._ids_up_to(paths, len(paths) - 1)

    def _list_endings(self, window: str) -> list[tuple[str, int, float]]:
        pieces = [
            window[start:]
            for start in range(len(window))
            if window[start:] in self._ids
        ]
        self._endings[window] = [
            (piece, len(piece), 0.0 if self._is_bpe else self._scores[piece])
            for piece in pieces
        ]
        return self._endings[window]

    def _stable(self, prev_piece: str, piece: str) -> bool:
        """Return whether applying BPE merges to the characters of both pieces reproduces the same two pieces."""
        is_stable = self._stable_pairs.get((prev_piece, piece))
        if is_stable is None:
            symbols = list(prev_piece + piece)
            while merge_scores := [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]:
                best_index = merge_scores.index(max(merge_scores))
                if merge_scores[best_index] == -math.inf:
                    break
                symbols[best_index : best_index + 2] = [
                    symbols[best_index] + symbols[best_index + 1]
                ]
            if len(self._stable_pairs) >= _PAIR_CACHE_SIZE:
                self._stable_pairs.clear()
            is_stable = self._stable_pairs[prev_piece, piece] = symbols[-1] == piece
        return is_stable

    def _ids_up_to(self, paths: list[Path], boundary: int) -> Iterator[int]:
        reversed_ids = []
        while boundary:
            piece = paths[boundary][1]
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                )
            else:
                reversed_ids.append(self._unknown_id)
            boundary -= len(piece)
        return reversed(reversed_ids)


def _find_convergence_point(paths: list[Path], n_survivors: int) -> int:
    """Return the latest boundary that the last ``n_survivors`` paths all pass through."""
    heads = set(range(len(paths) - n_survivors, len(paths)))
    while len(heads) > 1:
        heads.remove(latest := max(heads))
        heads.add(latest - len(paths[latest][1]))
    return heads.pop()
