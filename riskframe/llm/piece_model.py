"""SentencePiece segmentation by a streaming Viterbi search.

The search keeps, for each position of a text, the last piece of the best path
to it. No piece is longer than the vocabulary's longest, so only that many
positions can still be reached from; as soon as the paths to all of them run
through one common boundary, the ids before it are final and leave the window.

Unigram models choose the path with the highest sum of scores. In merge (BPE)
models a path is allowed when every two neighbouring pieces are what merging
their joint text gives, and exactly one path to each position is allowed.
"""

from __future__ import annotations

import re
from functools import lru_cache

from sentencepiece import SentencePieceProcessor

SPACE = "▁"
LETTER, OTHER = r"[^\W\d_²³¹]", rf"(?!{SPACE})[\W\d_²³¹]"
MIXED = re.compile(f"{LETTER}{OTHER}|{OTHER}{LETTER}|[^{SPACE}]{SPACE}")
CHUNK = re.compile(f"{SPACE}*(?:(?:{LETTER})+|(?:{OTHER})+)|{SPACE}+")
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
CACHED_WORDS = 300_000
CACHED_PAIRS = 200_000


class PieceModel:
    """A vocabulary with its segmentation; ``merges`` tells a merge model from a unigram model."""

    def __init__(self, pieces: list[str], scores: list[float], merges: bool = True, unknown: int = 0,
                 special: frozenset[int] = frozenset(), prefix: bool = True):
        self.pieces, self.scores, self.merges, self.unknown, self.prefix = pieces, scores, merges, unknown, prefix
        self.bytes = {int(m[1], 16): k for k, piece in enumerate(pieces) if k in special and (m := BYTE.fullmatch(piece))}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.ids = {piece: k for k, piece in enumerate(pieces) if k not in special}
        self.unknown_score = min(scores, default=0.0) - 10
        self.longest = max(map(len, self.ids), default=1)
        end_of = lambda text, first: next((text[k:] for k in range(first, len(text)) if text[k:] in self.ids), text[-1])
        self.shorter = {piece: end_of(piece, 1) for piece in self.ids if len(piece) > 1}
        self.found = {start: end_of(start, 0) for start in {piece[:k + 1] for piece in self.ids for k in range(len(piece))}}
        # Every path has a boundary between two characters that no piece holds side by side.
        self.by_word = not any(MIXED.search(piece) for piece in self.ids)
        self.joins = lru_cache(CACHED_PAIRS)(self._joins)
        self.word_ids = lru_cache(CACHED_WORDS)(lambda text: tuple(self.segment(text)))

    @classmethod
    def load(cls, model: bytes, merges: bool = True) -> PieceModel:
        """Read a model file's contents. Its text normalisation must be the identity."""
        file = SentencePieceProcessor(model_proto=model)
        every = range(file.get_piece_size())
        special = frozenset(k for k in every if file.is_byte(k) or file.is_control(k) or file.is_unknown(k) or file.is_unused(k))
        return cls([file.id_to_piece(k) for k in every], [file.get_score(k) for k in every], merges, file.unk_id(), special)

    def _joins(self, left: str, right: str) -> bool:
        """Whether merging the characters of both texts ends in just these two pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            options = [(self.scores[k], -n) for n in range(len(parts) - 1)
                       if (k := self.ids.get(parts[n] + parts[n + 1])) is not None]
            if not options:
                break
            n = -max(options)[1]
            parts[n:n + 2] = [parts[n] + parts[n + 1]]
        return parts == ([left, right] if left else [right])

    def merged_piece(self, piece: str, before: list[str]) -> str:
        """The one piece of ``piece`` and its shorter ends that may follow the last piece before it."""
        while len(piece) > 1 and not self.joins(before[-len(piece)], piece):
            piece = self.shorter[piece]
        return piece

    def best_piece(self, piece: str, cost: list[float]) -> str:
        """The one of ``piece`` and its shorter ends with the highest path score, which is added to ``cost``."""
        options = []
        while piece:
            score = self.scores[self.ids[piece]] if piece in self.ids else self.unknown_score
            options.append((cost[-len(piece)] + score, len(piece), piece))
            piece = self.shorter.get(piece)
        score, _, piece = max(options)
        cost.append(score)
        return piece

    def segment(self, text: str) -> list[int]:
        """Ids of a text whose spaces are already marked.

        ``last`` holds the last piece of the path to each position from ``base``
        on, and ``size`` the length of the longest text before the position
        with which some piece starts.
        """
        out: list[int] = []
        found, window = self.found, 4 * self.longest
        base, size, last, cost = 0, 0, [""], [0.0]
        for end in range(1, len(text) + 1):
            size = min(size + 1, end - base)
            while size > 1 and text[end - size:end] not in found:
                size -= 1
            piece = found.get(text[end - size:end], text[end - 1])
            last.append(self.merged_piece(piece, last) if self.merges else self.best_piece(piece, cost))
            if end - base < window and end < len(text):
                continue
            alive = {end} if end == len(text) else set(range(end - self.longest + 1, end + 1))
            while len(alive) > 1:
                at = max(alive)
                alive.remove(at)
                alive.add(max(at - len(last[at - base]), base))
            final = at = alive.pop()
            path = []
            while at > base:
                path.append(last[at - base])
                at -= len(path[-1])
            for piece in reversed(path):
                self.append(out, piece)
            last, cost, base = last[final - base:], cost[final - base:], final
        return out

    def append(self, out: list[int], piece: str) -> None:
        """Add a piece's id; a character outside the vocabulary becomes its bytes, or one unknown id per run."""
        k = self.ids.get(piece)
        if k is not None:
            out.append(k)
        elif self.bytes:
            out.extend(self.bytes[b] for b in piece.encode())
        elif not out or out[-1] != self.unknown:
            out.append(self.unknown)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        marked = (SPACE if self.prefix else "") + text.replace(" ", SPACE)
        if not self.by_word:
            return self.segment(marked)
        out: list[int] = []
        for word in CHUNK.findall(marked):
            out += self.word_ids(word) if len(word) <= 64 else self.segment(word)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.pieces.__getitem__, ids))
        else:
            raw = b"".join(bytes([self.byte_of[k]]) if k in self.byte_of else self.pieces[k].encode() for k in ids)
            text = raw.decode(errors="replace")
        text = text.replace(SPACE, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text
