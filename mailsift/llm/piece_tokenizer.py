"""SentencePiece encoding and decoding with the pieces of an existing model.

Encoding finds the piece sequence of highest total score. An Aho-Corasick
automaton reads the text once; at each character its output links name every
piece that ends there, and each of them may improve the best score so far of
that position (Viterbi). Characters no piece covers become byte pieces, so any
text comes back exactly from its ids.

No piece of these models continues past a word into the next space, so words are
encoded one at a time with the same result, and each task remembers the words it
has met.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ..session import ship_by_value
from .text_map import per_text

SPACE = "▁"          # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
REMEMBERED = 500_000      # words kept by a task before it starts over


@dataclass
class Pieces:
    """The vocabulary: text and score by id; ids of the 256 byte pieces."""

    text: dict[int, str]
    score: dict[int, float]
    bytes: list[int]


def read_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte pieces; its size is that of the vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.vocab_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return Pieces({i: model.id_to_piece(i) for i in plain}, {i: model.get_score(i) for i in plain},
                  [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class Automaton:
    """Aho-Corasick automaton over the pieces.

    ``step[s]`` maps a character to the next state, ``fail[s]`` is the longest
    proper suffix of state ``s`` that is a state, and ``ends[s]`` holds the pieces
    that end in ``s`` as (length, score, id): its own, then those that its output
    links lead to.
    """

    def __init__(self, pieces: Pieces):
        self.step: list[dict[str, int]] = [{}]
        self.ends: list[tuple[tuple[int, float, int], ...]] = [()]
        for i, text in pieces.text.items():
            state = 0
            for char in text:
                if char not in self.step[state]:
                    self.step[state][char] = len(self.step)
                    self.step.append({})
                    self.ends.append(())
                state = self.step[state][char]
            self.ends[state] = ((len(text), pieces.score[i], i),)
        self.fail = [0] * len(self.step)
        level = list(self.step[0].values())
        while level:
            for state in level:
                self.ends[state] += self.ends[self.fail[state]]
                for char, after in self.step[state].items():
                    back = self.fail[state]
                    while back and char not in self.step[back]:
                        back = self.fail[back]
                    self.fail[after] = self.step[back].get(char, 0)
            level = [x for state in level for x in self.step[state].values()]
        self.unknown = 1, min(pieces.score.values(), default=0.0) - 10, -1
        self.bytes = pieces.bytes

    def encode(self, text: str) -> list[int]:
        """Ids of the best segmentation of ``text``, in which spaces are ``SPACE``."""
        step, fail, ends, unknown = self.step, self.fail, self.ends, self.unknown
        best, last, state = [0.0], [unknown], 0
        for at, char in enumerate(text, 1):
            while (after := step[state].get(char)) is None and state:
                state = fail[state]
            state = after or 0
            top, choice = best[-1] + unknown[1], unknown
            for piece in ends[state]:
                score = best[at - piece[0]] + piece[1]
                if score > top:
                    top, choice = score, piece
            best.append(top)
            last.append(choice)
        ids, at = [], len(text)
        while at:
            length, _, piece = last[at]
            ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[at - 1].encode())])
            at -= length
        return ids[::-1]


class Tokenizer:
    """Encodes and decodes whole texts."""

    def __init__(self, pieces: Pieces):
        self.automaton = Automaton(pieces)
        # Words can stand alone unless a piece has a space after another character.
        self.by_word = not any(SPACE in t.lstrip(SPACE) for t in pieces.text.values())
        self.seen: dict[str, bytes] = {}
        self.written = {i: t.replace(SPACE, " ").encode() for i, t in pieces.text.items()}
        self.written |= {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
        self.space = np.array([pieces.bytes[b] for b in SPACE.encode()], np.int32).tobytes()

    def _word(self, word: str) -> bytes:
        if (ids := self.seen.get(word)) is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            ids = np.array(self.automaton.encode(word), np.int32).tobytes()
            if len(word) < 64:
                self.seen[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` with a space put before it, as these models expect; empty for an empty text.

        A literal ``SPACE`` character is written in byte pieces, to stay apart from spaces.
        """
        if not text:
            return np.zeros(0, np.int32)
        made = []
        for part in (" " + text).split(SPACE):
            made.append(self.space)
            part = part.replace(" ", SPACE)
            made += map(self._word, WORD.findall(part) if self.by_word else [part])
        return np.frombuffer(b"".join(made[1:]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` made the ids from."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def tokenize(documents: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``piece_ids``, ``n_pieces`` and ``round_trip`` of every document.

    ``round_trip`` tells whether decoding the ids gave back the text. A null
    text has null ids, no pieces and a null ``round_trip``; an empty one has no ids.
    """
    made: list[Tokenizer] = []

    def encoded(content):
        if content is None:
            return None, 0, None
        if not made:                       # once in each task
            made.append(Tokenizer(pieces))
        ids = made[0].encode(content)
        return ids, len(ids), made[0].decode(ids) == content

    return per_text(documents, encoded, "piece_ids array<int>, n_pieces long, round_trip boolean", key, text)


ship_by_value(__name__)
