"""Finding secrets in texts: fixed patterns, and a conditional random field for the rest.

The patterns catch keys that are announced (``password=...``) or have a known
form. The field tags every word of a text as the begin of a secret, inside one or
outside, by its shape, the words around it and features of the whole file, so that
short passwords and keys in other surroundings are found as well.

There are no labelled secrets to learn from. The field is trained on passages around
the patterns' finds and on others, in which made-up keys, and made-up numbers and
names that are no keys, take the place of a word.

Most words are ordinary and are scored once, then looked up. Where a word is so
clearly outside that no neighbour could change it, the text is cut, and only the
stretches between such words are decoded.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from itertools import accumulate, chain, islice
from operator import add
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_by_value
from ..sources.workspace import Workspace
from .text_map import per_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ANNOUNCED = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "model")

#: A word, with the sign that makes it the name of what follows.
WORD = re.compile(r"""[\w+/-]+(?:["']?\x20?[=:]+)?""")
SIGN = " \"':"
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
OUT, BEGIN, INSIDE = 0, 1, 2
SIZE = 1 << 14        # features
#: First number of each field: bias, kinds of characters, length, switches between kinds, digits, vowels, different
#: characters, switches by length, kinds with both; what the word before says, and the one before that; numbers in the file.
FIRST = tuple(accumulate((1, 16, 11, 9, 6, 5, 13, 44, 704, 4, 4, 5), initial=0))
ROLES = (0, 9, 11, 13)
#: Small and capital letters, digits, and all other ASCII characters.
CLASSES = {i: "a" if chr(i).islower() else "A" if chr(i).isupper() else "9" if chr(i).isdigit() else "-" for i in range(128)}
WINDOW = 16           # words of a passage to learn from
REMEMBERED = 1 << 19  # words whose scores a task keeps, in some 150 MB

Span = tuple[int, int, int]     # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind; each is the whole match in code points."""
    found = []
    lowered = text.encode().lower()
    if any(word in lowered for word in ANNOUNCED):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def word_features(word: str) -> list[int]:
    """Features of a word, from ``ROLES`` on: of itself, for the next word, the one after that, and the one before.

    A shape's features have numbers of their own from ``FIRST`` on, words are hashed. The
    empty word stands before and after a text.
    """
    core = word.rstrip(SIGN + "=")
    size, name = len(core), core.lower()
    kinds, switches, digits, letters = 1, 0, 0, size
    if not (core == name and core.isalpha()):
        classes = re.sub("[^aA9-]", "a", core.translate(CLASSES))
        kinds = sum(1 << i for i, k in enumerate("aA9-") if k in classes)
        switches = sum(map(str.__ne__, classes, classes[1:])) - (classes[:2] == "Aa")
        digits = classes.count("9")
        letters = size - digits - classes.count("-")
    # Most letters beyond ASCII are vowels with accents.
    vowels = sum(map(name.count, "aeiouy")) + (0 if name.isascii() else size - len(name.encode("ascii", "ignore")))
    length, some = min(10, size // 4), max(1, size)
    values = (0, kinds, length, min(8, switches), 5 * digits // some, min(4, 4 * vowels // max(1, letters)),
              min(12, len(set(core)) // 2), 11 * min(3, 6 * switches // some) + length, 44 * kinds + 4 * length + min(3, switches))
    h = crc32(name.encode())
    said = 2 * name.endswith(NAMES) + (size < len(word) and (":" in word[size:] or "=" in word[size:]))
    least, room = FIRST[-1], SIZE - FIRST[-1]
    first, second, third = least + h % room, least + (h >> 8) % room, least + (h >> 16) % room
    return [*map(add, FIRST, values), FIRST[9] + said, first, FIRST[10] + said, second, third]


def file_feature(text: str) -> int:
    """Feature for the share of digits in a text."""
    share = sum(map(text.count, string.digits)) / max(1, len(text))
    return FIRST[11] + int(4 * share ** 0.5)


class Tagger:
    """Linear-chain conditional random field over three tags."""

    def __init__(self):
        self.emit = np.zeros((SIZE, 3))
        self.move = np.zeros((3, 3))
        self.move[OUT, INSIDE] = -1e9         # a secret starts with BEGIN

    def decode(self, emit: np.ndarray) -> list[int]:
        """The best tags for the scores of a stretch of words that follows an outside word, by Viterbi."""
        best, back = emit[0] + self.move[OUT], []
        for row in emit[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(0))
            best = ways.max(0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def tag(self, emit: np.ndarray) -> np.ndarray:
        """The best tags of a whole text.

        Making a word outside changes the moves next to it, and may turn an INSIDE
        behind it into a BEGIN. A word is surely outside if its score outweighs both.
        """
        allowed = self.move[self.move > -1e8]
        turned = np.append(np.maximum(emit[1:, INSIDE] - emit[1:, BEGIN], 0), 0)
        lead = emit[:, OUT] - emit[:, BEGIN:].max(1)
        open_ = np.flatnonzero(lead <= 3 * np.ptp(allowed) + turned)
        tags = np.zeros(len(emit), int)
        for stretch in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            # The word behind a stretch is outside, which all tags may move to at their own price.
            ahead = emit[stretch[0]:stretch[-1] + 2]
            if stretch[-1] + 1 < len(emit):
                ahead = ahead.copy()
                ahead[-1, BEGIN:] = -1e9
            tags[stretch] = self.decode(ahead)[:len(stretch)]
        return tags

    def gradient(self, emit: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed less expected tags of every word, and moves, of passages of equal length, by forward-backward."""
        n, every = emit.shape[1], np.arange(len(emit))
        ahead, behind = emit.copy(), np.zeros_like(emit)
        ahead[:, 0] += self.move[OUT]
        for i in range(1, n):
            ahead[:, i] += np.logaddexp.reduce(ahead[:, i - 1, :, None] + self.move, 1)
        for i in range(n - 2, -1, -1):
            behind[:, i] = np.logaddexp.reduce(self.move + (emit[:, i + 1] + behind[:, i + 1])[:, None], 2)
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        words, moves = -np.exp(ahead + behind - total[:, None, None]), np.zeros((3, 3))
        for i in range(n):
            words[every, i, tags[:, i]] += 1
            if i:
                np.add.at(moves, (tags[:, i - 1], tags[:, i]), 1)
                moves -= np.exp(ahead[:, i - 1, :, None] + self.move + (emit[:, i] + behind[:, i])[:, None]
                                - total[:, None, None]).sum(0)
        moves[OUT] += words[:, 0].sum(0)
        return words, moves

    def fit(self, features: np.ndarray, tags: np.ndarray, steps: int = 100, rate: float = 0.5, decay: float = 0.02) -> Tagger:
        """Gradient ascent on the log likelihood, less ``decay`` times the squared weights.

        ``features`` holds the same number of features for each word of each passage.
        """
        seen, seen_moves = np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)
        for _ in range(steps):
            words, moves = self.gradient(self.emit[features].sum(2), tags)
            slope = np.stack([np.bincount(features.ravel(), np.repeat(words[..., t].ravel(), features.shape[2]), SIZE)
                              for t in range(3)], 1) - decay * self.emit
            seen += slope ** 2
            self.emit += rate * slope / np.sqrt(seen)
            moves -= decay * np.where(self.move > -1e8, self.move, 0)
            seen_moves += moves ** 2
            self.move += rate * moves / np.sqrt(seen_moves)
        return self


class WordScores:
    """Tag scores of words, each worked out when it is first seen: its own, and those it gives to its neighbours."""

    def __init__(self, tagger: Tagger):
        self.tagger, self.rows, self.table = tagger, {}, np.zeros((0, 4, 3))

    def of_text(self, text: str, words: list[str]) -> np.ndarray:
        """Tag scores of every word of a text."""
        if len(self.rows) > REMEMBERED:
            self.rows = {}
        padded = ["", "", *words, ""]
        new = list(set(padded).difference(self.rows))
        if new:
            known = len(self.rows)
            while len(self.table) < known + len(new):
                self.table = np.concatenate([self.table, np.zeros((max(1024, len(self.table)), 4, 3))])
            features = np.fromiter(chain.from_iterable(map(word_features, new)), np.int64).reshape(len(new), -1)
            self.table[known:known + len(new)] = np.add.reduceat(self.tagger.emit[features], ROLES, 1)
            self.rows.update(zip(new, range(known, known + len(new))))
        at = np.fromiter(map(self.rows.__getitem__, padded), np.int64, len(padded))
        return (self.table[at[2:-1], 0] + self.table[at[1:-2], 1] + self.table[at[:-3], 2] + self.table[at[3:], 3]
                + self.tagger.emit[file_feature(text)])


def passages(text: str) -> list[dict]:
    """Passages of ``WINDOW`` words to learn from: one around each find of the patterns, and one from anywhere.

    Finds of digits alone are numbers rather than keys. A passage with a very long word is left out.
    """
    keys: list[tuple[int, int]] = []      # none overlap
    for s, e in sorted((ASSIGN.match(text, s).start(2) if k == 0 else s, e) for s, k, e in pattern_spans(text)):
        if keys and s < keys[-1][1]:
            keys[-1] = keys[-1][0], max(e, keys[-1][1])
        elif not text[s:e].isdigit():
            keys.append((s, e))
    made, numbers = [], file_feature(text)
    for place in (crc32(text.encode()) % max(1, len(text)), *(max(0, s - 40) for s, _ in keys)):
        # The first word may be cut, unless the text begins with it.
        found = list(islice(WORD.finditer(text, place), place > 0, WINDOW))
        near = keys[max(0, bisect_left(keys, (found[0].start(),)) - 1):bisect_left(keys, (found[-1].end(),))] if found else []
        words, tags = [] if place else [""] * (WINDOW // 2), [] if place else [OUT] * (WINDOW // 2)
        for m in found:
            key = next((s for s, e in near if s < m.end() and m.start() < e), None)
            words.append(m[0])
            tags.append(OUT if key is None else INSIDE if tags and tags[-1] and key < m.start() else BEGIN)
        words, tags = (words + [""] * WINDOW)[:WINDOW], (tags + [OUT] * WINDOW)[:WINDOW]
        if max(map(len, words)) <= 200:
            made.append({"found": any(tags), "numbers": numbers, "words": words, "tags": tags})
    return made


def made_up_key(rng: random.Random, announced: bool) -> str:
    """A random key. Without a name before it, only its shape can tell, so it is long and mixed."""
    small, capital, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    mixed = [small + digits, small + capital, small + capital + digits, capital + digits, "0123456789abcdef", small + capital + digits + "+/-_"]
    letters = rng.choice(mixed + [small] if announced else mixed)
    if announced and rng.random() < 0.3:
        return "".join(rng.choices(small, k=rng.randint(4, 8))) + "".join(rng.choices(digits, k=rng.randint(1, 4)))
    return "".join(rng.choices(letters, k=rng.randint(7, 40) if announced else rng.randint(14, 48)))


def made_up_name(rng: random.Random, words: list[str]) -> str:
    """Something with digits, capitals or symbols that is no key: a number, a date, a code or a compound of words."""
    digits = lambda least, most: "".join(rng.choices(string.digits, k=rng.randint(least, most)))
    one, other = (re.sub(r"[\W\d_]", "", rng.choice(words)) or "a" for _ in range(2))
    return rng.choice([
        digits(1, 20), "-".join(digits(2, 6) for _ in range(rng.randint(2, 4))), "/".join(digits(1, 4) for _ in range(3)),
        one + digits(1, 4), one.upper()[:3] + "-" + digits(2, 8), one.capitalize() + other.capitalize(),
        one + other, one + "-" + other, one + "_" + other, one + "/" + other, one.upper(), one.upper() + other.upper()])


def examples(rows: list[dict], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of all passages, and of copies in which something made up takes the place of some words."""
    rng, made = random.Random(seed), []
    for row in rows:
        words, tags = list(row["words"]), list(row["tags"])
        made.append((row["numbers"], words, tags))
        if row["found"] or not any(words):
            continue
        middle = WINDOW // 2
        for key in (True, False):
            changed, marked = words.copy(), tags.copy()
            announced = rng.random() < 0.5
            signed = announced and (key or rng.random() < 0.5)
            if announced:
                changed[middle - 1] = rng.choice(NAMES) + (rng.choice(["=", ":", " =", '":']) if signed else "")
            parts = rng.choice([1, 1, 1, 2, 3]) if key else 1
            for i in range(parts if key else 0):
                changed[middle + i], marked[middle + i] = made_up_key(rng, announced), INSIDE if i else BEGIN
            if not key and not signed:
                changed[middle] = made_up_name(rng, words)
            made.append((row["numbers"], changed, marked))
    features = []
    for numbers, words, _ in made:
        seen = [word_features(w) for w in ("", "", *words, "")]
        _, one, two, after = ROLES
        features.append([[*seen[i + 2][:one], *seen[i + 1][one:two], *seen[i][two:after], *seen[i + 3][after:], numbers]
                         for i in range(len(words))])
    return np.array(features), np.array([tags for _, _, tags in made])


def train(documents: DataFrame, key: str = "doc_id", text: str = "text", max_train: int = 2_000) -> Tagger:
    """Fit the tagger on different passages of all texts: ``max_train`` with a find, and as many without.

    They are chosen by a hash of their words, so that neither the order of rows nor copies matter.
    Without any passage all words are outside.
    """
    found = per_text(documents, lambda content: (passages(content or ""),),
                     "passages array<struct<found: boolean, numbers: int, words: array<string>, tags: array<int>>>", key, text)
    every = Workspace(documents.sparkSession, "secret-scan").save(
        found.select(F.explode("passages").alias("p")).select("p.*").distinct(), "passages")
    rows = [r.asDict() for hit in (True, False) for r in every.where(F.col("found") == hit).orderBy(
        F.xxhash64("words"), "numbers", "words").limit(max_train).collect()]
    tagger = Tagger()
    tagger.emit[0, OUT] = 1
    return tagger.fit(*examples(rows)) if rows else tagger


def apart(added: list[Span], found: list[Span]) -> list[Span]:
    """Those of ``added`` that touch none of ``found``; both are in order."""
    left, at, reach = [], 0, 0
    for start, kind, end in added:
        while at < len(found) and found[at][0] < end:
            reach = max(reach, found[at][2])
            at += 1
        if reach <= start:
            left.append((start, kind, end))
    return left


def find_secrets(documents: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``: an array of (kind, start, end, base) for every document, by start and kind.

    ``base`` marks spans of the fixed patterns. The tagger adds spans of kind
    ``model`` where they touch none of those. Positions are code points, the end
    exclusive. Null and empty texts have none.
    """
    scores = []       # made once by each task

    def scan(content):
        if not content:
            return ([],)
        if not scores:
            scores.append(WordScores(tagger))
        found, added = pattern_spans(content), []
        words = WORD.findall(content)
        tags = tagger.tag(scores[0].of_text(content, words)) if words else np.zeros(0)
        if tags.any():
            for m, tag in zip(WORD.finditer(content), tags):
                end = m.start() + len(m[0].rstrip(SIGN))
                if tag == BEGIN:
                    added.append((m.start(), 3, end))
                elif tag == INSIDE:
                    added[-1] = added[-1][0], 3, end
        return ([{"kind": KINDS[k], "start": s, "end": e, "base": k < 3} for s, k, e in sorted(found + apart(added, found))],)

    return per_text(documents, scan, "secrets array<struct<kind: string, start: long, end: long, base: boolean>>",
                    key, text)


ship_by_value(__name__)
