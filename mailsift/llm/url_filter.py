"""Blocking and allowing URLs by host and path.

The rules form one trie: host labels from the last to the first, then pieces of
the path, each with its closing slash. A URL walks down it once and the deepest
rule on its way decides. Rules are a written policy, given as a list; the trie
travels to the executors with the function that uses it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ..session import ship_by_value
from .text_map import per_text

PIECES = re.compile(r"[^/]*/|[^/]+")
RULE, STARTS = 0, 1     # keys of a node beside its labels and pieces, which are never numbers


def lower_ascii(text: str) -> str:
    return text if text.islower() else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return lower_ascii(host), re.match(r"[^?#]*", rest[len(host):])[0]


class RuleTrie:
    """Rules such as ``("block", "example.com/de/")``: a host with its subdomains, and a path's start.

    The longest rule that fits wins; of equal rules, block wins.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in sorted(rules, reverse=True):     # block comes last and stays
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(lower_ascii(host).split(".")):
                node = node.setdefault(("host", label), {})
            *whole, last = PIECES.findall(slash + path) or [""]
            for piece in whole:
                node = node.setdefault(piece, {})
            if last.endswith("/"):
                node.setdefault(last, {})[RULE] = verdict, rule
            else:                                             # ends inside a piece: fits its start
                node.setdefault(STARTS, {})[last] = verdict, rule

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the longest rule that fits, or None."""
        best, node = None, self.root
        pieces = PIECES.findall(path) or [""]
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._path(node, pieces) or best           # a longer host outranks any path
        return best

    @staticmethod
    def _path(node: dict, pieces: list[str]) -> tuple[str, str] | None:
        best = None
        for piece in pieces:
            fits = [s for s in node.get(STARTS, ()) if piece.startswith(s)]
            if fits:
                best = node[STARTS][max(fits, key=len)]
            node = node.get(piece)
            if node is None:
                return best
            best = node.get(RULE, best)
        return node.get(STARTS, {}).get("", best)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of every URL.

    URLs that no rule fits, null ones among them, get the verdict ``default``.
    """
    trie = RuleTrie(rules)

    def judged(text):
        host, path = split_url(text)
        verdict, rule = trie.find(host, path) or (default, None)
        return host, path, rule, verdict

    return per_text(pages, judged, "host string, path string, rule string, verdict string", key, url)


ship_by_value(__name__)
