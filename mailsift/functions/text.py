"""Sentences, tokens and kept tokens, as array columns inside each row.

Rules:

* Sentences: in the text, each space directly after ``.``, ``!`` or ``?``
  becomes a line break; split on line breaks, trim, drop empty pieces.
* Tokens: the sentence lower-cased, then the matches of TOKEN_PATTERN in
  order (letter runs, digit runs, or any single other non-space character).
* Kept: a token with two or more letters that is not a stop word. Kept tokens
  are the nodes of TextRank's word graph.

Everything stays in arrays inside the row (``transform``/``filter``), so the
functions are row-local: no explode, no shuffle, same code for streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter runs | digit runs | any other single character except the space.
TOKEN_PATTERN = r"\p{L}+|\p{N}+|[^\p{L}\p{N} ]"
KEEPABLE_PATTERN = r"^\p{L}{2,}$"
# The letter runs among the tokens that have two letters or more.
WORD_PATTERN = r"\p{L}{2,}"


def sentences(text: Column) -> Column:
    """array<string> of trimmed, non-empty sentences (null for null text)."""
    broken = F.regexp_replace(text, r"([.!?]) ", "$1\n")
    return F.filter(F.transform(F.split(broken, "\n"), lambda s: F.trim(s)), lambda s: s != "")


def tokenize(text: Column) -> Column:
    """array<string> of tokens of already lower-cased text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def sentence_tokens(sents: Column) -> Column:
    """array<array<string>>: the tokens of each sentence."""
    return F.transform(sents, lambda s: tokenize(F.lower(s)))


def stop_array(stop_words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in stop_words]).cast("array<string>")


def is_kept(token: Column, stops: Column) -> Column:
    return token.rlike(KEEPABLE_PATTERN) & ~F.array_contains(stops, token)


def kept_words(text: Column, stop_words: list[str]) -> Column:
    """array<string>: the kept tokens of ``text`` in order, repeats included."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return F.filter(words, lambda w: ~w.isin(stop_words))


def kept_flags(sent_toks: Column, stop_words: list[str]) -> Column:
    """array<array<boolean>> parallel to ``sentence_tokens``."""
    stops = stop_array(stop_words)
    return F.transform(sent_toks, lambda ts: F.transform(ts, lambda t: is_kept(t, stops)))
