"""Plain-Python statements of the text rules, used to check the Spark jobs."""

from __future__ import annotations

import json

import regex

TOKEN = regex.compile(r"\p{L}+|\p{N}+|[^\p{L}\p{N} ]")
KEEPABLE = regex.compile(r"^\p{L}{2,}$")


def parse_body(document: str):
    try:
        obj = json.loads(document)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    body = obj.get("message")
    return body if isinstance(body, str) else (None if body is None else json.dumps(body))


def sentences(text: str) -> list[str]:
    broken = regex.sub(r"([.!?]) ", "\\1\n", text)
    return [s.strip(" ") for s in broken.split("\n") if s.strip(" ")]


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def kept(tok: str, stops: set[str]) -> bool:
    return bool(KEEPABLE.match(tok)) and tok not in stops


def pagerank(seqs: list[list[str]], iterations: int = 20, d: float = 0.85) -> dict[str, float]:
    nodes = sorted({t for s in seqs for t in s})
    n = len(nodes)
    if not n:
        return {}
    w: dict[tuple[str, str], float] = {}
    for s in seqs:
        for i in range(len(s)):
            for j in range(i + 1, min(i + 4, len(s))):
                if s[i] != s[j]:
                    for a, b in ((s[i], s[j]), (s[j], s[i])):
                        w[(a, b)] = w.get((a, b), 0.0) + 1.0
    out = {v: 0.0 for v in nodes}
    for (a, _), x in w.items():
        out[a] += x
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iterations):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (a, b), x in w.items():
            nxt[b] += d * r[a] * x / out[a]
        r = nxt
    return r


def top_phrases(text: str, stops: set[str], k: int = 2):
    sents = sentences(text)
    toks = [tokens(s) for s in sents]
    ranks = pagerank([[t for t in ts if kept(t, stops)] for ts in toks])
    if not ranks:
        return [], sents
    pieces_by_sent = []
    for ts in toks:
        pieces, run = [], []
        for t in ts + [None]:
            if t is not None and kept(t, stops):
                run.append(t)
            else:
                pieces += [" ".join(run[i:i + 3]) for i in range(0, len(run), 3)]
                run = []
        pieces_by_sent.append(pieces)
    scores = {}
    for ps in pieces_by_sent:
        for p in ps:
            scores[p] = round(sum(ranks[w] for w in p.split(" ")), 9)
    top = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    best = sorted(range(len(sents)), key=lambda i: (-sum(s for p, s in top if p in pieces_by_sent[i]), i))
    return top, [sents[i] for i in best]


def summary(text: str, stops: set[str]) -> str:
    top, ordered = top_phrases(text, stops)
    return "".join(ordered[:2])


def lexicon_scores(text: str, words: dict, intens: dict, negs: set) -> tuple[float, float]:
    toks = TOKEN.findall(text.lower().replace("n't", " not"))
    hits = []
    for i, t in enumerate(toks):
        if t not in words:
            continue
        p, s = words[t]
        prev1 = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        if prev1 in intens:
            p, s = p * intens[prev1], s * intens[prev1]
        p, s = max(-1.0, min(1.0, p)), max(0.0, min(1.0, s))
        if prev1 in negs or (prev1 in intens and prev2 in negs):
            p *= -0.5
        hits.append((p, s))
    if not hits:
        return 0.0, 0.0
    return sum(h[0] for h in hits) / len(hits), sum(h[1] for h in hits) / len(hits)
