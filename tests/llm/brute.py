"""The corpus jobs' rules restated row by row in plain Python, without their methods."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_counts(text):
    w, text = words(text), text or ""
    runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = text.split("\n")
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(words(x)) and x in lines[:i] for i, x in enumerate(lines)), len(covered))


def near_groups(docs, size, similarity):
    """{doc_id: (set size, component)} by comparing every pair of sets."""
    sets = {}
    for i, text in docs:
        w = words((text or "").translate(UPPER))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= similarity * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= similarity * (len(x) + len(y) - both):
                    p, q = root(a), root(b)
                    parent[max(p, q)] = min(p, q)
    return {i: (len(sets[i]), root(i)) for i in ids}


def benchmark_hits(docs, items, size):
    """{doc_id: (words, hit words, sorted ids of found items)}."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for i, text in items:
        w = re.findall(pattern, (text or "").translate(UPPER))
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[k:k + size])].add(i)
    made = {}
    for i, text in docs:
        w = re.findall(pattern, (text or "").translate(UPPER))
        hit, found = set(), set()
        for length in {len(x) for x in windows}:
            for k in range(len(w) - length + 1):
                if (x := tuple(w[k:k + length])) in windows:
                    hit |= set(range(k, k + length))
                    found |= windows[x]
        made[i] = len(w), len(hit), sorted(str(x) for x in found if x is not None)
    return made


def kept_lines(docs, least_chars=40, least_documents=5):
    """{doc_id: (lines, dropped lines, remaining text)}."""
    key = lambda line: line.strip(SPACE).translate(UPPER)
    owners = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    made = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < least_chars or len(owners[key(x)]) < least_documents
                or i == max(owners[key(x)])]
        made[i] = len(lines), len(lines) - len(keep), "\n".join(keep)
    return made


def removed_bytes(docs, length):
    """{doc_id: (bytes, removed, runs, remaining bytes)} by counting every string."""
    data = [(i, (text or "").encode()) for i, text in docs]
    count = Counter(d[k:k + length] for _, d in data for k in range(len(d) - length + 1))
    made = {}
    for i, d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if count[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        made[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                   bytes(b for b, g in zip(d, gone) if not g))
    return made


def url_verdict(url, rules, default="allow"):
    """(host, path, rule, verdict) by trying every rule."""
    url = url or ""
    if "://" not in url:
        return "", "", None, default
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.DOTALL).groups()
    host, best = host.translate(UPPER), None
    for verdict, rule in rules:
        at, start = rule.split("/", 1)
        if (host == at or host.endswith("." + at)) and path.startswith("/" + start):
            if best is None or len(rule) > len(best[0]):
                best = rule, verdict
    return (host, path, *(best or (None, default)))


def base_secrets(text):
    """Spans of the three fixed patterns as kind:start:end."""
    kinds = [
        ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [x for _, _, x in sorted(found)]


def spelling_variants(texts):
    """Sorted (word, form, root, n, near words, n of form) by comparing words letter by letter."""
    count = Counter(w.translate(UPPER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near, one_less = defaultdict(set), defaultdict(set)
    for w in count:
        for k in range(len(w) if len(w) < 1000 else 0):
            less = w[:k] + w[k + 1:]
            one_less[k, less].add(w)
            if less in count:
                near[w].add(less)
                near[less].add(w)
    for alike in one_less.values():
        for w in alike:
            near[w] |= alike - {w}
    form = {w: min(near[w], key=lambda x: (-count[x], x), default=None) for w in count}
    form = {w: f if f and count[f] >= 2 * count[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()), key=lambda r: r[0])


def mix_targets(sizes, weights, most):
    """{source: target}: shares by weight, cut at ``most`` times the size, the excess dealt out again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        whole = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / whole
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = float(most * sizes[s])
                open_.remove(s)
    return target


def periodic_runs(w, least_words=6, least_repeats=4):
    """Sorted (start, length, period) of all runs by trying every period."""
    runs = {}
    for period in range(1, len(w) // least_repeats + 1):
        start = 0
        while start + period < len(w):
            end = start
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_repeats * period):
                runs.setdefault((start, length), period)        # smaller periods come first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def collapsed(text):
    """Runs, and the words outside their repeats."""
    w = words(text)
    runs = periodic_runs(w)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, None if text is None else " ".join(x for i, x in enumerate(w) if i not in gone)
