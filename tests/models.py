"""Plain-Python models of the library's semantics, for brute-force comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction

WS = "[ \t\n\x0b\f\r]"
SEP = '[ \t\n\x0b\f\r.,"?!]'


def tokens(text):
    if text is None:
        return []
    body = re.sub(SEP + r"+\Z", "", text)
    if body == "":
        return []
    return [re.sub(r"[^A-Za-z-]", "", p) for p in re.split(SEP + "+", body)]


def name_words(name):
    if name is None:
        return None
    trimmed = re.sub(r"\A" + WS + "+|" + WS + r"+\Z", "", name)
    if trimmed == "":
        return None
    return re.split(WS + "+", trimmed)


def lexicon(entries):
    """entries: raw names of one book -> (full names {words tuple: name}, aliases {alias: sorted candidates})."""
    names = {}
    for e in entries:
        w = name_words(e)
        if w is not None:
            names[" ".join(w)] = tuple(w)
    multi_words = {x for w in names.values() if len(w) > 1 for x in w}
    aliases = {n for n, w in names.items() if len(w) == 1 and n in multi_words}
    full = {n: w for n, w in names.items() if n not in aliases}
    candidates = {a: sorted(n for n, w in full.items() if a in w) for a in aliases}
    return full, candidates


def mentions(text, entries):
    """Counter of credited full names in one paragraph."""
    full, candidates = lexicon(entries)
    by_words = {w: n for n, w in full.items() if len(w) <= 3}
    toks = tokens(text)
    credits, pending = [], []
    i = 0
    while i < len(toks):
        for k in (3, 2, 1):
            if i + k <= len(toks) and tuple(toks[i : i + k]) in by_words:
                credits.append(by_words[tuple(toks[i : i + k])])
                i += k
                break
        else:
            c = candidates.get(toks[i])
            if c is not None:
                if len(c) == 1:
                    credits.append(c[0])
                else:
                    pending.append(c)
            i += 1
    present = set(credits)
    for c in pending:
        hit = [x for x in c if x in present]
        if len(hit) == 1:
            credits.append(hit[0])
    return Counter(credits)


def pair_counts(paragraph_mentions):
    """Iterable of Counters -> {(a, b): 2 * sum n(a) n(b)}."""
    out = defaultdict(int)
    for m in paragraph_mentions:
        for a, na in m.items():
            for b, nb in m.items():
                if a != b:
                    out[(a, b)] += 2 * na * nb
    return dict(out)


def weights(counts):
    totals = defaultdict(int)
    for (a, _), c in counts.items():
        totals[a] += c
    return {(a, b): c / totals[a] for (a, b), c in counts.items()}


def pagerank(edges, vertices, rounds, damping=0.85, start=None):
    n = len(vertices)
    r = dict(start) if start is not None else {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        got = defaultdict(float)
        for (u, v), w in edges.items():
            got[v] += r.get(u, 0.0) * w
        r = {v: 0.15 / n + damping * got[v] for v in vertices}
    return r


def label_propagation(edges, vertices, rounds, start=None):
    """edges: {(u, v): weight} with exact weights (int or Fraction)."""
    labels = dict(start) if start is not None else {v: v for v in vertices}
    for _ in range(rounds):
        votes = defaultdict(lambda: defaultdict(Fraction))
        for (u, v), w in edges.items():
            votes[u][labels[v]] += Fraction(w)
        new = dict(labels)
        for u, s in votes.items():
            best = max(s.values())
            new[u] = min(lab for lab, x in s.items() if x == best)
        labels = new
    return labels
