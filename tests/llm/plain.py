"""Plain Python versions of what the text operators promise, for tests."""
import hashlib
import math
import re
from collections import Counter, defaultdict


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def ranking(docs, items, k=10):
    """(item, rank, doc, score) for (id, text) pairs of documents and items."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(doc, Counter(term.findall(lower(text)))) for doc, text in docs]
    size, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    spread, rows = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        found = []
        for doc, c in counts:
            damping = 10 + 90 * c.total() * size // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                        for t in set(term.findall(lower(text))) & c.keys())
            found += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def divergence(docs, min_docs=3, top=200):
    """(lang, source, part, item, value, rank) for (text, lang, source) rows."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    spread, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = term.findall(lower(text))
        spread[lang or ""].update(set(words))
        groups[lang or "", source or ""].update(words)

    def ranked(lang, source, part, values, last=None):
        order = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:last]
        return [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]

    def differ(p, q):
        return (p - q) ** 2 // q

    rows = []
    for lang in spread:
        kept = [w for w, n in spread[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        own = {s: shares(c) for (l, s), c in groups.items() if l == lang}
        whole = shares(sum((c for (l, _), c in groups.items() if l == lang), Counter()))
        for source, p in own.items():
            rows += ranked(lang, source, "pair", [(o, sum(differ(p[w], q[w]) for w in kept)) for o, q in own.items() if o != source])
            rows += ranked(lang, source, "term", [(w, differ(p[w], whole[w])) for w in kept if groups[lang, source][w] and p[w] > whole[w]], top)
    return sorted(rows)
