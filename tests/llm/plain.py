"""Plain, slow versions of what the corpus operators compute, to compare them with."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def near_duplicates(docs, size, percent):
    """{doc_id: (number of shingles, smallest doc_id that links lead to)} of (doc_id, text) rows."""
    sets = {d: shingles(t, size) for d, t in docs}
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    by_shingle = defaultdict(list)
    for d in sorted(sets):
        common = Counter(other for s in sets[d] for other in by_shingle[s])
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[other]) - n):
                a, b = find(d), find(other)
                group[max(a, b)] = min(a, b)
        for s in sets[d]:
            by_shingle[s].append(d)
    return {d: (len(sets[d]), find(d)) for d in sets}


def text_counts(text):
    """(words, characters in words, symbols, repeated lines, words in repeated three-word windows)."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def secrets(text):
    """Spans of the basic kinds of secret, by start."""
    patterns = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    found = [
        (m.start(), i, kind, m.end())
        for i, (kind, p) in enumerate(patterns.items())
        for m in re.finditer(p, text or "", re.ASCII)
        if len(m[1]) >= least[kind]
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def without_repeats(texts, least):
    """(bytes, removed bytes, removed runs, SHA-256 of the rest) of each text."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if seen[t[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_tree(leaves, fanout=8):
    """The root of a tree over `leaves`, and for each the (before, after) siblings of every level."""
    nodes, paths = list(leaves), [[] for _ in leaves]
    width = 1
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            at = i // width
            run = at - at % fanout
            path.append((nodes[run:at], nodes[at + 1 : run + fanout]))
        nodes = [sha256(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        width *= fanout
    return nodes[0], paths


def features(text, longest, buckets):
    """Buckets of a text's runs of up to `longest` words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def resample(docs, target, percent, seed, longest, buckets, least_words):
    """(doc_id, words, features, weight, score, rank) of each (doc_id, text)."""
    measured = [(d, *features(t, longest, buckets)) for d, t in docs]
    corpus, wanted = Counter(b for *_, f in measured for b in f), Counter(b for t in target for b in features(t, longest, buckets)[1])
    total, total_wanted = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    out = []
    for d, n, found in measured:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((corpus[b] + 1) * total_wanted))) for b in found)
        u = (int(sha256(f"{seed}:{'' if d is None else d}")[:8], 16) + 0.5) / 2**32
        out.append((d, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    fit = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    take = len(fit) * percent // 100
    ranked = [(*r, i + 1 if i < take else None) for i, r in enumerate(fit)]
    return ranked + [(*r, None) for r in out if r[1] < least_words]


def source_targets(words, weights, limit):
    """Words wanted of each source, for sources with these numbers of words and weights."""
    target, open_ = {}, dict(zip(words, weights))
    left = sum(words.values())
    while open_:
        level = left / sum(open_.values())
        over = [s for s in open_ if words[s] * limit <= level * open_[s]]
        if not over:
            return target | {s: level * w for s, w in open_.items()}
        for s in over:
            target[s] = words[s] * limit
            left -= target[s]
            del open_[s]
    return target
