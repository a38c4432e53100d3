"""Plain-Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in WHITE_SPACE.split(text or "") if w]


def kept_after_repeats(docs, length):
    """Per doc_id: bytes, removed bytes, removed runs and digest of the rest, for (doc_id, text) with distinct ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            window = raw[start : start + length]
            if window in seen:
                covered[start : start + length] = True
            seen.add(window)
        runs = int((np.diff(np.concatenate(([0], covered.astype(int)))) == 1).sum())
        rest = np.frombuffer(raw, np.uint8)[~covered].tobytes()
        out[doc_id] = (len(raw), int(covered.sum()), runs, hashlib.sha256(rest).hexdigest())
    return out


def fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = words(lower)
    shingles = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(keys, linked):
    """Smallest key reachable from each key."""
    root = {k: k for k in keys}
    while True:
        before = dict(root)
        for a in keys:
            for b in keys:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            return root


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    own = words(text)
    windows = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
    times, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(k, k + 8))
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
