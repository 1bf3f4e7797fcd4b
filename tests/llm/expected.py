"""Plain-Python statements of what the corpus jobs return."""

import hashlib
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def kept_lines(docs, min_chars=40, min_docs=5):
    """doc_id -> (n_lines, n_dropped, text) for unique non-null ids."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[lower_ascii(line.strip(BLANKS))].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [lower_ascii(line.strip(BLANKS)) for line in lines]
        kept = [s for s, k in zip(lines, keys, strict=True) if len(k) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def simhash(text, n=3):
    words = WORD.findall(lower_ascii(text or ""))
    shingles = [" ".join(words[k : k + n]) for k in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicate_groups(docs, radius=3):
    """doc_id -> (fingerprint, smallest reachable doc_id)."""
    prints = {doc_id: simhash(text) for doc_id, text in docs}
    values = sorted(set(prints.values()))
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for k, a in enumerate(values):
        for b in values[:k]:
            if (a ^ b).bit_count() <= radius:
                parent[root(a)] = root(b)
    least = {}
    for doc_id in sorted(prints, reverse=True):
        least[root(prints[doc_id])] = doc_id
    return {doc_id: (v, least[root(v)]) for doc_id, v in prints.items()}


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    at = defaultdict(list)
    for k in range(len(words) - 4):
        at[tuple(words[k : k + 5])].append(k)
    covered = {k + n for starts in at.values() if len(starts) > 1 for k in starts for n in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered), failed


def targets(sizes, weights=(5, 2, 1), epochs=3):
    """source -> target, by capping and sharing out again until no target is above its cap."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_, out = sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > epochs * sizes[s]}
        if not above:
            out |= {s: left * weight[s] / total for s in open_}
            break
        for s in above:
            out[s] = epochs * sizes[s]
        left -= sum(out[s] for s in above)
        open_ -= above
    return out


def in_turn_order(rows):
    """conv_id -> [(turn, role, text)] with null turns first."""
    out = defaultdict(list)
    for conv_id, turn, role, text in rows:
        out[conv_id].append((turn, role, text))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, t in out.items()}


def opening_nodes(conversations):
    """All nodes of the trie of conv_id -> [(role, text)], as rows in the order of ``prefix_tree``'s columns."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved, out = {}, {}, []
    for opening in sorted(members, key=len, reverse=True):
        below = children[opening]
        leaves[opening] = sum(leaves[o] for o in below) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        saved[opening] = own + sum(saved[o] for o in below)
        ends = ",".join(str(c) for c in sorted(members[opening]) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        out.append((min(members[opening]), len(opening), parent, len(members[opening]), len(below), leaves[opening], saved[opening], sha(ends)))
    return out


ROLES = {"": "us", "s": "u", "u": "a", "a": "u"}


def repaired_conversation(turns):
    """(blank, duplicate, truncated, illegal, cost, audit, hash of the mended turns) of [(role, text)], by trying all states in turn."""
    faults, seen = [], set()
    for role, text in turns:
        words = text.strip(BLANKS)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    best = {"": (0, "", ())}  # by the last role's letter: the cheapest, then first by letters
    for role_text, fault in [*zip(turns, faults, strict=True), (None, "")]:
        for _ in range(2):  # up to two insertions before the next turn
            for state, (cost, audit, out) in list(best.items()):
                new = "a" if state == "u" else "u"
                way = (cost + 5, audit + "I", (*out, ("assistant" if new == "a" else "user") + ":"))
                best[new] = min(best.get(new, way), way)
        if role_text is None:
            break
        role, text = role_text
        after = {}
        for state, (cost, audit, out) in best.items():
            ways = [(state, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                stays = 5 * (fault == "truncated")
                if role[:1] and role[:1] in ROLES[state]:
                    ways.append((role[:1], (cost + stays, audit + "K", (*out, f"{role}:{text}"))))
                new = "a" if state == "u" else "u"
                ways.append((new, (cost + 1 + stays, audit + "R", (*out, ("assistant:" if new == "a" else "user:") + text))))
            for new, way in ways:
                after[new] = min(after.get(new, way), way)
        best = after
    cost, audit, out = min(best[s] for s in ("", "a") if s in best)
    return faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, sha("\n".join(out))


def similar_documents(docs, n=3, percent=90):
    """doc_id -> (number of different shingles, smallest reachable doc_id), comparing every pair of different sets."""
    sets = {}
    for doc_id, text in docs:
        words = WORD.findall(lower_ascii(text or ""))
        sets[doc_id] = frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()
    least = {}
    for doc_id in sorted(sets, reverse=True):
        least[sets[doc_id]] = doc_id
    owner = {s: s for s in least}

    def root(s):
        while owner[s] is not s:
            s = owner[s]
        return s

    order = sorted((s for s in least if s), key=len)
    for k, a in enumerate(order):
        for b in order[k + 1 :]:
            if 100 * len(a) < percent * len(b):
                break
            if 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(a), root(b)), key=least.get)
                owner[y] = x
    return {doc_id: (len(s), least[root(s)] if s else doc_id) for doc_id, s in sets.items()}
