"""Plain Python versions of the tree-building operators, for small inputs."""

from __future__ import annotations

import hashlib
import re


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def climb(hashes):
    """The top of a Merkle tree, and for each leaf its siblings (before, after) level by level."""
    paths = [[] for _ in hashes]
    under = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        above, held = [], []
        for at in range(0, len(hashes), 8):
            run = hashes[at : at + 8]
            for i in range(len(run)):
                for one in under[at + i]:
                    paths[one].append((run[:i], run[i + 1 :]))
            above.append(digest(*run))
            held.append([one for some in under[at : at + 8] for one in some])
        hashes, under = above, held
    return hashes[0], paths


def trie(conversations):
    """Rows of the prefix trie of {conv_id: [(role, text), ...]}."""
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        found = [totals(child) for child in children.get(node, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = sum(a for a, _ in found) or 1, sum(b for _, b in found) + (len(members[node]) - 1) * words
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children.get(node, [])),
            leaves, saved, digest(",".join(map(str, sorted(ends.get(node, []))))),
        ))
        return leaves, saved

    rows = []
    if members:
        totals(())
    return sorted(rows, key=lambda row: row[:2])
