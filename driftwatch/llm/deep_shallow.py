"""Deep-shallow string sorting: multikey quicksort to a shallow depth, blind tries below it."""

from __future__ import annotations

SHALLOW = 12


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common prefix of two strings that agree in the first `known` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Orders strings that share a long prefix while comparing each with only one other in full.

    Inner nodes hold a depth and the branching bytes below it; a new string walks
    down by those bytes alone, is compared with the leaf it meets, and is hung in
    where the two part. Equal strings share a leaf.
    """

    def __init__(self, strings: list[bytes], first: int, known: int):
        self.strings, self.known = strings, known
        self.root: list | tuple = [first]  # a leaf is a list of string numbers, an inner node a tuple (depth, children)

    @staticmethod
    def _byte(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    def add(self, number: int) -> None:
        text, node = self.strings[number], self.root
        while isinstance(node, tuple):
            node = node[1].get(self._byte(text, node[0])) or next(iter(node[1].values()))
        other = self.strings[node[0]]
        depth = common_prefix(text, other, self.known)
        if depth == len(text) == len(other):
            node.append(number)
            return
        above, byte, node = None, 0, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, byte = node, self._byte(text, node[0])
            node = node[1][byte]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][self._byte(text, depth)] = [number]
            return
        split = (depth, {self._byte(other, depth): node, self._byte(text, depth): [number]})
        if above is None:
            self.root = split
        else:
            above[1][byte] = split

    def ordered(self) -> tuple[list[int], list[int]]:
        """String numbers in order and each one's common prefix with the one before it (0 for the first)."""
        order, shared = [], []
        stack = [(self.root, 0)]
        while stack:
            node, before = stack.pop()
            if isinstance(node, tuple):
                below = sorted(node[1].items())
                for i in range(len(below) - 1, -1, -1):
                    stack.append((below[i][1], node[0] if i else before))
            else:
                order += node
                shared += [before] + [len(self.strings[node[0]])] * (len(node) - 1)
        return order, shared


def sort_strings(strings: list[bytes], known: int = 0, shallow: int = SHALLOW) -> tuple[list[int], list[int]]:
    """Order of the strings and each one's longest common prefix with its predecessor.

    All strings agree in their first `known` bytes. Multikey quicksort splits them
    byte by byte for `shallow` bytes more; groups that still agree go to a blind trie.
    """
    order: list[int] = []
    shared: list[int] = []
    stack = [(list(range(len(strings))), known, 0)]
    while stack:
        group, depth, before = stack.pop()
        if len(group) == 1:
            order += group
            shared.append(before)
            continue
        if depth >= known + shallow:
            trie = BlindTrie(strings, group[0], depth)
            for number in group[1:]:
                trie.add(number)
            inner, prefixes = trie.ordered()
            order += inner
            shared += [before] + prefixes[1:]
            continue
        byte = BlindTrie._byte
        pivot = byte(strings[group[len(group) // 2]], depth)
        less = [i for i in group if byte(strings[i], depth) < pivot]
        same = [i for i in group if byte(strings[i], depth) == pivot]
        more = [i for i in group if byte(strings[i], depth) > pivot]
        # Later parts go on the stack first; each part after the first starts at this depth.
        parts = [(less, depth), (same, depth + 1 if pivot >= 0 else known + shallow), (more, depth)]
        parts = [p for p in parts if p[0]]
        for i in range(len(parts) - 1, -1, -1):
            stack.append((*parts[i], depth if i else before))
    return order, shared
