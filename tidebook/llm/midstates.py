"""SHA-256 Merkle tree primitives whose parent nodes cache the hash midstate before each child.

A digest is 64 hex characters, exactly one SHA-256 block, so the midstate before a slot covers all children to its
left. To recompute a parent with one child replaced, a copy of that midstate is updated with the replacement and
the right siblings. The left siblings are never rehashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

DIGEST_CHARS = 64


class ParentNode:
    """An internal node, built from the concatenated digests of its ``children``."""

    def __init__(self, children: bytes) -> None:
        self.children = children
        self._states = []
        state = hashlib.sha256()
        for start in range(0, len(children), DIGEST_CHARS):
            self._states.append(state.copy())
            state.update(children[start : start + DIGEST_CHARS])
        self.digest = state.hexdigest().encode()

    def digest_with(self, slot: int, replacement: bytes) -> bytes:
        state = self._states[slot].copy()
        state.update(replacement + self.children[(slot + 1) * DIGEST_CHARS :])
        return state.hexdigest().encode()

    def siblings_of(self, slot: int) -> bytes:
        return (
            self.children[: slot * DIGEST_CHARS]
            + self.children[(slot + 1) * DIGEST_CHARS :]
        )


# A parent node and the slot (index) of its child on the Merkle path.
ProofStep = tuple[ParentNode, int]


class Subtree:
    """A Merkle subtree over consecutive ``nodes``, with at least ``min_levels`` parent levels and root ``top``."""

    def __init__(self, nodes: bytes, fan_out: int, min_levels: int = 0) -> None:
        self._fan_out = fan_out
        self._levels: list[list[ParentNode]] = []
        stride = fan_out * DIGEST_CHARS
        while len(nodes) > DIGEST_CHARS or len(self._levels) < min_levels:
            self._levels.append(
                [
                    ParentNode(nodes[start : start + stride])
                    for start in range(0, len(nodes), stride)
                ]
            )
            nodes = b"".join(parent.digest for parent in self._levels[-1])
        self.top = nodes

    def path(self, index: int) -> list[ProofStep]:
        """Return the Merkle path from the node at ``index`` to the subtree root."""
        steps = []
        for level in self._levels:
            index, slot = divmod(index, self._fan_out)
            steps.append((level[index], slot))
        return steps


def fold(digest: bytes, path: Iterable[ProofStep]) -> bytes:
    """Recompute the root of a Merkle path, starting from ``digest``."""
    for parent, slot in path:
        digest = parent.digest_with(slot, digest)
    return digest


def siblings(path: Iterable[ProofStep]) -> bytes:
    """Concatenate the sibling digests along a path, level by level and from left to right."""
    return b"".join([parent.siblings_of(slot) for parent, slot in path])
