"""A compressed radix (Patricia) trie of byte strings."""

from collections.abc import Iterator

import numpy as np


class RadixTrie[Value]:
    """A trie node and its subtree. A terminal node marks the end of a key and stores its value."""

    __slots__ = ("_children", "_label", "_value")

    def __init__(self, label: bytes = b"") -> None:
        self._label = label
        self._children: dict[int, RadixTrie[Value]] = {}
        self._value: Value | None = None

    def setdefault(self, key: bytes, value: Value) -> Value:
        """Return the value for ``key``, inserting ``value`` if it is absent. Keys are compared byte for byte."""
        node, depth = self, 0
        while depth < len(key):
            child = node._children.get(key[depth])
            if child is None:
                child = node._children[key[depth]] = RadixTrie(key[depth:])
            elif not key.startswith(child._label, depth):
                child = node._children[key[depth]] = child._forked(
                    key[depth : depth + len(child._label)]
                )
            node, depth = child, depth + len(child._label)
        if node._value is None:
            node._value = value
        return node._value

    def items(self) -> Iterator[tuple[bytes, Value]]:
        """Yield all key-value pairs."""
        stack = [(b"", self)]
        while stack:
            path, node = stack.pop()
            path += node._label
            if node._value is not None:
                yield path, node._value
            stack.extend((path, child) for child in node._children.values())

    def _forked(self, other: bytes) -> "RadixTrie[Value]":
        """Split the label after its common prefix with ``other`` and return the new parent node.

        ``other`` must be no longer than the label.
        """
        mismatches = np.frombuffer(self._label, np.uint8, len(other)) != np.frombuffer(
            other, np.uint8
        )
        prefix_length = int(mismatches.argmax()) if mismatches.any() else len(other)
        parent, self._label = (
            RadixTrie(self._label[:prefix_length]),
            self._label[prefix_length:],
        )
        parent._children[self._label[0]] = self
        return parent
