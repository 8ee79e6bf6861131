"""An array-backed trie over code points, with vectorised traversal for batches of words."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import expand_ranges, lengths_to_offsets, parent_indices
from nightledger.llm.texts import Texts

NONE = -1

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Trie:
    """Node 0 is the root, and edge ``i`` leads to node ``i + 1``. Edges are sorted by parent."""

    edges: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[str, int]) -> Trie:
        prefixes = {key[:end] for key in entries for end in range(1, len(key) + 1)}
        nodes, edges = {"": 0}, []
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            nodes[prefix] = len(nodes)
            edges.append(nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1]))
        values = np.array([entries.get(prefix, NONE) for prefix in nodes], np.int32)
        return cls(pd.Index(edges, dtype=np.int64), values)

    def step(
        self, nodes: np.ndarray, chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by its character. Return the matched input indices and child nodes."""
        edges = self.edges.get_indexer(nodes << _CODE_POINT_BITS | chars)
        matched = np.flatnonzero(edges >= 0)
        return matched, edges[matched] + 1

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent's index in ``nodes`` and the child node for every outgoing edge."""
        degrees = np.bincount(
            self.edges.to_numpy() >> _CODE_POINT_BITS, minlength=len(self.values)
        )
        return parent_indices(degrees[nodes]), expand_ranges(
            lengths_to_offsets(degrees)[nodes] + 1, degrees[nodes]
        )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of valid, non-null strings."""
    joined = Texts.of(strings).data.tobytes().decode()
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return chars, lengths_to_offsets(pc.utf8_length(strings).to_numpy())
