"""Brute-force reference implementations for jobs that iterate or solve equations.

A function named after a job returns that job's expected rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np


def find_connected_components(edges: Iterable[tuple]) -> dict[object, set]:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
