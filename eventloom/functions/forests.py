"""Array-based union-find, used to prune redundant edges locally within a task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def united(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` (shape 2 x N) into the current ``roots`` and return the lowest node in each node's component."""
    while (roots[edges[0]] != roots[edges[1]]).any():
        edge_roots, roots = roots[edges], roots.copy()
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
