"""Working through sorted partitions, one run of equal keys after another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from daymark.plans.warehouse import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions at which a new combination of ``keys`` begins in a frame sorted by them."""
    changed = np.zeros(len(frame), dtype=bool)
    changed[:1] = True
    for key in keys:
        values = frame[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def whole_runs(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroups the batches of a sorted partition so that no run of equal keys is cut.

    Holds one batch and the run that reaches over its end.
    """
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = run_starts(batch, keys)[-1]
        same = held and all(held[-1][k].iloc[-1] == batch[k].iloc[0] for k in keys)
        if last == 0 and (same or not held):
            held.append(batch)
            continue
        yield pd.concat([*held, batch.iloc[:last]], ignore_index=True)
        held = [batch.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def local_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merges linked positions: each gets the smallest position it can reach.

    ``roots`` holds what earlier links gave (at first each position itself).
    """
    roots = roots.copy()
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        low = np.minimum(a, b)
        np.minimum.at(roots, np.maximum(a, b), low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
