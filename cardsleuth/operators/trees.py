"""Growing classification trees level by level, on rows with indicator slots and numbers.

Every node of a level is split in one pass over the rows. A row is held as the few slots that it has, not as
one number for every slot, so trees cost the same for columns with few values and with very many.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAST_GAIN = 1e-7  # smaller gains are rounding errors
TABLE_SIZE = 20_000_000  # numbers that may be looked up in a table instead of searched


@dataclass
class TrainingRows:
    """``slots`` of each row's indicators (``n_slots``: none), ``bins`` of its numbers between the ``cuts``, and its label."""

    slots: np.ndarray
    bins: np.ndarray
    cuts: list[np.ndarray]
    label: np.ndarray
    n_slots: int

    @classmethod
    def read(cls, vectors: pa.StructArray, label: np.ndarray, n_numbers: int, max_bins: int) -> "TrainingRows":
        """Rows of Spark ML vectors, sparse or dense, whose last ``n_numbers`` slots are numbers and the others indicators."""
        indices, values = vectors.field("indices"), vectors.field("values")
        lengths = pc.list_value_length(values).to_numpy()
        row = np.repeat(np.arange(len(values)), lengths)
        slot = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        is_sparse = vectors.field("type").to_numpy() == 0
        size = int(vectors.field("size")[int(is_sparse.argmax())].as_py() if is_sparse.any() else lengths[0])
        slot[is_sparse[row]] = indices.flatten().to_numpy()
        value, n_text = values.flatten().to_numpy(), size - n_numbers

        numbers, is_number = np.zeros((len(values), n_numbers)), slot >= n_text
        numbers[row[is_number], slot[is_number] - n_text] = value[is_number]
        is_text = ~is_number & (value != 0)
        row, slot = row[is_text], slot[is_text]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        slots = np.full((len(values), nth.max(initial=0) + 1), size, np.int32)
        slots[row, nth] = slot
        # The same trees grow whatever order the rows arrive in.
        order = np.lexsort([label, *slots.T, *numbers.T])
        numbers = numbers[order]
        cuts = [cut_points(column, max_bins) for column in numbers.T]
        bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, numbers.T)], axis=1).astype(np.int32)
        return cls(slots[order], bins, cuts, label[order], size)


def cut_points(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Limits between neighbouring values: all of them, or those that part the rows into about equal bins."""
    values = np.unique(column)
    below = np.arange(len(values) - 1)
    if len(values) > max_bins:
        at = np.sort(column)[np.arange(1, max_bins) * len(column) // max_bins]
        below = np.unique(np.minimum(np.searchsorted(values, at), len(values) - 2))
    return values[below] / 2 + values[below + 1] / 2


def draw_slots(rng: np.random.Generator, n_nodes: int, size: int, n: int) -> np.ndarray:
    """``n`` different slots out of ``size`` for each node."""
    drawn = np.empty((n_nodes, n), int)
    for i, last in enumerate(range(size - n, size)):
        slot = rng.integers(0, last + 1, n_nodes)
        drawn[:, i] = np.where((drawn[:, :i] == slot[:, None]).any(axis=1), last, slot)
    return drawn


def places(keys: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Where each wanted number stands among the ascending ``keys`` below ``size``; -1 if it is none of them."""
    if size <= TABLE_SIZE:
        table = np.full(size, -1, np.int32)
        table[keys] = np.arange(len(keys))
        return table[wanted]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def gini_gain(total: np.ndarray, right: np.ndarray, weights: np.ndarray, min_rows: int) -> np.ndarray:
    """How much a split lowers the weighted Gini impurity, times the node's weight; 0 if a side has too few rows."""
    def purity(counts):
        w = counts * weights
        return (w**2).sum(axis=-1) / np.maximum(w.sum(axis=-1), 1e-300)

    left = total - right
    enough = (left.sum(axis=-1) >= min_rows) & (right.sum(axis=-1) >= min_rows)
    return np.where(enough, purity(left) + purity(right) - purity(total), 0.0)


def grow_tree(rows: TrainingRows, weights: np.ndarray, max_depth: int, min_rows: int, seed: int) -> dict[str, np.ndarray]:
    """One tree on rows drawn with replacement, as columns of nodes in which a left child follows its parent."""
    rng = np.random.default_rng(seed)
    times = rng.poisson(1.0, len(rows.label))
    kept = np.flatnonzero(times)
    slots, bins, label, times = rows.slots[kept], rows.bins[kept], rows.label[kept], times[kept].astype(float)
    n_text, n_tried = rows.n_slots - len(rows.cuts), int(np.ceil(np.sqrt(rows.n_slots)))
    node, n, levels = np.zeros(len(kept), int), 1, []
    while n:
        total = np.bincount(node * 2 + label, times, 2 * n).reshape(n, 2)
        level = {"total": total, "slot": np.full(n, -1), "cut": np.zeros(n, int), "gain": np.zeros(n)}
        levels.append(level)
        if len(levels) > max_depth:
            break
        tried = np.sort(draw_slots(rng, n, rows.n_slots, n_tried), axis=1)
        right, cut = np.zeros((n * n_tried, 2)), np.zeros(n * n_tried, int)

        # Indicators: rows that have the slot go right.
        width = rows.n_slots + 1
        keys = (np.arange(n)[:, None] * width + tried).ravel()
        at = places(keys, node[:, None] * width + slots, n * width)
        row, nth = np.nonzero(at >= 0)
        right += np.bincount(at[row, nth] * 2 + label[row], times[row], right.size).reshape(right.shape)
        gain = gini_gain(np.repeat(total, n_tried, axis=0), right, weights, min_rows)

        # Numbers: rows above the best cut go right.
        pairs = np.flatnonzero(tried.ravel() >= n_text)
        place = np.full((n, len(rows.cuts)), -1, np.int32)
        place[pairs // n_tried, tried.ravel()[pairs] - n_text] = np.arange(len(pairs))
        at = place[node]
        row, number = np.nonzero(at >= 0)
        width = max(map(len, rows.cuts)) + 1
        key = (at[row, number].astype(int) * width + bins[row, number]) * 2 + label[row]
        upto = np.bincount(key, times[row], len(pairs) * width * 2).reshape(-1, width, 2).cumsum(axis=1)
        gains = gini_gain(upto[:, -1:], upto[:, -1:] - upto, weights, min_rows)
        cut[pairs] = gains.argmax(axis=1)
        gain[pairs] = gains.max(axis=1)

        best = np.arange(n) * n_tried + gain.reshape(n, n_tried).argmax(axis=1)
        splits = gain[best] > LEAST_GAIN
        level["slot"][splits], level["cut"][splits], level["gain"][splits] = tried.ravel()[best][splits], cut[best][splits], gain[best][splits]
        moves = splits[node]
        if not moves.all():
            slots, bins, label, times, node = slots[moves], bins[moves], label[moves], times[moves], node[moves]
        slot = level["slot"][node]
        above = bins[np.arange(len(node)), np.maximum(slot - n_text, 0)] > level["cut"][node]
        goes_right = np.where(slot < n_text, (slots == slot[:, None]).any(axis=1), above)
        node, n = 2 * (np.cumsum(splits) - 1)[node] + goes_right, 2 * int(splits.sum())
    return _in_order(levels, weights, rows)


def _in_order(levels: list[dict], weights: np.ndarray, rows: TrainingRows) -> dict[str, np.ndarray]:
    """The nodes of all levels, parents first and left subtrees before right ones. Leaves that agree are merged."""
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        weighted = level["total"] * weights
        level["share"] = weighted[:, 1] / weighted.sum(axis=1)
        level["size"] = np.ones(len(level["slot"]), int)
        parents = np.flatnonzero(level["slot"] >= 0)
        if len(parents):
            below = levels[depth + 1]
            leaf, fraud = (below["slot"] < 0).reshape(-1, 2), (below["share"] > 0.5).reshape(-1, 2)
            agree = leaf.all(axis=1) & (fraud[:, 0] == fraud[:, 1])
            level["parents"] = parents
            level["size"][parents] += np.where(agree, 0, below["size"].reshape(-1, 2).sum(axis=1))
            level["slot"][parents[agree]] = -1
    out = {name: np.zeros(levels[0]["size"][0], kind) for name, kind in (("slot", int), ("threshold", float), ("right_child", int), ("share", float), ("gain", float))}
    n_text, at = rows.n_slots - len(rows.cuts), np.zeros(1, int)
    limits = np.full((len(rows.cuts), max(map(len, rows.cuts)) + 1), np.nan)
    for i, cuts in enumerate(rows.cuts):
        limits[i, : len(cuts)] = cuts
    for depth, level in enumerate(levels):
        stays, slot = at >= 0, level["slot"]
        inner = slot >= 0
        right = np.full(len(at), -1)
        if "parents" in level:
            left_size = np.zeros(len(at), int)
            left_size[level["parents"]] = levels[depth + 1]["size"][::2]
            right[inner] = (at + 1 + left_size)[inner]
        threshold = np.where(slot < n_text, 0.5, limits[np.maximum(slot - n_text, 0), level["cut"]])
        for name, column in (("slot", slot), ("threshold", np.where(inner, threshold, 0.0)), ("right_child", right), ("share", level["share"]), ("gain", level["gain"] * inner)):
            out[name][at[stays]] = column[stays]
        if "parents" in level:
            goes_on = (stays & inner)[level["parents"]]
            children = np.stack([at + 1, right], axis=1)[level["parents"]]
            at = np.where(goes_on[:, None], children, -1).ravel()
    return out
