import numpy as np
import pyarrow as pa

from cardsleuth.operators import trees


def sparse_rows(text, numbers, n_values):
    """Spark ML's sparse vectors: one indicator out of ``n_values`` per row, then the numbers."""
    width = numbers.shape[1]
    return pa.array([
        {"type": 0, "size": n_values + width, "indices": [t, *range(n_values, n_values + width)], "values": [1.0, *row]}
        for t, row in zip(text.tolist(), numbers.tolist())
    ], pa.struct({"type": pa.int8(), "size": pa.int32(), "indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}))


def follow(tree, text, numbers, n_values):
    """The node where a row ends, step by step."""
    at = 0
    while (slot := tree["slot"][at]) >= 0:
        value = float(slot == text) if slot < n_values else numbers[slot - n_values]
        at = tree["right_child"][at] if value > tree["threshold"][at] else at + 1
    return at


def grown(n_values, order=slice(None)):
    rng = np.random.default_rng(3)
    text, numbers = rng.integers(0, 4, 3000), np.stack([rng.random(3000), rng.integers(0, 3, 3000)], axis=1)
    label = ((text == 2) ^ (numbers[:, 0] > 0.7)).astype(int)
    rows = trees.TrainingRows.read(sparse_rows(text[order], numbers[order], n_values), label[order], 2, 32)
    return text, numbers, label, [trees.grow_tree(rows, np.array([1.0, 2.0]), 30, 5, seed) for seed in range(15)]


def test_trees_learn_from_text_and_numbers():
    text, numbers, label, forest = grown(n_values=4)
    ends = np.array([[follow(tree, t, row, 4) for tree in forest] for t, row in zip(text[:300], numbers[:300])])
    share = np.mean([tree["share"][ends[:, i]] for i, tree in enumerate(forest)], axis=0)
    assert ((share > 0.5) == label[:300]).mean() > 0.97
    for tree in forest:
        inner = tree["slot"] >= 0
        assert inner.sum() + 1 == (~inner).sum() and (tree["gain"][inner] > 0).all()


def test_trees_do_not_depend_on_row_order():
    _, _, _, forest = grown(n_values=4)
    _, _, _, again = grown(n_values=4, order=np.random.default_rng(1).permutation(3000))
    assert all((a[name] == b[name]).all() for a, b in zip(forest, again) for name in a)


def test_a_million_values_need_no_number_for_each_row_and_value():
    _, _, _, forest = grown(n_values=1_000_000)
    assert all(tree["slot"].max() < 1_000_002 for tree in forest)


def test_places_are_the_same_by_table_and_by_search(monkeypatch):
    keys, wanted = np.array([1, 4, 9]), np.array([[0, 1, 4], [5, 9, 11]])
    by_table = trees.places(keys, wanted, 12)
    monkeypatch.setattr(trees, "TABLE_SIZE", 0)
    assert by_table.tolist() == trees.places(keys, wanted, 12).tolist() == [[-1, 0, 1], [-1, 2, -1]]
