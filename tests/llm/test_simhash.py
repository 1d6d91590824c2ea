import re

import numpy as np
import pytest
import xxhash

from cardsleuth.llm import simhash
from cardsleuth.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, prints):
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, prints):
            near = min(group[b] for b, y in zip(ids, prints) if (x ^ y).bit_count() <= 3)
            if near < group[a]:
                group[a], changed = near, True
    return group


@pytest.mark.parametrize("text", ["", None, "One", "One two", "A b C d\x0be", "É é\xa0x y z", "a b " * 2000])
def test_fingerprint(text):
    assert simhash.fingerprint(text or "") == plain_fingerprint(text)


def test_shards_and_trees_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 32)
    rng = np.random.default_rng(6)
    seeds = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (1500, 3), dtype=np.uint64)
    dense = np.uint64(5) ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64))
    prints = np.unique(np.concatenate([seeds, seeds[:800] ^ flips[:800, 0] ^ flips[:800, 1] ^ flips[:800, 2], dense]))
    tree = simhash.grow_tree(rng.permutation(prints), 1.0, 300, 3)
    assert tree is not None
    joined = list(range(len(prints)))

    def find(x):
        while joined[x] != x:
            x = joined[x]
        return x

    for _, rows in simhash.deal(tree, prints, 3):
        for a, b in simhash.link_shard(prints[rows]):
            assert (np.bitwise_count(prints[rows[a]] ^ prints[rows[b]]) <= 3).all()
            for x, y in zip(rows[a].tolist(), rows[b].tolist()):
                joined[find(x)] = find(y)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert all(find(x) == find(y) for x, y in zip(a.tolist(), b.tolist()))


def test_fields_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 60)
    rng = np.random.default_rng(7)
    seeds = rng.integers(0, 2**64, 300, dtype=np.uint64)
    one, two, three = np.uint64(1) << rng.integers(0, 64, (3, 900), dtype=np.uint64)
    dense = np.uint64(9) ^ one ^ two  # too many to share a shard
    prints = np.unique(np.concatenate([seeds, seeds ^ one[:300] ^ two[:300] ^ three[:300], dense])).tolist()
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    distinct = spark.createDataFrame(rows, "doc_id long, bits long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(distinct)).collect()}
    assert {i: roots.get(i, i) for i in range(len(prints))} == components(range(len(prints)), prints)


def test_components_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    # Texts made up for the test: copies, near copies, unrelated, empty, null and very short ones.
    texts = [base, base, base + " more", "A " + base, "", None, "  ", "one", "One", "other words entirely", base.replace("w7 ", "v7 ")]
    rows = [(i + 5, t, 1) for i, t in enumerate(texts)] + [(5, base, 1)]
    out = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bits int")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    expected = components([i + 5 for i in range(len(texts))], prints)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in out) == sorted(
        (i, f"{plain_fingerprint(t):016x}", expected[i]) for i, t, _ in rows
    )
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_have_one_root(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(101, 100), (100, 102), (102, 102), (70, 71), (71, 70)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 1 for i in range(2, 61)}, 101: 100, 102: 100, 71: 70}
