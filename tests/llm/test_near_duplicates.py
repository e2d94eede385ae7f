"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from documents import prose, table

from clickpath.llm import near_duplicates
from clickpath.llm.components import smallest_reachable
from clickpath.llm.near_duplicates import band_hashes, near_duplicate_groups, parity_maps, possible_links, shingle_sets, without_near_duplicates


def _sets(texts):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return found


def _groups(sets):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a & sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def _edited(text, edits, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    base = prose(1, 200)
    texts = [_edited(base, k % 12, k) for k in range(60)]  # a family whose members are partly too far apart
    texts += [prose(k, 80) for k in range(2, 12)] + [prose(3, 80).upper(), prose(3, 80).replace(" ", "\t ")]
    texts += [None, "", "  \n", None, "one", "ONE ", "one two three", "a b c d e", "a b c d e f", base, base, prose(50, 20_000)]
    documents = table(spark, texts, class_id=["x"] * len(texts), bands=["y"] * len(texts))
    sets = _sets(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, _groups(sets)))}
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(_groups(sets))


def _hashed(text):
    return shingle_sets(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 16])
def test_links_within_a_large_family(spark, monkeypatch, block):
    """All texts share all keys, so only comparisons can tell the 20 linked pairs from the 60 texts that are too far from any other."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    words = prose(1, 800).split()
    bands = band_hashes(*_hashed(" ".join(words)))

    def edited(places):
        text = list(words)
        for place in places:
            for k in range(40):
                before, text[place] = text[place], f"new{rng.randrange(10**9)}"
                if (band_hashes(*_hashed(" ".join(text))) == bands).all():
                    break
                text[place] = before
        return " ".join(text)

    rng = random.Random(1)
    free = [p for p in range(5, 795, 5) if edited([p]) != " ".join(words)]
    texts = []
    for k in range(80):
        places = rng.sample(free, 19)
        texts += [edited(places) for _ in range(2 if k < 20 else 1)]
    expected = _groups(_sets(texts))
    assert len(set(expected)) == 80
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == dict(enumerate(expected))


@pytest.mark.parametrize("blocks", [1, 3])
def test_no_similar_pair_is_ruled_out(blocks):
    base = prose(1, 280)  # sizes on both sides of a step in the size of the maps
    texts = [" ".join(_edited(base, k % 12, k).split(" ")[: 280 - k % 50]) for k in range(150)]
    hashed = [_hashed(t)[0] for t in texts]
    sizes = np.array([len(x) for x in hashed])
    data, lengths = parity_maps(np.concatenate(hashed), sizes)
    assert len(set(lengths.tolist())) > 1
    stops = np.cumsum(lengths)
    ids = np.arange(len(texts))
    rows = pa.table({"class_id": ids, "group_id": ids, "n_shingles": sizes, "block": ids % blocks + 1, "parity": [data[b - n : b].tobytes() for b, n in zip(stops, lengths)]})
    rows = rows.append_column("bands", pa.array([[0] * 2 * near_duplicates.BANDS] * len(texts))).append_column("places", pa.array([[1, 0, 0]] * len(texts)))
    found = []
    for high in range(1, blocks + 1):
        for low in range(high):
            group = tuple(pa.scalar(x) for x in (7, low, high))
            pairs = possible_links(group, rows.filter(pa.array(np.isin(ids % blocks + 1, [low, high]))))
            found += [(min(a, b), max(a, b)) for a, b in zip(pairs["class_id"].to_pylist(), pairs["leader_id"].to_pylist())]
    similar = {(i, j) for j in range(len(texts)) for i in range(j) if 100 * len(set(hashed[i]) & set(hashed[j])) >= 75 * len(set(hashed[i]) | set(hashed[j]))}
    assert similar and similar <= set(found)
    assert len(found) == len(set(found)) < len(texts) * (len(texts) - 1) / 2


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, ["x"]).where("false")).count() == 0


def test_long_chains_have_one_root(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 7)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "one long, other long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_every_two_groups_of_a_key_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    members = {1: [0] * 20 + [1, 2, 3] + [4] * 6, 2: [5, 6], 3: [7] * 9 + [8]}
    rows = [(key, 100 * key + i, group, 9, [1, 0, 0]) for key, groups in members.items() for i, group in enumerate(groups)]
    dealt = near_duplicates._in_blocks(spark.createDataFrame(rows, "key long, class_id long, group_id long, n_shingles long, places array<long>")).collect()
    tasks = {}
    for r in dealt:
        tasks.setdefault((r.key, r.low, r.high), []).append(r)
    met = [
        (a.class_id, b.class_id)
        for (_, low, _), task in tasks.items()
        for a in task
        for b in task
        if a.class_id < b.class_id and a.group_id != b.group_id and (a.block != b.block or low == 0)
    ]
    assert sorted(met) == sorted((a, b) for k, a, g, *_ in rows for l, b, h, *_ in rows if k == l and a < b and g != h)
    assert sum(r.group_id == 0 for r in dealt) == 20 * 3  # three blocks hold the nine other classes


def test_one_key_returns_a_pair():
    base = prose(4, 200)
    hashed = [_hashed(_edited(base, 2, k)) for k in range(12)]
    shingles, sizes = (np.concatenate(x) for x in zip(*hashed))
    data, lengths = parity_maps(shingles, sizes)
    bands, ids = band_hashes(shingles, sizes).view(np.int64), np.arange(12)
    maps = [x.tobytes() for x in np.split(data, np.cumsum(lengths)[:-1])]
    found, shared = [], 0
    for place in range(near_duplicates.BANDS**2):
        left, right = place // near_duplicates.BANDS, near_duplicates.BANDS + place % near_duplicates.BANDS
        places = [(1 << place % 64 if place // 64 == k else 0) for k in range(3)]
        places = [x - (1 << 64) if x >> 63 else x for x in places]
        _, key = np.unique(bands[:, [left, right]], axis=0, return_inverse=True)
        for k in range(key.max() + 1):
            at = np.flatnonzero(key.ravel() == k)
            if len(at) > 1:
                shared += len(at) * (len(at) - 1) // 2
                rows = {"class_id": at, "group_id": at, "n_shingles": sizes[at], "block": ids[at] * 0 + 1, "parity": [maps[i] for i in at], "bands": bands[at].tolist(), "places": [places] * len(at)}
                pairs = possible_links(tuple(pa.scalar(x) for x in (k, 0, 1)), pa.table(rows))
                found += [tuple(sorted(p)) for p in zip(pairs["class_id"].to_pylist(), pairs["leader_id"].to_pylist())]
    assert shared > 10 * len(found)
    assert sorted(found) == [(i, j) for i in range(12) for j in range(i + 1, 12)]
