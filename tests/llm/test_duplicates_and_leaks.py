"""Duplicates and benchmark passages against plain loops over the same texts."""

from __future__ import annotations

import re

import numpy as np

from spendcheck.llm import decontamination, recipes, simhash
from spendcheck.llm.components import connected_components


def test_equal_texts_form_groups(docs, no_docs, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g)) if None not in g else (None, 1) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in recipes.equal_text_groups(docs).collect()} == want
    assert recipes.equal_text_groups(no_docs).count() == 0


def test_near_duplicates_link_over_others(docs, no_docs, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts}
    component = {i: i for i in prints if i is not None}
    for _ in component:
        for a in component:
            for b in component:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert {i: c for i, c in found.items() if i is not None} == component and len(found) == len(texts)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_bit_planes_connect_what_single_comparisons_do():
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = np.array([int(rng.choice(seeds)) ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64)) for _ in range(300)], np.uint64)
    group = np.sort(rng.integers(0, 3, 300))
    for radius in (0, 1, 2, 3):
        def classes(pairs):
            name = list(range(300))
            for a, b in pairs:
                old, new = name[a], name[b]
                name = [new if x == old else x for x in name]
            return {tuple(i for i in range(300) if name[i] == c) for c in set(name)}

        near = ((i, j) for i in range(300) for j in range(i) if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius)
        assert classes(zip(*simhash.near_in_blocks(prints, group, radius), strict=True)) == classes(near)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(100, 160), 100)}


def test_benchmark_passages_are_found_whole(spark, docs, no_docs, texts):
    items = [("a", "Cat sat on the mat, and looked at the small red bird!"), ("b", "two words"), ("c", ""), (None, None), ("d", "the cat was not there")]
    table = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in decontamination.contaminated_documents(docs, table).collect():
        own, hit, names = words(dict(texts)[r.doc_id]), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            for s in range(len(item) - size + 1) if item else ():
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item[s : s + size]:
                        hit.update(range(at, at + size))
                        names.add(name)
        assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(names)), r.doc_id
    assert decontamination.contaminated_documents(no_docs, table).count() == 0


def test_words_near_each_other_in_any_order(spark, docs):
    passage = decontamination.passages(spark.createDataFrame([("q", "bird cat mat")], "item_id string, text string"))
    index = decontamination.build_index(docs, passage)
    assert decontamination.proximity_matches(index, passage, 15).select("doc").distinct().count() == 8
    assert decontamination.proximity_matches(index, passage, 3).count() == 0
