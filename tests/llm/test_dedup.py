import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.exact_dedup import build_perfect_hash, drop_copies, exact_copies, find_slots
from salesmart.llm.near_dedup import drop_near_copies, near_copies, shingle_sets, untried_pairs
from tests.llm.rows import documents, edited, prose


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    sizes, bits = build_perfect_hash(digests)
    assert sorted(find_slots(digests, sizes, bits)) == list(range(5000))


def test_exact_copies_agree_with_grouping_in_memory(spark):
    # The same texts with other white space, on both sides of the middle id, with ties, nulls and a repeated row.
    texts = [(1, "a b"), (2, "ab"), (900, "a  b "), (901, "a  b "), (3, None), (4, ""), (905, " \n"), (5, "A b"),
             (None, "ab"), (7, "x y"), (7, "x y"), (906, "long " * 5000), (8, "long " * 5000)]
    found = exact_copies(documents(spark, texts)).collect()
    groups = defaultdict(list)
    for i, text in texts:
        groups["".join((text or "").split())].append((-len(text or ""), i is None, i or 0))
    assert len(found) == len(texts)
    assert sum(row.kept for row in found) == len(groups)
    expected = {hashlib.sha256(key.encode()).hexdigest(): (min(rows)[2], len(rows)) for key, rows in groups.items()}
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in found} == {(k, *v) for k, v in expected.items()}
    kept = drop_copies(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(v[0] for v in expected.values())


def _components(texts, size, percent):
    """Components by comparing all pairs."""
    sets, lowest = {}, {i: i for i, _ in texts}
    for i, text in texts:
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and lowest[a] < lowest[b] and 100 * len(x & y) >= percent * len(x | y):
                    lowest[b], changed = lowest[a], True
    return {i: (len(sets[i]), lowest[i]) for i in sets}


def test_near_copies_agree_with_comparing_all_pairs(spark):
    texts = [(i, prose(i, 120)) for i in range(20)]
    texts += [(100 + i, edited(texts[i % 4][1], i, 6)) for i in range(40)]
    texts += [(200, None), (201, ""), (202, "one"), (203, "ONE"), (204, "one two"), (205, texts[0][1])]
    # A chain: each resembles the next, the ends don't resemble each other.
    chain = prose(77, 200)
    for i in range(6):
        texts.append((300 + i, chain))
        chain = edited(chain, 50 + i, 9)
    found = near_copies(documents(spark, texts), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 2, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = drop_near_copies(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, low) in _components(texts, 5, 80).items() if i == low}


def test_edited_copies_without_their_original_are_all_linked(spark):
    # Most pairs lie just below or above the border, so no single copy resembles all others.
    original = prose(5, 200)
    texts = [(i, edited(original, i, 6 + i % 4)) for i in range(400)]
    found = near_copies(documents(spark, texts), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts, 2, 80)


@pytest.mark.parametrize("job", [exact_copies, near_copies, drop_copies, drop_near_copies])
def test_no_documents_give_no_rows(spark, job):
    assert job(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_texts_that_share_boilerplate_only_never_meet(spark):
    # 70 % of each text is the same, so all of them share buckets, but no two are similar enough.
    shared = prose(1, 140)
    texts = [(i, f"{shared} {prose(100 + i, 60)}") for i in range(600)]
    docs = documents(spark, texts)
    sets = shingle_sets(docs, 2)
    buckets = sets.select("node", F.size("members").cast("long").alias("n"), F.col("node").alias("root"), F.lit(1).alias("bucket"))
    assert untried_pairs(buckets, sets, 80).count() < 600
    assert near_copies(docs, words=2).filter("kept").count() == 600
