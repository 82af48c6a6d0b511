import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from galewatch.llm import jaccard_join, queries
from galewatch.llm.parity_sketches import JaccardRule, compute_parity_sketches
from galewatch.statements import statement
from tests.comparison import assert_same_rows, connect
from tests.llm.corpus import (
    reference_components,
    documents,
    edge_case_rows,
    generate_text,
)

word_sets = strategies.sets(strategies.integers(0, 24), max_size=20)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, ids, rule=JaccardRule()):
    rows = [(doc_id, shingles(text, rule.width)) for doc_id, text in zip(ids, texts)]
    nodes = [row for row in rows if row[0] is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if not x.isdisjoint(y) and 100 * len(x & y) >= rule.percent * len(x | y)
    ]
    group_ids = reference_components(dict(nodes), edges)
    return Counter(
        (doc_id, len(shingle_set), group_ids.get(doc_id))
        for doc_id, shingle_set in rows
    )


def mutate_text(text, n_changes, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def build_shingle_sets(rule, *word_id_sets):
    return rule.shingles(
        [" ".join(map(str, word_ids)).encode() for word_ids in word_id_sets]
    )


@settings(deadline=None)
@given(word_sets, word_sets)
def test_hamming_distance_never_exceeds_symmetric_difference(a, b):
    sketches = compute_parity_sketches(build_shingle_sets(JaccardRule(1), a, b))
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(a ^ b)


@settings(deadline=None, max_examples=500)
@given(word_sets, word_sets, word_sets, strategies.randoms(use_true_random=True))
def test_similar_sets_share_a_prefix_key_under_any_ordering(common, a, b, rng):
    a, b = a | common, b | common
    if percent := 100 * len(a & b) // max(len(a | b), 1):
        rule = JaccardRule(1, percent)
        sketches = rule.sketches(build_shingle_sets(rule, a, b))
        prefix_keys = [set(), set()]
        key_order = {key: rng.random() for key in sketches.keys.values}
        for i, (set_idx, allowance) in enumerate(
            zip(sketches.owners, sketches.allowances)
        ):
            prefix_keys[set_idx].update(
                sorted(sketches.keys[i], key=key_order.get)[: allowance + 1]
            )
        assert prefix_keys[0] & prefix_keys[1]


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    texts, ids = edge_case_rows()
    words = generate_text(1, 104).split()
    boundary_texts = [
        " ".join(words),
        " ".join(words[:79]).upper(),
        " ".join(words[26:]),
    ]
    extra_texts = [
        *boundary_texts,
        "ONE",
        "no id here",
        "twice the same",
        "é",
        "É",
        None,
        "",
        texts[-4] + " more",
    ]
    texts = texts + extra_texts
    ids = [*ids, *range(100, 100 + len(extra_texts))]
    groups_df = jaccard_join.find_near_duplicate_groups(documents(spark, texts, ids))
    actual = Counter(map(tuple, groups_df.collect()))
    assert actual == brute_force_jaccard_join(texts, ids)
    assert {(101, 75, 100), (102, 74, 102)} <= set(actual)


@pytest.mark.parametrize("rule", [JaccardRule(), JaccardRule(2, 50)])
def test_clusters_chains_and_shared_passages_with_small_blocks_and_tiles(
    spark, no_broadcasts, rule
):
    rng = random.Random(0)
    chain_words = generate_text(2, 400).split()
    texts = [
        mutate_text(generate_text(3, 90), rng.randrange(6), rng) for _ in range(400)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(4, 70)} {generate_text(n, rng.randrange(8, 30))}"
        for n in range(100, 200)
    ]
    texts += [generate_text(n, rng.randrange(1, 9), vocabulary=2) for n in range(100)]
    rng.shuffle(texts)
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, texts), rule, 20_000, 5_000
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_jaccard_join(
        texts, range(len(texts)), rule
    )


def test_counts_every_direct_link(spark):
    rng = random.Random(1)
    texts = [
        mutate_text(generate_text(3, 60), rng.randrange(4), rng) for _ in range(80)
    ]
    texts += [None, "", "alone", "twice", "TWICE", texts[0], texts[0]]
    ids = [*range(len(texts) - 2), 0, None]
    shingle_sets = [
        shingles(text, 5) if doc_id is not None else set()
        for text, doc_id in zip(texts, ids)
    ]
    expected = [
        sum(4 * len(x & y) >= 3 * len(x | y) for y in shingle_sets) - 1 if x else 0
        for x in shingle_sets
    ]
    counts_df = jaccard_join.count_links(
        documents(spark, texts, ids), tile_shingles=3_000
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(zip(ids, expected))


def test_block_without_words_has_no_keys():
    rule = JaccardRule()
    assert not len(rule.sketches(rule.shingles([b"", b" \n"])).keys.values)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    actual = queries.text_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, connect(sample_dir).sql(statement("text_duplicate_groups"))
    )
