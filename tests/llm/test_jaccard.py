"""Tests for the Jaccard join and connected components against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from orderlapse.llm import jaccard, queries
from orderlapse.llm.components import connected_components
from orderlapse.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.compare import values
from tests.llm.corpus import (
    documents,
    replace_words,
    get_executed_plan,
    generate_text,
    read_table_rows,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[i : i + width]) for i in starts)


def brute_force_links(shingle_sets, percent):
    inverted_index = defaultdict(list)
    for doc, shingle_set in sorted(shingle_sets.items()):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc)
    overlaps = Counter(
        pair for docs in inverted_index.values() for pair in combinations(docs, 2)
    )
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_rows(texts, width, percent):
    shingle_sets = {doc: shingles(text, width) for doc, text in texts.items()}
    components = brute_force_components(
        shingle_sets, brute_force_links(shingle_sets, percent)
    )
    return sorted(
        (doc, len(shingle_sets[doc]), components[doc]) for doc in shingle_sets
    )


def generate_near_duplicate_texts():
    """Generate near-duplicates above and below the similarity threshold.

    Also includes a long chain of overlapping texts, shared passages and edge cases.
    """
    original = generate_text(1, 120)
    tokens = words(2, 400)
    passage = generate_text(3, 60)
    texts = [replace_words(original, seed, seed % 4) for seed in range(60)]
    texts += [" ".join(tokens[i : i + 100]) for i in range(0, 300, 6)]
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(0, 40, 2)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "one\x0btwo", "É", "é"]
    texts += [
        "a " * 50,
        "a " * 9,
        generate_text(4, 60_000),
        replace_words(generate_text(4, 60_000), 5, 500),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "orders"), [(4, 85, 3), (5, 80, 5), (1, 50, 2)]
)
def test_components_and_links_match_brute_force(spark, width, percent, orders):
    texts = dict(enumerate(generate_near_duplicate_texts()))
    join = JaccardJoin(documents(spark, texts.values()), width, percent / 100, orders)
    actual = values(join.components(), "doc_id", "n_shingles", "component_id")
    assert actual == expected_rows(texts, width, percent)

    sets = {doc: shingles(text, width) for doc, text in texts.items()}
    classes = {
        a: min(b for b in sets if b == a or (sets[a] and sets[a] == sets[b]))
        for a in sets
    }
    assert values(join.members(), "doc_id", "class_id") == sorted(classes.items())
    links = brute_force_links({doc: sets[doc] for doc in classes.values()}, percent)
    actual = values(join.links(), "left_id", "right_id", "n_common")
    assert actual == sorted((*pair, n_common) for pair, n_common in links.items())


def test_link_counts_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    links = brute_force_links(
        {doc: shingles(text, 5) for doc, text in enumerate(texts)}, 80
    )
    degrees = Counter(doc for pair in links for doc in pair)
    counts_df = JaccardJoin(documents(spark, texts)).link_counts()
    assert values(counts_df, "doc_id", "n_links") == [
        (n, degrees[n]) for n in range(len(texts))
    ]


def test_near_duplicate_components_query_matches_brute_force(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_folder, "documents")
    }
    result = queries.near_duplicate_components(spark, sample_folder)
    assert values(result, "doc_id", "n_shingles", "component_id") == expected_rows(
        texts, 4, 85
    )
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(7, 23)
    texts = [" ".join(tokens), " ".join(tokens[:20]), " ".join(tokens[4:])]
    components = JaccardJoin(documents(spark, texts), 4, 0.85).components()
    assert values(components, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


@pytest.fixture
def tried(monkeypatch):
    """Record the number of candidate pairs verified in each round."""
    counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    return counts


def test_connects_large_near_duplicate_cluster_without_all_pairs_comparison(
    spark, tried
):
    texts = [replace_words(generate_text(8, 300), seed, 1) for seed in range(400)]
    components = JaccardJoin(documents(spark, texts)).components()
    assert values(components, "component_id") == [0] * 400
    assert sum(tried) < 5 * len(texts)


def test_template_variants_below_threshold_avoid_all_pairs_comparison(spark, tried):
    rng, texts = random.Random(0), []
    for _ in range(200):
        gaps = {30 * n + rng.randrange(24) for n in range(10)}
        texts.append(
            " ".join(word for n, word in enumerate(words(8, 300)) if n not in gaps)
        )
    components = JaccardJoin(documents(spark, texts)).components()
    actual = values(components, "doc_id", "n_shingles", "component_id")
    assert actual == expected_rows(dict(enumerate(texts)), 5, 80)
    assert tried[-1] < len(texts)


def test_additional_orderings_prune_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_with_both = jaccard._with_both

    def with_both_spy(pairs, details):
        pair_counts.append(pairs.count())
        return original_with_both(pairs, details)

    monkeypatch.setattr(jaccard, "_with_both", with_both_spy)
    vocabulary = words(11, 400)
    texts = [
        " ".join(random.Random(seed).sample(vocabulary, 40)) for seed in range(120)
    ]
    components = JaccardJoin(documents(spark, texts), width=1, orders=4).components()
    assert values(components, "component_id") == list(range(120))
    n_candidates, n_compared, *_ = pair_counts
    assert n_compared < 0.8 * n_candidates


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    text = generate_text(9, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, 1, 1)),
        (None, "no id"),
        (8, None),
        (9, ""),
    ]
    colliding_cols = {
        name: lit(name) for name in ("component_id", "id", "_copy", "a.b")
    }
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        colliding_cols
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert values(deduped_df, "doc_id", "_copy") == [
        (doc, "_copy") for doc in (None, 5, 8, 9)
    ]


def test_drop_near_duplicates_partially_deduplicates_ids_before_shuffle(spark):
    rows = [(7, "again")] * 50 + [(None, "no id")] * 50
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert values(deduped_df, "doc_id") == [None] * 50 + [7]
    plan_lines = get_executed_plan(deduped_df).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.links().count() == 0


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 400))]
    edges += [
        (rng.randrange(-300, 0), rng.randrange(-600, -300)) for _ in range(250)
    ] * 2
    nodes = {node for edge in edges for node in edge}
    edges_with_self_loop = spark.createDataFrame(
        [*edges, (5000, 5000)], "left_id long, right_id long"
    )
    result = connected_components(edges_with_self_loop)
    assert values(result, "id", "component") == sorted(
        brute_force_components(nodes, edges).items()
    )
