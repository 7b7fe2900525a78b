"""Near-duplicates, vector searches, mixing and sharding against brute force on small rows."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from verdant.llm import exact_search, mixing, permutation_index, sharding, simhash
from verdant.llm.components import connected_components


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(points, distance):
    """Smallest key reachable from each key over links of at most ``distance`` bits."""
    least = {k: k for k in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (points[a] ^ points[b]).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_groups_equal_brute_force(spark):
    draw = random.Random(1)
    words = [f"Word{i}" for i in range(50)]
    texts = [None, "", "one", "ONE", "two words", " "]
    for _ in range(25):
        text = draw.choices(words, k=draw.choice((5, 60, 300)))
        for _ in range(4):
            texts.append(" ".join(text))
            text[draw.randrange(len(text))] = draw.choice(words)
    docs = spark.createDataFrame(list(enumerate(texts, 3)), "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    points = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts, 3)}
    found = simhash.near_duplicate_groups(spark, docs, shingle_words=4, max_distance=4).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == points
    least = groups_by_brute_force(points, 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == least
    kept = simhash.drop_near_duplicates(spark, docs, shingle_words=4, max_distance=4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))


def test_documents_are_told_apart_by_key_and_text(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(80)) for w in ("a", "b", "c"))
    rows = [(1, one), (2, two), (2, one), (2, two), (3, two), (None, three), (None, three), (None, one)]
    kept = simhash.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (2, two), (None, three)]))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_every_close_pair_shares_an_anchor(distance):
    draw = np.random.default_rng(distance)
    points = draw.integers(0, 2**63, 200).astype(np.int64)
    flips = [sum(1 << int(b) for b in draw.choice(63, distance, replace=False)) for _ in points]
    rows, keys = simhash.anchors_of(np.concatenate((points, points ^ np.array(flips, np.int64))), distance)
    posted = {}
    for row, key in zip(rows.tolist(), keys.tolist()):
        posted.setdefault(row, set()).add(key)
    assert all(posted[i] & posted[i + len(points)] for i in range(len(points)))


def test_crowded_anchors_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "ANCHOR_BLOCK", 16)
    draw = random.Random(5)
    centres = [draw.getrandbits(63) for _ in range(4)]
    points = sorted({c ^ sum(1 << draw.randrange(63) for _ in range(2)) for c in centres for _ in range(80)})
    table = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    linked = {r["node"]: r["component"] for r in connected_components(spark, simhash.link_fingerprints(spark, table, 3)).collect()}
    least = groups_by_brute_force({p: p for p in points}, 3)
    assert {p: linked.get(p, p) for p in points} == least


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert simhash.near_duplicate_groups(spark, docs, 4, 4).count() == 0
    assert mixing.mix_sources(spark, docs).count() == 0
    assert sharding.shard_documents(spark, docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_search.exact_top_k(spark, vectors, "vec_id", F.col("embedding"), F.lit(True), 3).count() == 0
    assert permutation_index.approximate_top_k(spark, vectors, "vec_id", "embedding", F.lit(True), 3).count() == 0


def vector_rows(count, ties):
    """Random vectors with ties and repeats, and some that take no part."""
    draw = np.random.default_rng(2)
    values = draw.integers(-3, 4, (count, 8)).astype(float) if ties else draw.normal(size=(count, 8))
    good = {i: v for i, v in enumerate(values) if v.any()}
    odd = [(count, None), (count + 1, [float("nan")] * 8), (count + 2, [1.0, None] * 4), (count + 3, [float("inf")] * 8)]
    return good, [(i, v.tolist()) for i, v in good.items()] + odd


def best_by_brute_force(good, k):
    ids, values = np.array(list(good)), np.array(list(good.values()))
    for i in ids[ids % 20 == 0]:
        scores = np.array([sum(a * b for a, b in zip(good[i], v)) for v in values])
        others = ids != i
        order = np.lexsort((ids[others], -scores[others]))[:k]
        yield int(i), ids[others][order].tolist(), scores[others][order]


@pytest.mark.parametrize("ties", [True, False])
def test_exact_search_equals_brute_force(spark, ties):
    good, rows = vector_rows(600, ties)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    found = exact_search.exact_top_k(spark, table, "vec_id", F.col("embedding"), F.col("id") % 20 == 0, 7).collect()
    for query, ids, scores in best_by_brute_force(good, 7):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in own] == ids
        assert np.allclose([r["score"] for r in own], scores)


def test_permutation_index_finds_nine_of_ten(spark):
    good, rows = vector_rows(3_000, False)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.approximate_top_k(spark, table, "vec_id", "embedding", F.col("id") % 20 == 0, 10).collect()
    right = total = 0
    for query, ids, _ in best_by_brute_force(good, 10):
        own = [r["vec_id"] for r in found if r["query_id"] == query]
        assert len(own) == 10
        right, total = right + len(set(own) & set(ids)), total + 10
    assert right >= 0.9 * total


def test_mix_meets_its_targets(spark):
    draw = random.Random(4)
    sources = ["b"] * 300 + ["a"] * 40 + [None] * 30 + ["é"] * 30
    rows = [(i % 390, None if i % 50 == 0 else "w " * draw.randrange(60), s, 1) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(spark, docs).collect()
    sizes = {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in set(sources)}
    weights, share = {"a": 3, "b": 1, "é": 2, None: 3}, 1.5 * sum(sizes.values())
    # Fill the sources by weight, again and again, until none exceeds twice its size.
    full = set()
    while True:
        level = (share - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 2 * sizes[s]}
        if not more:
            break
        full |= more
    targets = {s: 2 * sizes[s] if s in full else level * w for s, w in weights.items()}
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert all(abs(r["target"] - target) < 1e-6 and r["source_size"] == sizes[source] for r in own)
        assert abs(sum(r["taken"] for r in own) - target) < 1
    assert all(r["taken"] <= 2 * r["size"] for r in mixed)
    positions = [r["position"] for r in mixing.in_training_order(mixing.mix_sources(spark, docs)).collect()]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(spark, docs.repartition(3)).collect()))


def test_shards_are_balanced_and_keep_groups(spark):
    draw = random.Random(6)
    texts = ["x" * draw.randrange(400) for _ in range(900)] + ["copy" * 5] * 200 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("shard", F.lit("clash"))
    rows = sharding.shard_documents(spark, docs, shards=8).collect()
    sums, places = [0] * 8, {}
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["size"] == len(text) + 1
        sums[row["shard"]] += row["size"]
        assert places.setdefault(text, row["shard"]) == row["shard"]
    assert max(sums) - min(sums) <= 2
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_differencing_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FAN_IN", 32)
    groups = spark.range(2_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 97 + 1).alias("bytes"))
    parts = sharding.balanced_parts(spark, groups, 5).join(groups, "key").groupBy("shard").agg(F.sum("bytes")).collect()
    sums = [r[1] for r in parts]
    assert len(sums) == 5 and max(sums) - min(sums) <= 10
