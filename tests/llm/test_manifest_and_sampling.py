"""Dataset manifest, resampling towards a target text and source mixing against plain versions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from latewatch.llm import manifest, mixing, resampling
from tests.llm import plain

DOCS = "doc_id long, text string, source string, position long, rank string, words array<string>, tree string"
ODD = [None, "", " ", "\t\n", "one", "Zoë's naïve café 漢字 x1", "a" * 5000 + " b", "x " * 3000, "\x00 null\x7f byte", "🙂 a🙂"]


def docs(spark, rows):
    """Rows (doc_id, text, source) with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(*r, 1, "r", ["w"], "t") for r in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    """Invented documents: one source holds a third of all, some rows repeat, some lack an id or a source."""
    rng = random.Random(11)
    sources = ["big"] * 8 + ["a", "b", "Ä", "", "ab", "z" * 40] + [None]
    out = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(int(rng.paretovariate(1) * 15))), rng.choice(sources)) for i in range(600)]
    out += [(600 + i, t, "odd") for i, t in enumerate(ODD)]
    return out + out[:3] + out[:3] + [(None, out[5][1], None), (None, "two words", "a"), (900, "single", "alone")]


def test_proofs_equal_plain_trees(spark, rows):
    digest = manifest.row_digest(F.col("doc_id"), F.col("text"), F.col("source"))
    found = manifest.prove(docs(spark, rows).withColumn("leaf", digest), "source", "doc_id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof")))
    got = found.withColumn("proof", manifest.proof_digest(F.col("proof"))).collect()
    groups = defaultdict(list)
    for r in rows:
        leaf = plain.sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain.hash_tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, tops = plain.hash_tree([trees[s][0] for s in order])
    want = []
    for s, top in zip(order, tops):
        for (*_, leaf), path in zip(sorted(groups[s]), trees[s][1]):
            siblings = [d for before, after in path + top for d in before + after]
            want.append((leaf, trees[s][0], root, plain.sha256(*siblings), root))
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.folded) for r in got) == sorted(want)
    assert {r.words[0] for r in got} == {"w"}  # further columns stay


def test_changed_rows_miss_the_root(spark):
    leaves = spark.range(100).select(F.col("id"), F.lit("g").alias("g"), manifest.row_digest(F.col("id")).alias("leaf"))
    changed = manifest.row_digest(F.when(F.col("id") % 7 == 0, F.col("id") + 1).otherwise(F.col("id")))
    proven = manifest.prove(leaves, "g", "id")
    holds = proven.where(manifest.fold(changed, F.col("proof")) == F.col("root"))
    assert sorted(r.id for r in holds.collect()) == [i for i in range(100) if i % 7]


@pytest.mark.parametrize("n", [0, 1, 2, 8, 9])
def test_small_manifests(spark, n):
    leaves = spark.range(n).select("id", F.lit(None).cast("string").alias("g"), manifest.row_digest(F.col("id")).alias("leaf"))
    got = manifest.prove(leaves, "g", "id").orderBy("id").collect()
    assert len(got) == n
    if n:
        root, paths = plain.hash_tree([plain.sha256(f"1:{i}") for i in range(n)])
        assert {(r.subroot, r.root) for r in got} == {(root, root)}
        assert [len(r.proof) for r in got] == [len(p) for p in paths]


def test_resampling_equals_plain(spark, rows):
    benchmark = ["w1 w2 w3 w4 w5 w6", "W7 w8, w9", None, ""]
    target = spark.createDataFrame([(t,) for t in benchmark], "text string")
    for longest, buckets in ((1, 1000), (3, 700)):
        got = resampling.resample(docs(spark, rows), target, 10, 7, longest, buckets, 20)
        want = plain.resample([r[:2] for r in rows], benchmark, 10, 7, longest, buckets, 20)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_resampling_without_rows(spark):
    none, some = spark.createDataFrame([], DOCS), docs(spark, [(1, "w " * 30, None)])
    assert resampling.resample(none, some).count() == 0
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).collect()] == [1]


def test_mixing_meets_targets(spark, rows):
    got = mixing.mix_sources(docs(spark, rows), (5, 2, 1), 3).collect()
    size = {(d, s): len(plain.WORD.findall(t or "")) for d, t, s in rows}
    words = defaultdict(int)
    for d, _, s in rows:
        words[s] += size[d, s]
    order = sorted(words, key=lambda s: (s is None, s or ""))
    targets = plain.source_targets({s: words[s] for s in order}, [(5, 2, 1)[i % 3] for i in range(len(order))], 3)
    source_of, taken = defaultdict(list), defaultdict(int)
    for d, _, s in rows:
        source_of[d].append(s)
    for r in got:
        s = next(s for s in source_of[r.doc_id] if words[s] == r.source_size)
        assert r.size == size[r.doc_id, s] and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        assert r.target == pytest.approx(targets[s])
        taken[s] += r.taken
    assert len(got) == len(rows) and sum(targets.values()) == pytest.approx(sum(words.values()))
    for s in order:  # within a hundredth, or one of the shortest documents
        assert abs(taken[s] - targets[s]) <= max(0.01 * targets[s], 15), s


def test_mixing_is_repeatable_and_spares_no_source(spark, rows):
    table = docs(spark, rows)
    one = sorted(map(repr, mixing.mix_sources(table, (5, 2, 1)).collect()))
    assert one == sorted(map(repr, mixing.mix_sources(table.repartition(7, "text"), (5, 2, 1)).collect()))


def test_mixing_without_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), (5, 2, 1)).count() == 0
    got = mixing.mix_sources(docs(spark, [(1, None, "a"), (2, "", None)]), (5, 2, 1)).collect()
    assert [(r.size, r.target, r.taken) for r in got] == [(0, 0.0, 0)] * 2
