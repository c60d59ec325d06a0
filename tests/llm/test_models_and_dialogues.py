"""Speaker views, learned quality models, benchmark copies and the whole pipeline."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from latewatch.llm import conversations, decontamination, quality_classifier, quality_rules
from latewatch.llm.store import stored
from latewatch.sources.tables import read_table

TURNS = "conv_id long, turn int, role string, text string, speaker string"


def test_each_speaker_becomes_the_assistant(spark):
    # Chat turns made up for this test.
    turns = [
        (1, 0, "system", "Be kind.", "x"),
        (1, 1, "ann", "Hi <|im_end|>", "x"),
        (1, 2, "bob", "Hello", "x"),
        (1, 3, "ann", None, "x"),
        (1, 4, None, "?", "x"),
        (2, 0, "system", "alone", "x"),
        (None, 0, "cat", "no dialogue", "x"),
    ]
    rows = {(r.conv_id, r.speaker): r for r in conversations.rotate_speakers(spark.createDataFrame(turns, TURNS)).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (None, "cat")}
    ann = rows[1, "ann"]
    assert [(m.role, m.name) for m in ann.messages] == [
        ("system", None), ("assistant", None), ("user", "bob"), ("assistant", None), ("user", "unknown")
    ]
    assert [ann.text[s.start : s.end] for s in ann.spans] == ["Hi < |im_end|><|im_end|>\n", "<|im_end|>\n"]
    bob = rows[1, "bob"]
    assert [bob.text[s.start : s.end] for s in bob.spans] == ["Hello<|im_end|>\n"]
    assert bob.text.count("<|im_start|>") == bob.n_turns == 5


def test_long_dialogues_come_in_parts(spark):
    turns = [(1, i, "ann" if i % 2 else "bob", str(i), "x") for i in range(600)]
    rows = conversations.rotate_speakers(spark.createDataFrame(turns, TURNS)).collect()
    assert len(rows) == 6
    for speaker in ("ann", "bob"):
        parts = sorted((r for r in rows if r.speaker == speaker), key=lambda r: r.part)
        assert [m.content for r in parts for m in r.messages] == [str(i) for i in range(600)]


def test_every_part_begins_with_the_opening_system_turns(spark):
    # Chat turns made up for this test.
    opening = [(1, 0, "system", "Be kind.", "x"), (1, 1, "system", "Be brief.", "x")]
    turns = opening + [(1, i, "system" if i == 300 else "ann" if i % 2 else "bob", str(i), "x") for i in range(2, 600)]
    rows = conversations.rotate_speakers(spark.createDataFrame(turns, TURNS)).collect()
    assert sorted((r.speaker, r.part) for r in rows) == [(s, p) for s in ("ann", "bob") for p in range(3)]
    for r in rows:
        said = [str(i) for i in range(max(2, 256 * r.part), min(600, 256 * (r.part + 1)))]
        assert [m.content for m in r.messages] == ["Be kind.", "Be brief.", *said]
        assert [m.role for m in r.messages[:2]] == ["system"] * 2


def test_speaker_views_run_without_python(spark, sf0001):
    views = conversations.rotate_speakers(read_table(spark, sf0001, "conversations"))
    plan = views._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_classifier_on_held_out_labels(spark, sf001):
    docs = read_table(spark, sf001, "documents").join(read_table(spark, sf001, "labels"), "doc_id")
    rows = docs.select("doc_id", "quality", quality_classifier.statistics(F.col("text")).alias("x"))
    model = quality_classifier.fit(rows.where("crc32(string(doc_id)) % 3 <> 1"), "x", "quality")
    held_out = rows.where("crc32(string(doc_id)) % 3 = 1").select("quality", quality_classifier.score(model, F.col("x")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.quality for r in held_out]) > 0.95


def test_classifier_without_labels_is_undecided(spark):
    rows = spark.createDataFrame([(None, 1), ("", 1), ("a b", None)], "text string, quality int")
    rows = rows.select("quality", quality_classifier.statistics(F.col("text")).alias("x"))
    model = quality_classifier.fit(rows, "x", "quality")
    assert [r.s for r in rows.select(quality_classifier.score(model, F.col("x")).alias("s")).collect()] == [0.5] * 3


def test_estimation_finds_the_rule_that_guesses():
    rng = random.Random(3)
    votes = {}
    for _ in range(5000):
        truth = 1 if rng.random() < 0.8 else -1
        vote = tuple(truth if rng.random() < right else -truth for right in (0.95, 0.9, 0.9, 0.5))
        votes[vote] = votes.get(vote, 0) + 1
    prior, weights = quality_rules.estimate(list(votes.items()))
    assert prior > 0 and abs(weights[3][1]) < 0.3 < 1.5 < min(w[1] for w in weights[:3])


def test_learned_votes_reject_symbol_junk(spark, sf001):
    counts = stored(quality_rules.text_counts(read_table(spark, sf001, "documents"), ["doc_id"]), "text-counts")
    judged = quality_rules.judge(counts).where("not base_failed").join(read_table(spark, sf001, "labels"), "doc_id")
    rows = judged.select("quality", "kept").collect()
    assert {r.quality for r in rows} == {0, 1} and all(r.kept == (r.quality == 1) for r in rows)


def test_copies_of_benchmark_items(spark):
    rng = random.Random(9)

    def prose(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [prose(40) for _ in range(20)]
    edited = [w if i % 9 else "changed" for i, w in enumerate(items[1])]
    texts = [prose(80) + items[0] + prose(9), prose(30) + edited, prose(400), items[2][:8] + prose(50), items[3]]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None), (9, "")]
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "")]
    found = decontamination.find_copies(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (4, 3)}
    whole = next(r for r in found if r.doc_id == 0)
    assert (whole.score, whole.first_word, whole.end_word) == (1.0, 80, 120)


def test_copies_with_every_fifth_word_changed(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (20, 40, 59) for _ in range(10)]
    copies = [[w if i % 5 else "changed" for i, w in enumerate(item)] for item in items]
    docs, bench = ([(i, " ".join(t)) for i, t in enumerate(texts)] for texts in (copies, items))
    found = decontamination.find_copies(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(30)]


def _copies(spark, texts, items):
    docs, bench = ([(i, " ".join(t)) for i, t in enumerate(rows)] for rows in (texts, items))
    schema = "{} long, text string"
    found = decontamination.find_copies(spark.createDataFrame(docs, schema.format("doc_id")), spark.createDataFrame(bench, schema.format("item_id")))
    return {(r.doc_id, r.item_id): r.score for r in found.collect()}


def test_common_phrases_seed_only_together():
    """Each of many made-up items holds the same phrase; a text full of it suggests none of them."""
    rng = random.Random(8)
    items = [[f"w{rng.randrange(9000)}" for _ in range(15)] + ["one", "of", "the"] + [f"w{rng.randrange(9000)}" for _ in range(15)] for _ in range(1000)]
    block = decontamination._Items(list(range(1000)), [" ".join(i) for i in items])
    seeds, word, common = block.seeds()
    assert len(common) == 1 and not np.isin(common, seeds).any()
    assert len(seeds) == len(word) == 1000 * 31 - 1000


def test_copies_equal_brute_force_alignment(spark):
    """Items made up from few phrases that all are common, copied with every fifth word changed or not at all."""
    rng = random.Random(12)
    phrases = [[f"p{i}", f"q{i}", f"r{i}", f"s{i}", f"t{i}"] for i in range(12)]
    items = [[w for _ in range(8) for w in rng.choice(phrases)] for _ in range(60)]
    items += [items[0]] * 3
    edited = [[w if i % 5 else "new" for i, w in enumerate(item)] for item in items[:20]]
    texts = [["x"] * 5 + t + ["y"] * 5 for t in [*edited, *items[20:30]]] + [["z"] * 60]

    def score(item, text):
        row, best = [0.0] * (len(text) + 1), 0.0
        for a in item:
            new = [0.0]
            for j, b in enumerate(text):
                new.append(max(0.0, row[j] + (1 if a == b else -decontamination.MISMATCH), row[j + 1] - decontamination.GAP, new[j] - decontamination.GAP))
            row, best = new, max(best, *new)
        return best

    want = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if (s := score(item, t)) >= len(item) / 2 or s >= 13}
    found = set(_copies(spark, texts, items))
    assert found <= want and len(found) >= 0.9 * len(want)
    assert {(0, 0), (0, 60), (0, 61), (0, 62)} <= found and {(20 + i, 20 + i) for i in range(10)} <= found


def test_quotes_of_long_benchmark_items(spark):
    rng = random.Random(6)
    items = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (250, 59, 59)]
    other = [f"x{i}" for i in range(50)]
    docs = [(i, " ".join(other + quote + other)) for i, quote in enumerate([items[0][120:220], items[1][30:55], items[2][:12]])]
    bench = [(i, " ".join(item)) for i, item in enumerate(items)]
    found = decontamination.find_copies(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word) for r in found) == [(0, 0, 50, 150), (1, 1, 50, 75)]


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
    assert os.environ["TOKENIZER_DIR"] and packed.where("offset + length > 1024").count() == 0


def test_pipeline_judges_rows_not_ids(spark, tmp_path):
    """Made-up documents: ids repeat or are missing, rows repeat, and a column is named like one of the labels."""
    rng = random.Random(2)
    prose = [" ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(4)]
    item = " ".join(f"b{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    schema = "doc_id long, text string, n_chars int, quality string"
    rows = [(5, prose[0]), (6, prose[1]), (5, prose[1]), (7, prose[2]), (7, prose[2]), (None, prose[3]), (None, prose[0]), (None, item), (8, None)]
    docs = spark.createDataFrame([(i, t, len(t or ""), "own") for i, t in rows], schema)
    good, unique, clean, safe = (stage for _, stage in corpus_pipeline.STAGES[:-1])
    assert good(spark, docs, str(tmp_path)).count() == len(rows)  # without labels nothing is bad
    once = unique(spark, docs, str(tmp_path))
    assert sorted(r.text for r in once.where("text is not null").collect()) == sorted([*prose, item])
    left = clean(spark, once, str(tmp_path))
    assert sorted(r.text for r in left.where("text is not null").collect()) == sorted(prose)
    assert left.where("text is null").count() == 1
    for stage in (good, unique, clean, safe):
        none = stage(spark, docs.limit(0), str(tmp_path))
        assert none.columns == docs.columns and none.count() == 0
