"""Corpus operators on small made-up rows with nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import chat_format, contamination, fingerprints, language_model, near_duplicates, packing, quality, rows, sharding, token_counts, toxicity
from shelfwise.llm.components import connected_components
from shelfwise.llm.words import Words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = "river stone lamp garden winter bottle paper ladder copper window market thread engine forest silver candle".split()


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n)).capitalize() + "."


def table(spark, texts, first=1):
    return spark.createDataFrame([(i, t, None, "s", None, 0.5) for i, t in enumerate(texts, first)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 200)
    return [None, "", " \n\t", "One", "one", base, base, base.replace("river", "River"), base + " more", prose(2, 30_000), "café ΣΑΣ 12.5kg <|endoftext|> It's", "\\- </s>"]


def test_words_are_named_by_their_bytes():
    words = Words(pa.array(["A b", None, "a\x0bB  a", "x" * 9000]))
    assert words.counts.tolist() == [2, 0, 3, 1]
    assert words.hashes[0] == words.hashes[2] == words.hashes[4] and words.hashes[1] == words.hashes[3]


def test_components_of_a_long_path_and_a_hub(spark):
    path, hub = [(i, i + 1) for i in range(40)], [(1000, i) for i in range(900, 950)]
    edges = spark.createDataFrame([*path, *hub, (7, 7), (1, 2)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([1000, *range(900, 950)], 900)}


def brute_groups(texts, n, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize(("task_shingles", "task_sketches"), [(near_duplicates.TASK_SHINGLES, near_duplicates.TASK_SKETCHES), (400, 7)])
def test_near_duplicates_equal_brute_force(spark, odd_texts, task_shingles, task_sketches):
    words = prose(3, 120).split()
    near = [" ".join(w if random.Random(k * 999 + i).random() > 0.02 else "changed" for i, w in enumerate(words)) for k in range(25)]
    texts = [*odd_texts, " ".join(words), *near]
    found = near_duplicates.near_duplicates(table(spark, texts, 0), 4, 80, task_shingles=task_shingles, task_sketches=task_sketches).orderBy("doc_id").toPandas()
    group, sizes = brute_groups(texts, 4, 80)
    assert found.component_id.tolist() == group
    assert found.n_shingles.tolist() == sizes
    assert found.kept.tolist() == [g == i for i, g in enumerate(group)]


def test_shards_fit_also_for_one_frequent_key(spark):
    one_key = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(10).alias("n"), F.lit("x").alias("shard"))
    others = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 3, 9999).when(F.col("id") > 9, F.col("id")).cast("int").alias("n"), F.lit("x").alias("shard"))
    found = sharding.assign_shards(one_key.union(others), F.col("n"), limit=2000).toPandas()
    sums = found.fillna({"n": 0}).groupby("shard").agg(n=("n", "sum"), rows=("n", "size"), told=("shard_bytes", "max"))
    assert len(found) == 3500 and (sums.n == sums.told).all()
    assert ((sums.n <= 2000) | (sums.rows == 1)).all()


def test_likelihood_of_odd_texts(spark, odd_texts):
    texts = [*odd_texts, *(prose(i) for i in range(20, 60)), prose(25)]
    found = language_model.score_texts(table(spark, texts, 0), F.col("doc_id") != len(texts) - 1).toPandas().set_index("doc_id")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for t in texts]
    counts = Counter(w for t in tokens[:-1] for w in t)
    total = sum(counts.values()) + len(counts) + 1
    for i, own in enumerate(tokens):
        assert found.loc[i].n_tokens == len(own) and found.loc[i].n_known == sum(counts[w] > 0 for w in own)
        assert found.loc[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in own))
    assert (found.score <= 0).all() and found.score.iloc[-1] > found.base_score.iloc[-1] / 2


def test_weights_make_a_distribution():
    cells, counts = np.array([0, 41**3 * 12 + 5, 41**3 * 12 + 41**2 * 3]), np.array([3, 10, 2])
    weights = language_model.fit_weights(cells, counts, 100)
    assert np.allclose(weights.sum(axis=1), 1) and (weights > 0).all()


def labelled(spark, bad):
    good_texts = [prose(i, 40 + i % 50) for i in range(300)]
    return table(spark, [bad(t, i) if i % 3 == 0 else t for i, t in enumerate(good_texts)], 0)


def test_quality_of_held_out_texts(spark):
    docs = labelled(spark, lambda t, i: t.upper().replace(" ", "!! "))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, F.col("doc_id") < 200)
    found = quality.score_quality(docs.union(table(spark, [None, ""], 900)), model).toPandas()
    held = found[(found.doc_id >= 200) & (found.doc_id < 300)]
    assert ((held.score >= 0.5) == (held.doc_id % 3 > 0)).mean() > 0.95
    assert found.score.between(0, 1).all() and found.columns.tolist() == docs.columns
    assert quality.fit_quality(docs, labels.limit(0)).prior == 0.5


def test_dictionaries_draw_on_all_texts():
    # Made up: one long text of blocks that say where they are, then many short ones.
    short = [b"short %06d" % i for i in range(50)]
    long = b"".join(b"%08d" % i * (quality.BLOCK_BYTES // 8) for i in range(100))
    seen = quality.drawn_blocks([long, *short], most=10 * quality.BLOCK_BYTES)
    assert set(short) <= set(seen) and len(seen) == 50 + 9
    assert max(int(b[:8]) for b in seen if b not in short) > 20  # not the long text's first blocks


def test_sample_has_a_bound_in_bytes(spark):
    docs = table(spark, ["x" * 10] * 100 + ["y" * 11])
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 102)], "doc_id long, toxic int")
    texts, y = rows.labelled_sample(docs, labels, "toxic", F.lit(True), 200, most_bytes=640)
    assert texts == ["x" * 10] * 64 and set(y) == {0, 1}


def test_shards_are_written_whole(spark, tmp_path):
    docs = table(spark, [None, "", *(prose(i, 40) for i in range(60))]).union(table(spark, [None, "again"]))
    written = sharding.write_shards(docs, str(tmp_path / "shards"), F.octet_length("text"), limit=3000)
    assert sorted(map(str, written.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    sizes = written.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n"), F.max("shard_bytes").alias("told")).collect()
    assert len(sizes) > 5 and all(r.n == r.told <= 3000 for r in sizes)
    assert len([p for p in (tmp_path / "shards").iterdir() if p.name.startswith("shard=")]) == len(sizes)


def test_unused_words_are_left_out_in_place():
    column = (np.arange(3 << 20) % 7).astype(np.int32)
    sentence = np.arange(3 << 20, dtype=np.int32)
    used = np.array([True, False, False, True, True, False, True])
    kept = used[column]
    want = sentence[kept], (np.cumsum(used) - 1)[column[kept]]
    found = toxicity._narrowed(sentence, column, used)
    assert all(np.array_equal(*pair) for pair in zip(found, want, strict=True))
    assert np.shares_memory(found[0], sentence) and np.shares_memory(found[1], column)


def test_toxicity_and_its_sentences(spark):
    docs = labelled(spark, lambda t, i: f"{t} You utter blockhead {WORDS[i % 16]}. {t}")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 200)
    held = toxicity.score_toxicity(docs.where("doc_id >= 200"), model).toPandas()
    assert ((held.score >= 0.7) == (held.doc_id % 3 == 0)).mean() > 0.95
    assert all("blockhead" in r["sentence"] for r in toxicity.toxic_sentences(docs.where("doc_id >= 200"), model).collect())
    assert toxicity.score_toxicity(table(spark, [None, "", " . "]), model).agg(F.max("score")).first()[0] == 0


def test_packed_pieces_are_the_texts(spark, odd_texts, tokenizer):
    from tokenizers import Tokenizer

    texts = [*odd_texts, *(prose(i, 300) for i in range(30))]
    pieces = packing.pack_documents(table(spark, texts, 0), tokenizer, end_id=2, tokens=512).toPandas()
    plain = Tokenizer.from_file(tokenizer)
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == np.cumsum([0, *own.length[:-1]]).tolist() and set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length[:-1]]).tolist() and own.length.sum() <= 512
    assert pieces.length.sum() / (512 * pieces.sequence_id.nunique()) > 0.95


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = [random.Random(i).randrange(1, 101) for i in range(300)]
    room, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_ = next((b for b, left in enumerate(room) if left >= sizes[i]), len(room))
        room += [100] * (bin_ == len(room))
        want[i], room[bin_] = bin_, room[bin_] - sizes[i]
    assert packing.first_fit_decreasing(sizes, 100)[0] == [want[i] for i in range(len(sizes))]


def test_counts_follow_edits(spark, odd_texts, tokenizer):
    edits = F.expr("array(struct(3 as at, 9 as length, 'x y' as text), struct(900 as at, 0 as length, null as text), struct(0 as at, 40 as length, ' ' as text))")
    counted = token_counts.count_tokens(table(spark, odd_texts), tokenizer).withColumn("edits", F.when(F.col("doc_id") != 6, edits))
    found = token_counts.apply_edits(counted, tokenizer)
    assert found.drop("tokens", "segment_chars", "segment_tokens").count() == len(odd_texts)
    again = token_counts.count_tokens(found.select("doc_id", "text", F.col("tokens").alias("followed")), tokenizer)
    assert again.where("followed != tokens").count() == 0
    assert found.where("doc_id = 10").first()["encoded_chars"] < 2000


def test_counts_follow_edits_with_other_white_space(spark, tokenizer):
    # Made up: characters that part words for Python but not for the tokenizer.
    edits = F.expr("array(struct(1 as at, 0 as length, 'a\\u001cb\\u00a0c\\u2003d' as text))")
    counted = token_counts.count_tokens(table(spark, ["one two", ""]), tokenizer).withColumn("edits", edits)
    found = token_counts.apply_edits(counted, tokenizer).select("doc_id", "text", F.col("tokens").alias("followed"))
    assert found.first()["text"] == "oa\x1cb\xa0c\u2003dne two"
    assert token_counts.count_tokens(found, tokenizer).where("followed != tokens").isEmpty()


def test_conversations_can_be_read_back(spark):
    said = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\-</s>"), (1, 2, None, None), (2, 1, "tool\n", "<s><s>"), (2, 0, "system", ""), (None, None, "user", "[INST[INST]")]
    made = chat_format.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in made.collect()}
    assert list(chat_format.read_turns([found[1]["text"]])) == [("user", said[0][3]), ("assistant", said[1][3]), ("", "")]
    assert list(chat_format.read_turns([found[2]["text"]])) == [("system", ""), ("tool\n", "<s><s>")]
    span = found[1]["learnt"][0]
    assert chat_format.unescape(found[1]["text"][span["start"] : span["end"]]) == said[1][3]
    assert chat_format.conversation_digests(made).where("n_turns = 3 and loss_chars = 6").count() == 1


def test_templates_fold_constants_and_read_messages_only():
    assert chat_format.parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% else %}d{% endif %}") == (chat_format.Const("abCd"),)
    write = chat_format.compile_template("{% for m in messages %}{{ loop.index }}{% if not loop.first and m.role != 'a' %}+{% endif %}{{ m.__class__ }}{% endfor %}")
    assert "".join(t for t, _ in write([{"role": "a"}, {"role": "b"}])) == "12+"
    for wrong in ("{% for m in messages %}", "{{ a b }}", "{{ a | exec }}", "{% import os %}", "{{ f(1) }}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.parse(wrong)


def test_fingerprints_share_passages(spark, odd_texts):
    text, other = prose(5, 2000), prose(6, 2000)
    half = len(text) // 2
    df = spark.createDataFrame([(text, text), (text, "shifted " + text), (text, text[:half] + other[half:]), (text, other), (None, ""), ("", "a")], "a string, b string")
    near = [r[0] for r in fingerprints.with_fingerprints(df, {"a": "x", "b": "y"}).select(fingerprints.likeness("x", "y")).collect()]
    assert near[0] == near[4] == 1 and near[1] > 0.9 and 0.1 < near[2] < 0.6 and near[3] < 0.1 and near[5] == 0
    together, alone = fingerprints.fingerprints(pa.array(odd_texts, pa.string())), [fingerprints.fingerprints(pa.array([t], pa.string()))[0] for t in odd_texts]
    assert together == alone


def test_fingerprints_of_long_texts_show_short_differences_and_passages(spark):
    text, other, passage = prose(7, 4000), prose(8, 4000), prose(9, 50)
    df = spark.createDataFrame([(text, text.replace(text[9000:9060], "another sentence")), (f"{text} {passage} é", f"{passage} {other}"), (None, "")], "a string, b string")
    found = fingerprints.with_fingerprints(df, {"a": "x", "b": "y"}, {"a": "p", "b": "q"}).withColumn("near", fingerprints.likeness("x", "y")).collect()
    assert found[0]["x"] != found[0]["y"] and 0.99 < found[0]["near"] < 1
    named = []
    for whole, phrases in ((found[1]["a"], found[1]["p"]), (found[1]["b"], found[1]["q"])):
        data, starts = whole.encode(), [p["start"] for p in phrases]
        pieces = [data[i:j] for i, j in zip(starts, [*starts[1:], len(data)], strict=True)]
        assert b"".join(pieces) == data
        named.append({p["name"]: piece for p, piece in zip(phrases, pieces, strict=True)})
    shared = named[0].keys() & named[1].keys()
    assert all(named[0][k] == named[1][k] for k in shared) and found[1]["near"] > 0
    assert sum(len(named[0][k]) for k in shared if named[0][k] in passage.encode()) > len(passage) / 2
    assert found[2]["p"] == found[2]["q"] == [] and found[2]["near"] == 1


def test_questions_are_found_with_other_values(spark):
    question = "Anna has 12 red apples and buys 7 kg more from the old farmer near the mill before 12 guests arrive"
    changed = question.replace("Anna", "Boris").replace("12", "30").replace("7 kg", "1,250.5 lb")
    inconsistent = question.replace("12 red", "30 red")
    texts = [f"{prose(1)}\n{question.upper()} {prose(2)}", f"{prose(3)} {changed} {prose(4)}", inconsistent, prose(5), None, "", "short one", "a short one here"]
    asked = spark.createDataFrame([(1, question), (1, question), (2, "short one"), (3, None), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in contamination.find_questions(table(spark, texts, 0), asked).collect()}
    assert found.pop((2, 1), False) is False
    assert found == {(0, 1): False, (1, 1): True, (6, 2): False, (7, 2): False}


def test_short_and_dense_questions_are_found_with_other_values(spark):
    # made-up questions, each followed by texts that ask the same with other values
    cases = [
        ("If a farmer sells eggs every day how many remain after 30 days", [("30", "40")]),
        ("On the way home from school Anna counts the lamps of every street she takes", [("Anna", "Anna Maria")]),
        ("A box of 3 cm by 4 cm by 5 cm holds 6 g and 7 mg of salt how heavy are 8 kg", [("3 cm by 4 cm by 5 cm", "13 inch by 14 inch by 15 inch"), ("6 g", "16 lb"), ("8 kg", "18 oz")]),
        ("Sort these marks of a class 3 4 5 6 7 8 9 10 11", [("3 4 5 6 7 8 9 10 11", "21 22 23 24 25 26 27 28 29")]),
        ("Stir 3/4 cup of sugar into 3 cups of warm milk and wait until it has dissolved", [("3/4 cup", "1/2 cup"), ("3 cups", "5 cups")]),
    ]
    texts = []
    for question, edits in cases:
        for old, new in edits:
            assert old in question
            question = question.replace(old, new)
        texts.append(f"{prose(1).lower()} {question} {prose(2).lower()}")
    others = ["1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16", "A box of 3 cm by 4 cm by 5 cm", cases[1][0].replace("Anna", "Boris")[:60]]
    asked = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(cases)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["changed"], r["matched_words"] <= r["question_words"]) for r in contamination.find_questions(table(spark, texts + others, 0), asked).collect()}
    assert found == {(i, i): (True, True) for i in range(len(cases))}


def test_documents_with_any_question_of_one_build(spark):
    # made-up questions of one build and of another, and documents that contain them whole, in part or not at all
    build = "{} packs {} pears into every basket and carries {} baskets over the bridge before the market opens".format
    asked = [build("Anna", i, i + 1) for i in range(10, 30)] + ["Name all rivers that flow north from the old mountain road", None, ""]
    texts = [f"{prose(i)} {build('Boris', 70 + i, 90)} {prose(i + 1)}" for i in range(5)]
    texts += [f"{prose(8)} {asked[20].lower()}", "Carl packs 9 pears into every basket", asked[13], None, "", prose(9)]
    benchmark = spark.createDataFrame(list(enumerate(asked)) * 2, "item_id long, text string")
    docs = table(spark, texts)
    found = sorted(r["doc_id"] for r in contamination.documents_with_questions(docs, benchmark).collect())
    pairs = {r["doc_id"] for r in contamination.find_questions(docs, benchmark).collect()}
    assert found == sorted(pairs) == [1, 2, 3, 4, 5, 6, 8]
    assert contamination.documents_with_questions(docs, benchmark.limit(0)).isEmpty()


def test_frequent_keys_are_joined_over_several_tasks(spark):
    many = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    ones = many.groupBy("k").agg(F.count("*").alias("size"), F.max("id").alias("last"))
    found = rows.join_dealt(many, ones, "k", "size", 5000)
    assert found.count() == 5000 and found.where("k = 0").agg(F.min("last"), F.count("*")).first() == (4998, 1667)


def test_operators_take_empty_tables(spark, tokenizer):
    none = table(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicates(none), sharding.assign_shards(none, F.octet_length("text")), language_model.score_texts(none, F.lit(True)),
        packing.pack_documents(none, tokenizer, 2), token_counts.count_tokens(none, tokenizer), fingerprints.with_fingerprints(none, {"text": "f"}),
        quality.score_quality(none, quality.fit_quality(none, labels)), toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
        contamination.find_questions(none, spark.createDataFrame([], "item_id long, text string")),
        chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize(("stage", "module", "fit", "score"), [(corpus_pipeline.keep_good, quality, "fit_quality", 1.0), (corpus_pipeline.drop_toxic, toxicity, "fit_toxicity", 0.0)])
def test_models_are_fitted_on_labels_of_documents_left(spark, tmp_path, monkeypatch, stage, module, fit, score):
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    given = []

    def record(docs, labels):
        given.extend(sorted(r["doc_id"] for r in labels.collect()))
        return lambda column: np.full(len(column), score)

    monkeypatch.setattr(module, fit, record)
    assert stage(spark, table(spark, ["a", "b", "c"], 7), str(tmp_path)).count() == 3
    assert given == [7, 8, 9]


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    question = prose(77, 30)
    texts = [prose(i, 80) for i in range(100, 130)]
    docs = spark.createDataFrame(
        [(None if i < 3 else i, t, "en", None, 1) for i, t in enumerate(texts)] + [(5, texts[5], "en", None, 1), (None, texts[0], "en", None, 1), (200, f"{texts[9]} {question} {texts[10]}", "en", "s", 1)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(3, 20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for (_, stage), rows_left in zip(corpus_pipeline.STAGES, [33, 33, 31, 30, 30], strict=True):
        kept = rows.stored(stage(spark, kept, folder), "stage")
        assert kept.count() == rows_left
    assert corpus_pipeline.run(spark, folder).agg(F.sum("length")).first()[0] == kept.agg(F.sum("length")).first()[0]
