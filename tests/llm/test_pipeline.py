"""The corpus pipeline on small documents made up for the test."""

import hashlib
import random

import corpus_pipeline
from slotweave.llm.bpe import decoded
from slotweave.llm.queries import word_tokenizer


def test_stages_keep_columns_and_decide(spark, tmp_path):
    rng = random.Random(9)
    words = "the of and with this that house garden river stone".split()
    rows = [(i, " ".join(rng.choices(words, k=40)), rng.choice(["en", "en", None]), f"s{i % 3}", None) for i in range(90)]
    rows += [(100, rows[0][1], "en", "s0", 5), (101, "12 34", "en", "s1", 5), (102, None, None, None, None), (102, None, None, None, None),
             (103, "Keep the password: Zx8Qv2Lm5Np7Rt4Wy6Bc in this house", "en", "s2", 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], str(tmp_path)).cache())
    assert all(d.columns == docs.columns for d in seen[:-1])
    ids = [sorted(r.doc_id for r in d.collect()) for d in seen]
    assert ids[1] == [*range(90), 100, 103]
    assert ids[2] == ids[3] == [*range(90), 103]
    assert seen[3].where("doc_id = 103").first().text == "Keep the [secret] in this house"
    assert set(ids[4]) < set(ids[3]) and ids[4] == ids[5]
    assert all(r.n_tokens == len(r.ids) > 0 for r in seen[-1].collect())
    back = decoded(seen[-1], word_tokenizer())
    assert all(r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest() for r in back.collect())
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == ids[5]


def test_documents_without_any_language_label_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a house by the river", None), (2, "12 34", None), (3, None, None), (4, "été", None)],
                                 "doc_id bigint, text string, lang string")
    got = corpus_pipeline.with_language(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [1, 4]


def test_missing_languages_are_predicted(spark, tmp_path):
    words = {"en": "the of and with this that", "de": "der und nicht für über ein"}
    rows = [(i, words[g], g) for i, g in enumerate(["en", "de"] * 20)] + [(50, "with that and this", None), (51, "nicht über der", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.with_language(spark, docs, str(tmp_path)).collect()}
    assert got == {i: g for i, _, g in rows} | {50: "en", 51: "de"}
