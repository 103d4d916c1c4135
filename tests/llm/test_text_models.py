"""Language identification and toxicity on held-out made-up texts."""

import corpus_pipeline
from tabforge.llm import language, toxicity
from tests.llm.samples import ODD_TEXTS, made_up_text

SOUNDS = {"aa": "ka lo mi ren tu", "bb": "sch ung eit ver zu", "cc": "eau oui ent ais qu"}


def test_language_of_held_out_texts(spark):
    rows = [(100 * k + i, made_up_text(100 * k + i, 40, sounds), lang)
            for k, (lang, sounds) in enumerate(SOUNDS.items()) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id % 3 <> 0"))
    got = language.identify(df.where("doc_id % 3 = 0"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate([*ODD_TEXTS, "123 !?"])], df.schema)
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [found[i] for i in (0, 1, 2, 10)] == ["und"] * 4 and all(found[i] in SOUNDS for i in range(3, 10))
    nothing = language.train(df.limit(0))
    assert {r.lang_pred for r in language.identify(df, nothing).collect()} == {"und"}


def test_languages_are_learned_behind_a_common_opening(spark):
    opening = made_up_text(1, 200, "po wa ne")
    rows = [(100 * k + i, f"{opening} {made_up_text(100 * k + i, 600, sounds)}", lang)
            for k, (lang, sounds) in enumerate(SOUNDS.items()) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    plain = spark.createDataFrame([(k, made_up_text(900 + k, 40, sounds), lang) for k, (lang, sounds) in enumerate(SOUNDS.items())], df.schema)
    assert all(r.lang == r.lang_pred for r in language.identify(plain, language.train(df)).collect())


def test_short_documents_pass_the_language_stage(spark):
    rows = [(i, made_up_text(i, 40), "aa") for i in range(30)]
    # Made-up texts: short ones, ones without letters, and a long one of no language.
    rows += [(i, text, None) for i, text in enumerate(["A.", "Wö.", "Xq z", "12 !", "", None, "xq wj zx qj xw jz " * 5], 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert kept == set(range(33))


def test_toxic_words_are_found(spark):
    # Made-up insults stand for real ones.
    texts = [(i, made_up_text(i) + (" vile grubwit" if i % 4 == 0 else "") + " " + made_up_text(i + 1000), "x") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id % 3 <> 1"))
    got = toxicity.score(docs, model).where("doc_id % 3 = 1").collect()
    assert all((r.toxicity >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in got)
    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], docs.schema)
    assert all(0 <= r.toxicity < toxicity.THRESHOLD for r in toxicity.score(odd, model).collect())
    untaught = toxicity.train(docs, labels.limit(0))
    assert {r.toxicity for r in toxicity.score(docs, untaught).collect()} == {0.5}
