"""Language and toxicity models: held-out accuracy and odd rows on made-up texts."""

import math
import random
from unittest import mock

import numpy as np
from pyspark.sql import functions as F

from ranklane.llm import language, toxicity

SOUNDS = {"aa": "ka lo mi ta ne ru si".split(), "bb": "str ung ech zw auf ig ten".split()}
MARKS = ["blergh", "snarfik", "grumwald"]


def text(rng, lang, size):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(size))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, lang, rng.randrange(3, 80)), lang) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 !? \n", "bb"), (903, "qxj vvq xqz jjx " * 40, None), (904, rows[1][1].upper(), "bb")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    models = language.learn_languages(df.where("doc_id < 300"))
    got = {r.doc_id: r for r in language.identify(df, models).collect()}
    assert all(got[i].lang_pred == got[i].lang and got[i].accepted and 0.5 < got[i].score <= 1 for i in range(300, 400))
    assert [(got[i].lang_pred, got[i].score, got[i].accepted) for i in (900, 901, 902)] == [("und", 0.0, False)] * 3
    assert not got[903].accepted and got[904].lang_pred == "bb"
    assert language.learn_languages(df.where("doc_id in (900, 902)")) is None
    assert {r.lang_pred for r in language.identify(df.limit(5), None).collect()} == {"und"}
    assert language.identify(df.limit(0), models).count() == 0


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    """The texts are made up; the one with the smallest hash has many copies."""
    rows = spark.range(40).select(F.concat(F.lit("ka lo mi "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"), F.lit("aa").alias("lang"))
    first = rows.orderBy(F.xxhash64("text")).first().text
    rows = rows.unionByName(spark.range(500).select(F.lit(first).alias("text"), F.lit("aa").alias("lang")))
    models = language.learn_languages(rows, texts_per_language=20)
    assert len(models.known) > len(language.learn_languages(rows.where(F.col("text") == first)).known)
    keyed = rows.withColumn("doc_id", F.xxhash64("text"))
    labels = keyed.select("doc_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("toxic"))
    with mock.patch.object(toxicity, "CompressionModel", lambda *sides: sides):
        assert [len(set(side)) for side in toxicity.learn_toxicity(keyed, labels, texts_per_label=20)] == [20, 20]


def test_character_chances_add_up_to_one():
    words = [b"abab", b"abc", b"ba", b"cab"]
    grams = language.Grams(words)
    model = language.CharacterModel(grams, np.array([3, 1, 2, 5]))
    chance = lambda g: model.chances(g, g.at[2:3])[0]
    seen = sum(chance(language.Grams([b"ab" + c])) for c in (b"a", b"b", b"c", b""))
    unseen = (language.ALPHABET - 4) * chance(language.Grams([b"abz"]))
    assert math.isclose(seen + unseen, 1)


def test_rare_languages_add_to_the_toxic_dictionary():
    """The marked words are made up and stand for insults; 2% of the toxic texts are in the second language."""
    rng = random.Random(12)
    texts = lambda lang, n, *mark: [" ".join([text(rng, lang, 20), *mark]).encode() for _ in range(n)]
    toxic = texts("aa", 1470, "blergh") + texts("bb", 30, "snarfik")
    found = toxicity.typical_pieces(toxic, texts("aa", 1000) + texts("bb", 500), 600)
    assert b"blergh" in found and b"snarfik" in found


def test_toxicity_of_held_out_texts(spark):
    """The marked words are made up and stand for insults."""
    rng = random.Random(11)
    rows = []
    for i in range(900):
        words = text(rng, "aa", rng.randrange(20, 120)).split()
        for _ in range(2 + len(words) // 20 if i % 3 == 0 else 0):
            words[rng.randrange(len(words))] = rng.choice(MARKS)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(2000, None, None), (2001, "", None), (2002, "!!", None), (2003, "ka " * 200_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("predicted", F.lit("clash"))
    model = toxicity.learn_toxicity(df, df.where("doc_id < 600").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(df, model).collect()}
    right = sum(got[i].predicted == (i % 3 == 0) for i in range(600, 900))
    assert right >= 285 and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].predicted for i in (2000, 2001, 2002, 2003)] == [0, 0, 0, 0]
    assert toxicity.learn_toxicity(df, df.where("toxic = 0")) is None
    assert {r.score for r in toxicity.score_toxicity(df.limit(3), None).collect()} == {0.0}
