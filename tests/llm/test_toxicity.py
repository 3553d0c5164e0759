"""Disguised spellings, held-out accuracy and odd rows. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from payvault.llm import toxicity
from payvault.llm.toxicity import Scorer, Spelling, ToxicityModel

INSULTS = ["idiot", "moron", "loser", "stupid"]
PLAIN = "the quick red fox jumps over some lazy dogs and then runs home with all its old friends".split()


def texts(number, seed):
    rng = random.Random(seed)
    for i in range(number):
        words = rng.choices(PLAIN, k=60) + ["".join(rng.choices("aeioutrnsl", k=6)) for _ in range(20)]
        rng.shuffle(words)
        if i % 5 == 0:
            words[rng.randrange(80)] = rng.choice(INSULTS)
        yield " ".join(words), int(i % 5 == 0)


@pytest.fixture(scope="module")
def model():
    return ToxicityModel().fit(list(texts(1000, 1)))


def test_disguises_are_read():
    spelling = Spelling()
    spelling.learn([*INSULTS, *PLAIN])
    for written, word in {"1d10t": "idiot", "m0r0n": "moron", "l.o.s.e.r": "loser", "$tuuuupid": "stupid", "l0$er": "loser"}.items():
        assert spelling.read(written) == word


def test_held_out_accuracy(model):
    scorer = Scorer(model)
    assert all((scorer.score(text) >= 0.5) == bool(label) for text, label in texts(500, 2))


def test_disguised_insults_score_as_plain_ones(model):
    scorer = Scorer(model)
    for text in ("what an 1d10t!", "you i d i o t now", "Stuuupid.", "a l-o-s-e-r"):
        assert scorer.score(text) >= 0.5, text
    assert max(map(scorer.score, ["", "the fox", "call 555 1234", "2024-01-02 10:00", "a" * 5000, "x1 " * 5000])) < 0.5


def test_insults_are_found_anywhere_in_a_spelled_out_run(model):
    scorer = Scorer(model)
    sentence = "the old fox runs home with all its friends and you are an idiot over there"
    for text in ("you are a i d i o t", "a n i d i o t", "u r a 1 d 1 o t !", " ".join(sentence.replace(" ", "")), "x " * 3000 + "m o r o n"):
        assert scorer.score(text) >= 0.5, text
    clean = " ".join(sentence.replace("idiot", "fox").replace(" ", ""))
    assert max(map(scorer.score, [clean, "x " * 3000, "1 2 3 4 5 6 7 8 9", "a b c d e f g h"])) < 0.5


def test_insults_with_repeated_letters_are_found(model):
    scorer = Scorer(model)
    for text in ("iidiot", "an idioot, really", "idi" + "o" * 40 + "t", "Moorron?", "m" * 500 + "oron!"):
        assert scorer.score(text) >= 0.5, text
    assert max(map(scorer.score, ["all", "jumps off", "see the moon", "o" * 500, "ab" * 500 + "oo"])) < 0.5


def test_copies_of_a_toxic_text_do_not_make_its_words_toxic():
    copies = [("unique passage about gardening idiot", 1)] * 200
    scorer = Scorer(ToxicityModel().fit([*texts(500, 3), *copies]))
    assert scorer.score("gardening passage") < 0.5 <= scorer.score("idiot")


def test_an_insult_that_always_follows_the_same_words_counts():
    plain = [text for text, label in texts(1250, 5) if not label]
    sample = [(f"{text} you are an idiot", 1) for text in plain[:200]] + [(text, 0) for text in plain[200:]]
    scorer = Scorer(ToxicityModel().fit(sample))
    assert scorer.score("you are an idiot") >= 0.5 > scorer.score(plain[300])


def test_near_equal_texts_are_one_group():
    rng = random.Random(8)
    plain = [" ".join(rng.choices(PLAIN, k=4) + ["".join(rng.choices("aeioutrnsl", k=5)) for _ in range(60)]) for _ in range(40)]
    changed = [text.replace(text.split()[30], "changed") for text in plain]
    groups = toxicity.near_equal(plain + changed + [""])
    assert groups[:40] == groups[40:80] and len(set(groups)) == 41


def test_letters_may_stand_any_space_apart(model):
    scorer = Scorer(model)
    for gap in ("  ", "\t", "\n", " \n "):
        assert scorer.score(f"you {gap.join('idiot')} now") >= 0.5


def test_long_chains_of_words_are_read(model):
    scorer = Scorer(model)
    assert scorer.score("well,you.are.a.very.silly.old.man.and.an.1d10t") >= 0.5
    assert scorer.score("well,you.are.a.very.silly.old.man.and.an.uncle") < 0.5


def test_best_reading_equals_trying_all():
    spelling = Spelling()
    spelling.learn([*INSULTS, *PLAIN])
    rng = random.Random(6)
    for _ in range(60):
        written = "".join(rng.choices("1d0t5-aao", k=rng.randint(1, 6)))
        readings = [("", 0.0)]
        for run in toxicity.EQUAL.finditer(written):
            letters = [(c, 1.0) for c in toxicity.DISGUISES.get(run[1], "")] + [(run[1], 0.0)] * run[1].isalpha()
            size = len(run[0])
            options = [(c * n, k * n + (n < size)) for c, k in letters for n in {1, min(2, size)}]
            options += [("", 1.0)] * (run[1] in toxicity.SEPARATORS)
            readings = [(text + piece, cost + price) for text, cost in readings for piece, price in options]

        def total(text, cost):
            padded = f"  {text} "
            return cost + sum(spelling.cost(padded[i : i + 2], padded[i + 2]) for i in range(len(text) + 1))

        best = min(total(*reading) for reading in readings)
        assert any(text == spelling.read(written) and abs(total(text, cost) - best) < 1e-9 for text, cost in readings)


def test_long_labelled_texts_teach_and_bound_the_sample(spark):
    docs = spark.createDataFrame([(i, f"{'word ' * 5000}{i} idiot") for i in range(30)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, toxic int")
    seen = toxicity.fit_model(docs, marks).spelling.seen
    assert [seen.get("idiot"), seen.get("word")] == [30, 30 * 5000]


def test_every_labelled_text_teaches(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('fox number ', id, if(id % 10 = 0, ' idiot', ' friend')) as text")
    model = toxicity.fit_model(docs, docs.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic"))
    assert [model.spelling.seen.get(word) for word in ("fox", "idiot", "friend", "loser")] == [12_000, 1_200, 10_800, 0]
    assert model.spelling.total == 36_000 and Scorer(model).score("1d10t") >= 0.5 > Scorer(model).score("friend")


def test_tables_and_lists_teach_the_same(spark):
    rng = random.Random(9)
    sample = [*texts(600, 7), *(("see the moon over a unique hill idiot " + rng.choice(PLAIN), 1) for _ in range(60)), ("all good", 0)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(sample)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(sample)], "doc_id long, toxic int")
    table, plain = toxicity.fit_model(docs, marks), ToxicityModel().fit(sample)
    assert table.weights == plain.weights and table.weights
    assert (table.spelling.trigrams, table.spelling.pairs) == (plain.spelling.trigrams, plain.spelling.pairs)
    assert (table.spelling.total, table.spelling.new_word) == (plain.spelling.total, plain.spelling.new_word)
    words = {word for text, _ in sample for word in text.split()}
    assert all(table.spelling.seen.get(word) == plain.spelling.seen[word] for word in words)
    assert {word for word in words if word in table.doubled} == plain.doubled


def test_odd_rows(spark):
    rows = [(i, text) for i, (text, _) in enumerate(texts(400, 4))]
    marks = [(i, label) for i, (_, label) in enumerate(texts(400, 4))] + [(None, 1), (3, None), (5, 1), (999, 1)]
    docs = spark.createDataFrame([*rows, (None, "an idiot"), (7, None), (7, None), (8, "")], "doc_id long, text string")
    docs = docs.withColumn("score", F.lit("x"))
    model = toxicity.fit_model(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
    scored = toxicity.score_texts(docs, model).collect()
    assert len(scored) == 404 and all(0 <= r.score <= 1 for r in scored)
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns and left.count() == 320 + 3
    unlabelled = toxicity.fit_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_texts(docs, unlabelled).agg(F.max("score")).first()[0] == 0
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
