"""Language identification by held-out accuracy, on made-up words of several made-up languages."""

import random

import numpy as np
import pytest

from farelens.llm.language_id import codewords, document_languages, fit_languages, identify_languages


def made_up_text(language: int, words: int, pick: random.Random) -> str:
    letters = "abcdefghijklmnopqrstuvwxyzéàñü"
    own = random.Random(language)
    syllables = ["".join(own.choices(letters, k=3)) for _ in range(40)]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.mark.parametrize("languages", [2, 4, 7, 12, 40])
def test_codewords_differ_in_several_bits(languages):
    code = codewords(languages)
    assert code.shape[0] == languages and set(np.unique(code)) == {0, 1}
    assert all(set(bits) == {0, 1} for bits in code.T.tolist())
    distance = (code[:, None] != code[None]).sum(axis=2) + 99 * np.eye(languages)
    assert distance.min() >= {2: 1, 4: 4}.get(languages, 6)


@pytest.mark.parametrize("languages", [3, 12])
def test_held_out_texts_get_their_language(spark, languages):
    pick = random.Random(1)
    rows = [(i, made_up_text(i % languages, pick.randint(4, 80), pick), f"l{i % languages:02}") for i in range(600)]
    docs = spark.createDataFrame(rows, "score long, text string, lang string")
    model = fit_languages(docs.where("score < 400"))
    got = identify_languages(docs.where("score >= 400").withColumnRenamed("score", "id"), model, ("id", "lang")).collect()
    assert len(got) == 200 and np.mean([row.lang == row.lang_pred for row in got]) > 0.97
    assert all(0 <= row.score <= 1 for row in got)
    both = made_up_text(0, 60, pick) + " " + made_up_text(1, 60, pick)
    unsure = identify_languages(spark.createDataFrame([(1, both)], "doc_id long, text string"), model).first()
    assert unsure.score <= max(row.score for row in got)


def test_odd_texts(spark):
    pick = random.Random(2)
    learn = spark.createDataFrame([(made_up_text(i % 2, 30, pick), "ab"[i % 2]) for i in range(40)] + [(None, "a"), ("text", None)], "text string, lang string")
    odd = spark.createDataFrame(list(enumerate([None, "", " ", "12 — 3!", "É", made_up_text(1, 20_000, pick)])), "doc_id long, text string")
    got = [row.lang_pred for row in sorted(identify_languages(odd, fit_languages(learn)).collect())]
    assert got[:4] == ["und"] * 4 and got[4] in "ab" and got[5] == "b"
    assert {row.lang_pred for row in identify_languages(odd, fit_languages(learn.limit(0))).collect()} == {"und"}
    only = [row.lang_pred for row in sorted(identify_languages(odd, fit_languages(learn.where("lang = 'a'"))).collect())]
    assert only == ["und"] * 4 + ["a"] * 2
    assert identify_languages(odd.limit(0), fit_languages(learn)).collect() == []


def test_languages_of_documents(spark, sf001):
    got = document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 300 and np.mean([row.lang == row.lang_pred for row in got]) > 0.99
