"""Language identification: held-out accuracy, codewords and odd texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wqflow.llm import language


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, folder).join(known, "doc_id").where("held_out")
    right = {r.lang: r.right for r in rows.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).collect()}
    assert len(right) == 4 and min(right.values()) > 0.98


def test_odd_texts(spark):
    # Made-up snippets: two languages that share no letters, and texts that say nothing.
    texts = [(i, "oto moto " * (i + 1), "aa") for i in range(9)] + [(10 + i, "ÿße üßÿe " * (i + 1), "bb") for i in range(9)]
    texts += [(20, None, "aa"), (21, "", None), (22, "12 + 3 = \n", "bb"), (23, "MOTO", None), (24, "üße", None), (25, "moto " * 400_000, None)]
    texts += [(26, "oto moto üße üßÿe", None), (0, "oto moto ", "aa")]
    documents = spark.createDataFrame([(*row, "x", "y") for row in texts], "doc_id long, text string, lang string, score string, lettered string")
    rows = language.identify(documents, language.fit_languages(documents, F.lit(True))).collect()
    got = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == len(texts) and [got[i] for i in range(20, 26)] == ["und", "und", "und", "aa", "bb", "aa"]
    assert all(got[i] == "aa" and got[10 + i] == "bb" for i in range(9))
    assert {r.doc_id: r.score for r in rows}[22] == 0 and all(0 <= r.score <= 1 for r in rows)
    nothing = language.fit_languages(documents, F.lit(False))
    assert {r.lang_pred for r in language.identify(documents, nothing).collect()} == {"und"}
    assert language.identify(documents.limit(0), nothing).count() == 0


@pytest.mark.parametrize("n", [2, 4, 7, 8, 40])
def test_codewords_correct_errors(n):
    codes = language.codewords(n)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(apart) >= codes.shape[1] * 0.25
    wrong = (min(apart) - 1) // 2
    votes = 3.0 * codes
    votes[:, :wrong] *= -1
    assert (language.decode(votes, codes).argmax(1) == np.arange(n)).all()
