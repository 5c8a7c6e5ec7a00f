"""Grown lexicons: signs of hidden words, and chains of mails made up for the test."""

from __future__ import annotations
from mailsift.operators.lexicon_growth import grow_lexicon, known_words

LEXICON = "word string, lang string, pos string, role string, polarity double, subjectivity double, intensity double"


def test_words_learn_along_chains_of_mails(spark):
    lexicon = spark.createDataFrame([(w, "en", "JJ", "word", p, 0.5, 1.0) for w, p in
                                     [("happy", 0.8), ("angry", -0.6), (" Nice ", 0.5), ("blank", 0.0)]], LEXICON)
    known = known_words(lexicon)
    assert {(r.word, r.listed, r.seed) for r in known.collect()} == {("happy", 0.8, True), ("angry", -0.6, True), ("nice", 0.5, False)}
    mails = [["happy", "sun", "sun"], ["angry", "rain"], ["sun", "beach"], ["beach", "sand"], ["rain", "mud"], ["far", "away"], [], ["blank", "nice", "happy"]]
    mails = spark.createDataFrame(list(enumerate(mails)), "mail_id long, tokens array<string>")
    got = {r.word: r.polarity for r in grow_lexicon(mails, known, 1).collect()}
    assert set(got) == {"sun", "rain", "beach", "sand", "mud", "far", "away", "blank", "nice"}
    assert got["far"] is got["away"] is None
    assert got["sun"] == got["beach"] == got["sand"] > 0 > got["rain"] == got["mud"]
    assert {r.polarity for r in grow_lexicon(mails, known.limit(0), 1).collect()} == {None}
