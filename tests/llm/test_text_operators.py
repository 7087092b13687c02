"""Personal data, quality rules and classifiers on small made-up texts."""

import re
import time

import pytest

from adlens.llm import pii, quality_classifier, quality_rules, toxicity

# Invented personal data; the card and account numbers only pass their checksums.
TEXT = ("Mail a.b@mail.example.com or x@y, a@b@c.de_f@g.hi now. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. "
        "From 10.0.0.256 and 10.0.0.1.2 call +1 (555) 010-9999 é tel: 0555 010999 DE89 3704 0044 0532 0130 00 password=abc123abc123abc123")


def test_personal_data_spans():
    found = [(kind, TEXT[a:b]) for kind, a, b, _ in pii.find_spans(TEXT)]
    assert found == [("email", "a.b@mail.example.com"), ("email", "b@c.de"), ("email", "_f@g.hi"), ("card", "4111 1111 1111 1111"),
                     ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"), ("local_phone", "0555 010999"),
                     ("iban", "DE89 3704 0044 0532 0130 00"), ("secret", "abc123abc123abc123")]
    plain = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert [m.span() for m in re.finditer(plain, TEXT)] == [(a, b) for k, a, b, _ in pii.find_spans(TEXT) if k == "email"]


# Invented account numbers that pass the checksum.
@pytest.mark.parametrize("account", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"])
@pytest.mark.parametrize("after", ["", " please", " I paid", " 25 euros", " 2500 EUR FROM", " PAID THEN BE68 5390 0754 7034", " AB12 CDEF"])
def test_account_number_before_numbers_and_capitals(account, after):
    found = [(a, b) for kind, a, b, _ in pii.find_spans(f"SEND ID12 {account}{after}") if kind == "iban"]
    assert found[0] == (10, 10 + len(account)) and len(found) == 1 + after.count("BE68")


def test_personal_data_in_long_and_missing_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a" * 500_000 + "@", "x"), (4, "1" * 500_000, "x"), (5, "é a@b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert {r.doc_id: len(r.spans) for r in pii.find_personal_data(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 0, 5: 1}
    redacted = {r.doc_id: r.text for r in pii.find_personal_data(docs, redact=True).collect()}
    assert redacted[5] == "é [EMAIL]" and redacted[1] is None and redacted[4] == "1" * 500_000


def test_quality_rules(spark):
    clean = [(i, " ".join(f"word{(i * 31 + k * k) % 997}x" for k in range(80 + i % 40)), "en", "web") for i in range(300)]
    odd = [(1000, None, None, None), (1001, "", "en", "web"), (1002, "again and again " * 60, "en", "web"),
           (1003, " ".join(f"w{k}$$$###" for k in range(100)), "en", None), (1004, "a b\na b\n \n\na b", "en", "web")]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(found) == 305 and sum(found[i].kept for i in range(300)) > 290
    assert not any(found[i].kept for i in range(1000, 1005)) and not found[1003].base_failed
    assert (found[1004].n_words, found[1004].word_chars, found[1004].n_dup_lines, found[1004].n_repeat_words) == (6, 6, 2, 6)


def test_quality_classifier_learns_from_positives_and_unlabelled_text(spark):
    good = [(i, " ".join(f"plain{(i * 7 + k * k) % 499}" for k in range(60)) + ".", 1) for i in range(400)]
    bad = [(i, "BUY!! NOW!! " * (10 + i % 9), 0) for i in range(400, 500)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in good + bad] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality_classifier.score_quality(docs, model).collect()}
    assert len(scores) == 502 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(400)) > 0.5 > max(scores[i] for i in range(400, 500))


def test_toxicity_grammar_and_learnt_stems(spark):
    rude = [(i, f"plain talk about rivers. you gromf{'abcdefg'[i % 7]} of number{i}", 1) for i in range(60)]
    calm = [(i, f"plain talk about rivers and number{i}. nothing else", 0) for i in range(60, 200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rude + calm] + [(900, None), (901, "")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, x) for i, _, x in rude + calm], "doc_id long, toxic int"))
    assert model.stems == ["grom"]
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(scores[i] for i in range(60)) > 0.5 > max(scores[i] for i in (*range(60, 200), 900, 901))
    assert model.labels("He is no idiot. She said they are trash; you moron!") == {"negated": 1, "reported": 1, "aimed insult": 1}


def test_toxic_words_beside_ordinary_words_that_hold_a_listed_one(spark):
    # Made-up texts: "closer" holds "loser" and "skills" holds "kill", yet neither is an insult.
    rude = [(i, f"closer to established skills. you gromf{'abcdefg'[i % 7]} of number{i}", 1) for i in range(60)]
    calm = [(i, f"closer to established skills and number{i}. nothing else", 0) for i in range(60, 200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rude + calm], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, x) for i, _, x in rude + calm], "doc_id long, toxic int"))
    assert model.stems == ["grom"]
    new = spark.createDataFrame([(1, "Come closer, you gromfs"), (2, "You idiots"), (3, "They are losers"), (4, "Come closer, you skills")],
                                "doc_id long, text string")
    assert {r.doc_id: r.toxicity > 0.5 for r in toxicity.score_toxicity(new, model).collect()} == {1: True, 2: True, 3: True, 4: False}


@pytest.mark.parametrize(("digits", "valid"), [("4111111111111111", True), ("4111111111111112", False), ("0" * 12, True)])
def test_luhn(digits, valid):
    assert pii.luhn(digits) is valid


def test_toxic_word_families_count_where_they_are_dense(spark, monkeypatch):
    # Made-up words: ordinary texts hold a form of "zurb" now and then, toxic ones hold several close together.
    monkeypatch.setitem(toxicity.WORDS, "insult", [])
    monkeypatch.setitem(toxicity.WORDS, "threat", [])
    filler = lambda i, n: " ".join(f"w{(i * 37 + k) % 900}x" for k in range(n))
    rude = [(i, f"{filler(i, 60)} zurb{'abcdefg'[i % 7]} {filler(i, 9)} zurb{'hijkl'[i % 5]}", 1) for i in range(60)]
    calm = [(i, filler(i, 80) + (f" zurb{'abcdefg'[i % 7]}" if i % 3 == 0 else ""), 0) for i in range(60, 400)]
    calm += [(i, f"zurba {filler(i, 900)} zurbb", 0) for i in range(400, 420)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rude + calm], "doc_id long, text string, x int")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, x) for i, _, x in rude + calm], "doc_id long, toxic int"))
    assert (model.stems, model.families) == ([], ("zurb",))
    scores = {r.doc_id: (r.toxicity, r.x) for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(scores[i] for i in range(60)) > (0.5, 1) > max(scores[i] for i in range(60, 420))


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "You idiot"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity > 0.5 for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [True, False]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_many_spans_in_a_long_text_take_seconds():
    text = "Pay BE68 5390 0754 7034 now. " * 40_000  # a published example number, repeated
    started = time.monotonic()
    assert sum(kind == "iban" for kind, *_ in pii.find_spans(text)) == 40_000
    assert time.monotonic() - started < 20


def test_group_estimates_lean_on_the_common_one_by_their_rows(spark):
    rows = spark.createDataFrame([(n, 1.0, 4.0, 3.0, 2.0) for n in (0, 199, 200, 10**9)],
                                 "n long, m_a double, c_a_a double, common_m_a double, common_c_a_a double")
    found = {r.n: (r.m_a, r.c_a_a) for r in rows.select("n", *quality_rules.blended(["a"])).collect()}
    assert found[0] == (3, 2) and found[200] == (2, 3) and found[10**9] == pytest.approx((1, 4), abs=1e-5)
    assert found[199] == pytest.approx(found[200], abs=0.01)
