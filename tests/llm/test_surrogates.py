"""Surrogates keep all text, people and forms together. All people, numbers
and accounts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from patronage.llm.surrogates import ANY, PATTERNS, draw_surrogates, may_hold_mentions, replace_personal_data
from tests.llm.test_operators import frame

WORD = r"[^\W\d_]+(?:-[^\W\d_]+)?"


def replaced(spark, texts):
    rows = replace_personal_data(frame(spark, texts), "key").select("doc_id", "text", "n_replaced").collect()
    return [(r["text"], r["n_replaced"]) for r in sorted(rows)]


def test_names_of_one_person_match_within_a_text(spark):
    texts = ["Mrs. Jane Roe came. Mrs. Roe left. Roe's hat, Jane Roe, Roesen.", "MR. LI WEI and MR. WEI; WEI too, Mr. President",
             "Herr Max Prof came. Max Prof Dr. Ann Poe spoke", "John Smith, then Smith", "Roe and Wei alone"]
    one, capitals, titles, untitled, alone = replaced(spark, texts)
    full = re.fullmatch(rf"Mrs\. (({WORD}) ({WORD})) came\. Mrs\. \3 left\. \3's hat, \1, Roesen\.", one[0])
    assert full and full[3] != "Roe" and one[1] == 4
    assert re.fullmatch(rf"MR\. {WORD} ({WORD}) and MR\. \1; \1 too, Mr\. President", capitals[0]) and capitals[0][:12].isupper() and "WEI" not in capitals[0]
    assert re.fullmatch(rf"Herr ({WORD}) Prof came\. \1 Prof Dr\. {WORD} {WORD} spoke", titles[0]) and "Poe" not in titles[0]
    assert re.fullmatch(rf"{WORD} ({WORD}), then \1", untitled[0]) and "Smith" not in untitled[0]
    assert alone == (texts[-1], 0)


def remainder(account):
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def test_numbers_keep_their_form_and_checks(spark):
    texts = ["+1 415 555 2671 or (415) 555-2671", "+44 7911 123456 or 07911 123456", "no 123-45-6789.",
             "DE89 3704 0044 0532 0130 00, DE89370400440532013000, DE88370400440532013000"]
    (us, _), (uk, _), (social, _), (accounts, count) = replaced(spark, texts)
    digits = lambda t: re.sub("[^0-9]", "", t)
    assert digits(us)[:1] == "1" and digits(us)[1:11] == digits(us)[11:] != "4155552671"
    assert uk.startswith("+44 ") and digits(uk)[2:12] == digits(uk)[13:] != "7911123456"
    assert re.fullmatch(r"no [1-8]{3}-[1-8]{2}-[1-8]{4}\.", social) and "6789" not in social
    grouped, plain, wrong = accounts.split(", ")  # the last one's check digits are wrong, so it is no account
    assert grouped.replace(" ", "") == plain != "DE89370400440532013000" and remainder(plain) == 1
    assert wrong == "DE88370400440532013000" and count == 2


def test_all_other_text_stays(spark):
    rnd = random.Random(2)
    mentions = ["Mrs. Jane Roe", "Dr. Roe", "Roe", "Jane Roe", "MR. ROE", "Herr Prof. Dr. Max Poe", "Max Poe", "Prof", "Dr.", "Mr", "John Poe",
                "a.b@example.com", "+1 (415) 555-2671", "10.1.2.3", "123-45-6789"]
    gaps = [" ", ", ", "\n", " é漢 ", "'s ", ". ", " x$1\\ ", " - "]
    texts = ["".join(rnd.choice(mentions) + rnd.choice(gaps) for _ in range(rnd.randrange(12))) for _ in range(300)]
    kept = lambda t: re.sub(r"[A-Za-z0-9@.+()\-]+", "", t)  # what no mention is made of
    count = lambda t: len(re.findall(r"[A-Za-z0-9]+", t))
    for old, (new, _) in zip(texts, replaced(spark, texts)):
        assert kept(new).replace(" ", "") == kept(old).replace(" ", "")
        assert count(new) >= 0.8 * count(old)  # e-mail addresses and names in two parts may change their words


def test_different_people_stay_apart(spark):
    given = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(60)]
    entities = spark.createDataFrame([("given name in roe", f"f {g}") for g in given] + [("name", g) for g in given], "kind string, entity string")
    rows = draw_surrogates(entities, "key").collect()
    assert len({(r["kind"], r["surrogate"]) for r in rows}) == len(rows) == 2 * len(set(given))


def test_no_documents(spark):
    none = replace_personal_data(frame(spark, []).withColumn("n_replaced", F.lit("clash")), "key")
    assert none.count() == 0 and none.columns[-1] == "n_replaced"


def test_texts_without_mentions_are_not_shuffled(spark):
    docs = frame(spark, ["Mrs. Jane Roe came.", "12 men came at 9:30 in 1999.", "", None])
    docs = docs.union(docs)  # rows that stand there twice stay
    result = replace_personal_data(docs, "key")
    assert sorted(str(r["text"]) for r in result.where("n_replaced = 0").collect()) == sorted(
        2 * ["12 men came at 9:30 in 1999.", "", "None"])
    assert result.count() == 8 and result.where("n_replaced = 1").count() == 2
    plan = result._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    branches = [plan.children().apply(i).toString() for i in range(plan.children().size())]
    assert any("Join" not in b for b in branches)


def test_quick_test_misses_no_mention(spark):
    rnd = random.Random(3)  # made-up strings of what numbers and names consist of
    parts = [*"0123456789" * 3, *"  ..--/()::+,aFZ@ ", "+44", " (0) ", "::", "GB82", "Mr ", "Dr. ", "John ", "Roe", "Δρ ", "192.168.", "1234 "]
    texts = frame(spark, ["".join(rnd.choices(parts, k=rnd.randrange(2, 26))) for _ in range(20000)])
    for kind, pattern in PATTERNS.items():
        found = texts.where(F.col("text").rlike(pattern))
        assert found.where(~may_hold_mentions(F.col("text"))).count() == 0, kind
    assert texts.where(F.col("text").rlike(ANY)).count() > 1000
