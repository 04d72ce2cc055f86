from pyspark.sql import functions as F

from starmart.llm import surrogates
from tests.llm.texts import SCHEMA, rows

KEY = "a key made up for the tests"
# all persons, addresses and numbers here are made up for the tests
PERSONAL = ("Mr John Smith (john.smith@corp.com, +1 (743) 555-3824) met Mary Smith at 10.2.3.4. "
            "Card 4785380592391139 or 4785-3805-9239-1139; call 743-555-3824, JOHN.SMITH@CORP.COM or 123-45-6789.")


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal(docs, KEY).orderBy("doc_id").collect()]


def test_surrogates_keep_kind_layout_and_coreference(spark):
    text, cyrillic = replaced(spark, [PERSONAL, "госпожа Анна Иванова"])
    for old in ("John", "Smith", "corp", "555-3824", "10.2.3.4", "47853805", "123-45"):
        assert old.lower() not in text.lower()
    spans = spark.range(1).select(surrogates.mentions(F.lit(text)).alias("m")).first().m
    given, surname, email, phone, other, same, address, card, spaced, short, loud, number = spans
    assert [m.kind for m in spans] == ["given", "surname", "email", "phone", "given", "surname", "ip", "card", "card", "phone", "email", "ssn"]
    assert given.said in surrogates.GIVEN_NAMES["male", "Latin"] and other.said in surrogates.GIVEN_NAMES["female", "Latin"]
    assert (surname.said, email.entity, phone.entity, card.entity) == (same.said, loud.entity, short.entity, spaced.entity)
    assert phone.said.startswith("+1 (") and loud.said.isupper() and spaced.said.count("-") == 3
    words = cyrillic.split()
    assert words[1] in surrogates.GIVEN_NAMES["female", "Cyrillic"] and words[2] != "Иванова" and words[2][0].isupper()


def test_different_entities_stay_different(spark):
    # two-letter surnames leave so few values that many are taken at first
    names = [a + b for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"]
    found = [text.removeprefix("Mr ") for text in replaced(spark, [f"Mr {name}" for name in names])]
    assert len(set(found)) == len(names) and not set(found) & set(names)


def test_texts_without_personal_data_stay(spark):
    clean = ["Version 4.0. of 1.2.3.4.5 on 2024-01-02", "a1234567890123456 x@y 12345", "Mr and Mrs", "@" * 5000, "1" * 5000, "a." * 5000]
    assert replaced(spark, clean) == clean


def test_odd_rows(spark):
    docs = spark.createDataFrame([*rows(), (None, PERSONAL, None, None, None), (1, PERSONAL, None, None, None)], SCHEMA).withColumn("n_personal", F.lit("x"))
    found = surrogates.replace_personal(docs, KEY)
    assert found.columns == docs.columns and found.count() == docs.count()
    assert found.where("n_personal > 0").select("text").distinct().count() == 1
    assert found.where("n_personal = 0").select("text").exceptAll(docs.select("text")).count() == 0
    assert surrogates.replace_personal(docs.limit(0), KEY).count() == 0


def test_names_are_found_by_lists_titles_initials_and_capitals(spark):
    # all persons here are made up for the tests
    names = ["Fatima Khan", "Dr Keller", "John Q. Public", "JOHN SMITH", "Prof. Dr. Ute Brandt", "Carlos de la Cruz", "Jean DUPONT", "Mary O'Brien",
             "J. R. Zellweg", "Oyelaran B. Adeyemi", "Frau Meyer-Lüdenscheid", "Иван Петрович Сидоров"]
    for name, text in zip(names, replaced(spark, [f"yesterday {name} called" for name in names])):
        left = {word for word in name.replace(".", " ").split() if word in text.replace(".", " ").split()}
        assert left <= {"Dr", "Prof", "Frau", "de", "la"}, (name, text)


def test_later_mentions_of_a_name_follow_the_first(spark):
    # made up for the tests
    text, = replaced(spark, ["John Zellweg came. Later Zellweg left; ZELLWEG's car and J. Zellweg stayed, Zellweger too."])
    new = text.split()[1]
    assert text.count(new) == 3 and text.count(new.upper()) == 1
    assert "Zellweger" in text and text.lower().count("zellweg") == 1 and "J. " not in text


def test_words_with_capitals_that_are_no_names_stay(spark):
    clean = ["The U.S. Government met. Vitamin C. Then Plan B. Results of Table A. Next", "Der Hund und die Katze Am Montag", "A. Introduction\nB. Methods",
             "THE END IS NEAR", "Mr and Mrs"]
    assert replaced(spark, clean) == clean


def test_phone_and_card_layouts_of_all_languages(spark):
    # all numbers here are made up for the tests
    numbers = ["+33 6 12 34 56 78", "06 12 34 56 78", "0033612345678", "+33 (0)6 12 34 56 78", "+49 (0)30 1234567", "030 1234567", "(030) 123 45 67", "030/1234567",
               "0171 2345678", "+34 612 345 678", "612 345 678", "612 34 56 78", "555 123 4567", "1-555-123-4567", "3782 822463 10005", "378282246310005"]
    found = spark.createDataFrame([(f"now {n}, please",) for n in numbers], "text string").select(surrogates.mentions(F.col("text")).alias("m")).collect()
    assert [[m.said for m in r.m] for r in found] == [[n] for n in numbers]
    texts = [text.removeprefix("now ").removesuffix(", please") for text in replaced(spark, [f"now {n}, please" for n in numbers])]
    layout = str.maketrans("123456789", "0" * 9)
    assert [t.translate(layout) for t in texts] == [n.translate(layout) for n in numbers] and not set(texts) & set(numbers)
    entity = ["".join(m.entity for m in r.m) for r in found]
    assert [len(set(entity[a:b])) for a, b in ((0, 4), (4, 8), (9, 12), (12, 14), (14, 16))] == [1] * 5
    clean = ["01.02.2024 10:00 and 2024-01-02 10:15", "1 234 567 of 12 345", "2023 2024 2025"]
    assert replaced(spark, clean) == clean
