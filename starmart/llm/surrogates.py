"""Personal data replaced by surrogates: keyed, of the same kind and format, and distinct.

E-mail addresses, IP addresses, phone, card and social security numbers and
people's names get made-up values drawn from a keyed hash.  The same entity gets the
same value wherever and however it is written, different ones get different
values, and no value is one that the texts hold themselves.  Only the entities
are shuffled to check this; texts are rewritten where they lie.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.joins import broadcast_if_small
from starmart.llm.names import GIVEN_NAMES, PERSON, TITLED, WORD
from starmart.session import checkpoint_root

# Sixteen consonants and sixteen vowels for the hexadecimal digits, by script.
LETTERS = {"Latin": ("bcdfghjklmnprstv", "aeiouaeiouaeioua"), "Cyrillic": ("бвгджзклмнпрстфх", "аеиоуяаеиоуяаеио"),
           "Greek": ("βγδζθκλμνπρστφχψ", "αεηιουωαεηιουωαε")}
HEX = "0123456789abcdef"
# Initials, each replaced by another of its script.
INITIALS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÅÇÈÉÊÍÎÑÓÔÖØÚÜŁŚŠŻŽ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]

_octet = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
CARD = r"[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{15,16}"
FRENCH = r"\(?0[1-9]\)?(?<f>[ .-]?)[0-9]{2}(?:\k<f>[0-9]{2}){3}"
NUMBERS = [
    rf"{_octet}(?:\.{_octet}){{3}}(?!\.?[0-9])",                               # IP address
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}",                                             # social security number
    CARD,
    # phone numbers with country code, such as +33 6 12 34 56 78, +49 (0)30 1234567 and 0034 612 345 678
    r"(?:\+|00)[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,5}\))?(?:(?:[ ./-]| - )?[0-9]){4,12}",
    # and without: North American, French, German and Spanish ones
    r"(?:1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}", r"(?:1[ .-])?[0-9]{3}(?<n>[ .-])[0-9]{3}\k<n>[0-9]{4}",
    FRENCH,
    r"(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?[/-] ?| ))(?=(?:[ -]?[0-9]){5})[0-9]{2,9}(?:[ -][0-9]{1,5}){0,3}", r"01[5-7][0-9]{8,9}",
    r"[6-9][0-9]{2}(?<s>[ .-])(?:[0-9]{3}\k<s>[0-9]{3}|[0-9]{2}\k<s>[0-9]{2}\k<s>[0-9]{2})",
]
# The first characters are looked at first, so that most places in a text are passed quickly.
PERSONAL = rf"(?=[0-9+(])(?<![\p{{L}}\p{{N}}.+])(?:{'|'.join(NUMBERS)})(?![\p{{L}}\p{{N}}])|{EMAIL}|{TITLED}"
_names = [name.lower() for names in GIVEN_NAMES.values() for name in names]


def personal(text: Column) -> Column:
    """The pattern of a text's personal data: addresses, numbers, and each word of the names of people that it tells of.

    A name found once counts wherever the text has it, also alone or in capitals, and so do initials before it.
    """
    people = F.regexp_extract_all(text, F.lit(PERSON), F.lit(0))
    words = F.array_distinct(F.flatten(F.transform(people, lambda said: F.regexp_extract_all(said, F.lit(WORD), F.lit(0)))))
    # longer names first, so that Meyer-Schulz is not taken for Meyer
    forms = F.reverse(F.array_sort(F.array_distinct(F.concat(words, F.transform(words, F.upper), F.transform(words, lambda w: F.initcap(F.lower(w)))))))
    known = F.concat(F.lit("(?:"), F.array_join(forms, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    # names come before what only a title tells: Mr Meyer-Schulz is one name
    named = F.concat(F.lit(EMAIL + r"|(?=\p{Lu})(?<![\p{L}\p{M}])(?:"), known, F.lit(r"|\p{Lu}(?=\.[ -]?(?:\p{Lu}\.[ -]?){0,3}"), known, F.lit("))|" + PERSONAL))
    return F.when(F.size(words) > 0, named).otherwise(F.lit(PERSONAL))


def _dialled(said: Column, kind: Column) -> Column:
    """A phone number with ``o`` for the zeros that only say how to dial: 00 and 0 at the start, and (0)."""
    return F.when(kind == "phone", F.regexp_replace(said, r"(?<=^\(?|^0)0|(?<=\()0(?=\))", "o")).otherwise(said)


def mentions(text: Column, pattern: Column | None = None) -> Column:
    """The personal data of a text in order: ``said``, its ``kind`` and the ``entity`` in a form free of layout."""
    def kind(said: Column) -> Column:
        return (F.when(said.contains("@"), "email")
                .when(said.rlike(r"^\p{L}"), F.when((F.length(said) == 1) | F.lower(said).isin(_names), "given").otherwise("surname"))
                .when(said.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "ip").when(said.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "ssn")
                .when(said.rlike(f"^(?:{CARD})$"), "card").otherwise("phone"))

    def entity(m: Column) -> Column:
        digits = F.regexp_replace(_dialled(m["said"], m["kind"]), "[^0-9]", "")
        # a number without country code gets that of the country whose layout it has
        country = (F.when(m["said"].rlike(r"^(?:\+|00)"), "").when(m["said"].rlike(f"^(?:{FRENCH})$"), "33").when(m["said"].rlike(r"^\(?0[1-9]"), "49")
                   .when(F.length(digits) == 10, "1").when(F.length(digits) == 9, "34").otherwise(""))
        return (F.when(m["kind"].isin("email", "surname", "given"), F.lower(m["said"])).when(m["kind"] == "ip", m["said"])
                .when(m["kind"] == "phone", F.concat(country, digits)).otherwise(digits))

    found = F.regexp_extract_all(text, personal(text) if pattern is None else pattern, F.lit(0))
    kinds = F.transform(found, lambda said: F.struct(said.alias("said"), kind(said).alias("kind")))
    return F.transform(kinds, lambda m: F.struct(m["said"], m["kind"], entity(m).alias("entity")))


def keyed_hash(key: str, *parts: Column) -> Column:
    inner = F.sha2(F.concat_ws("\n", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _respelled(word: Column, code: Column) -> Column:
    """Every letter replaced by one of its script and every digit by a digit, as ``code`` says."""
    def letter(drawn: Column, script: str, i: Column) -> Column:
        consonants, vowels = LETTERS[script]
        return F.when(i % 2 == 0, F.translate(drawn, HEX, consonants)).otherwise(F.translate(drawn, HEX, vowels))

    def other(c: Column, i: Column) -> Column:
        drawn = F.substring(code, i % 64 + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), F.translate(drawn, HEX, "0123456789012345")).when(~c.rlike(r"\p{L}"), c)
                .when(c.rlike(r"\p{IsCyrillic}"), letter(drawn, "Cyrillic", i)).when(c.rlike(r"\p{IsGreek}"), letter(drawn, "Greek", i))
                .otherwise(letter(drawn, "Latin", i)))

    return F.array_join(F.transform(F.split(word, ""), other), "")


def _drawn(key: str, kind: Column, entity: Column, attempt: Column, code: Column) -> Column:
    """The made-up entity that ``code`` stands for; later attempts lengthen words, so that there is always a free one."""
    def number(start: int, size: int) -> Column:
        return F.conv(F.substring(code, start, size), 16, 10).cast("long")

    digits = F.concat(*[F.lpad((number(start, 15) % 10 ** 10).cast("string"), 10, "0") for start in (1, 16)])
    # issuer, country code, and the digit that tells mobile phones
    kept = F.when(kind == "ssn", 0).when((kind == "card") | entity.rlike("^[17]"), 1).when(entity.rlike("^3[34]|^49"), 3).otherwise(2)
    longer = F.substring(F.translate(code, HEX, LETTERS["Latin"][0]), F.lit(40), attempt)
    domain = F.translate(F.substring(keyed_hash(key, F.substring_index(entity, "@", -1)), 1, 10), HEX, LETTERS["Latin"][0])
    return (F.when(kind == "email", F.concat(_respelled(F.substring_index(entity, "@", 1), code), longer, F.lit("@"), domain, F.lit(".example.com")))
            .when(kind == "surname", F.concat(_respelled(entity, code), _respelled(F.repeat(F.substring(entity, 1, 1), attempt), F.reverse(code))))
            .when(kind == "ip", F.concat_ws(".", number(1, 8) % 223 + 1, *[number(start, 2) for start in (9, 11, 13)]))
            .otherwise(F.concat(F.substring(entity, F.lit(1), kept), F.substring(digits, F.lit(1), F.length(entity) - kept))))


def _written(said: Column, kind: Column, value: Column) -> Column:
    """``value`` in the layout of what was ``said``: separators, brackets and capitals."""
    def put(done: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(F.concat(done["text"], F.when(digit, F.substring(value, done["next"], F.lit(1))).otherwise(c)).alias("text"),
                        (done["next"] + digit.cast("int")).alias("next"))

    dialled = _dialled(said, kind)
    first = F.length(value) - F.length(F.regexp_replace(dialled, "[^0-9]", "")) + 1
    filled = F.aggregate(F.split(dialled, ""), F.struct(F.lit("").alias("text"), first.alias("next")), put, lambda done: done["text"])
    digits = F.translate(filled, "o", "0")
    return (F.when(kind == "ip", value).when(kind == "surname", F.when(said == F.upper(said), F.upper(value)).otherwise(F.initcap(value)))
            .when(kind == "given", F.when(said == F.upper(said), F.upper(value)).otherwise(value))
            .when(kind == "email", F.when(said == F.upper(said), F.upper(value)).otherwise(value)).otherwise(digits))


def _given_names(key: str) -> Column:
    """Every given name and initial in small letters with the next one of its list in an order set by the key."""
    pairs = []
    for names in [*GIVEN_NAMES.values(), *INITIALS]:
        order = sorted(names, key=lambda name: hashlib.sha256(f"{key}\n{name}".encode()).digest())
        pairs += zip(map(str.lower, order), [*order[1:], order[0]])
    return F.create_map(*[F.lit(name) for pair in pairs for name in pair])


def later_attempts(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, attempt`` of those whose first value was taken, with the first attempt that gives a free one.

    ``entities`` holds each ``kind, entity`` once.  A value is taken if the texts hold it or if another
    entity has it that needed fewer attempts or comes first.
    """
    own = entities.select("kind", "entity", F.lit(-1).alias("attempt"), F.col("entity").alias("value"))
    tried = entities.withColumn("attempt", F.lit(0))
    first = Window.partitionBy("kind", "value").orderBy("attempt", "entity")
    while True:
        coded = tried.withColumn("code", keyed_hash(key, F.col("kind"), F.col("entity"), F.col("attempt")))
        values = coded.select("kind", "entity", "attempt", _drawn(key, *map(F.col, ("kind", "entity", "attempt", "code"))).alias("value"))
        placed = values.unionByName(own).withColumn("taken", F.row_number().over(first) > 1).where("attempt >= 0")
        tried = placed.select("kind", "entity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"), "taken").checkpoint()
        if tried.where("taken").isEmpty():
            return tried.where("attempt > 0").drop("taken")
        tried = tried.drop("taken")


def replace_personal(docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns with surrogates in ``text``, and ``n_personal``, how many were put in.

    Texts without personal data, NULL and empty ones stay as they are.  Repeated rows are all rewritten alike; a
    column that is already called ``n_personal`` is replaced.  Keep ``key`` secret and the same to get the same surrogates again.
    """
    checkpoint_root(docs.sparkSession)
    said = docs.select(F.xxhash64("text").alias("_text"), F.explode(mentions(F.col("text"))).alias("m")).where("m.kind != 'given'")
    said = said.select("_text", "m.kind", "m.entity").distinct().checkpoint()
    late = later_attempts(said.select("kind", "entity").distinct(), key)
    name = F.concat_ws(":", "kind", "entity")
    # only texts with an entity whose first value was taken need to be told
    told = (said.join(broadcast_if_small(late), ["kind", "entity"]).groupBy("_text")
            .agg(F.map_from_entries(F.collect_list(F.struct(name, "attempt"))).alias("_late")).checkpoint())
    rows = docs.withColumn("_text", F.xxhash64("text"))
    rows = rows.withColumn("_late", F.lit(None).cast("map<string,int>")) if told.isEmpty() else rows.join(broadcast_if_small(told), "_text", "left")

    def attempt(m: Column) -> Column:
        return F.coalesce(F.try_element_at("_late", F.concat_ws(":", m["kind"], m["entity"])), F.lit(0))

    def with_code(m: Column) -> Column:
        return F.struct(*[m[c].alias(c) for c in ("said", "kind", "entity", "attempt")],
                        keyed_hash(key, m["kind"], m["entity"], m["attempt"]).alias("code"))

    def with_value(m: Column) -> Column:
        return F.struct(m["said"].alias("said"), m["kind"].alias("kind"),
                        F.when(m["kind"] == "given", F.coalesce(F.try_element_at(_given_names(key), m["entity"]), F.lit("X")))
                        .otherwise(_drawn(key, m["kind"], m["entity"], m["attempt"], m["code"])).alias("value"))

    tried = F.transform("_found", lambda m: F.struct(*[m[c].alias(c) for c in ("said", "kind", "entity")], attempt(m).alias("attempt")))
    values = F.transform(F.transform(tried, with_code), with_value)
    put = F.transform(values, lambda m: _written(m["said"], m["kind"], m["value"]))
    between = F.split("text", F.col("_pattern"), -1)
    whole = F.array_join(F.zip_with(between, put, lambda text, value: F.concat(text, F.coalesce(value, F.lit("")))), "")
    return (rows.withColumn("_pattern", personal(F.col("text"))).withColumn("_found", mentions(F.col("text"), F.col("_pattern")))
            .withColumn("text", F.when(F.size("_found") > 0, whole).otherwise(F.col("text")))
            .withColumn("n_personal", F.coalesce(F.size("_found"), F.lit(0))).select(*[c for c in docs.columns if c != "n_personal"], "n_personal"))
