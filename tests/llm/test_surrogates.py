"""Surrogates keep format and identity. All personal data here is made up."""

import itertools
import re

from pyspark.sql import functions as F

from spokes.llm.surrogates import KINDS, TELLTALE, TITLED, assign_surrogates, replace_personal_data

TEXTS = ["Write to ann.lee@mail.example.com or Ann.Lee@mail.example.com, not bob.fox@mail.example.com.",
         "Card 4111 1111 1111 1111 is 4111-1111-1111-1111; call +1 (555) 010-9999 from 192.0.2.7.",
         "Mrs Jane Miller met Mr. Miller, Frau Schmidt and Госпожа Иванова in 2016.",
         "Nothing private: version 1.2.3, year 2016, 12345.", None, "", "ann.lee@mail.example.com" * 1]


def _run(spark, key="k"):
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), key).collect()
    return {r.doc_id: (r.text, r.n_replaced) for r in rows}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_formats_and_coreference(spark):
    got = _run(spark)
    a, b, c = re.findall(r"[\w.]+@[\w.]*\w", got[0][0])
    assert a == b != c and re.fullmatch(r"[a-z]{3}\.[a-z]{3}@example\.org", a) and a == got[6][0]
    card, same, phone, ip = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) is (\d{4}-\d{4}-\d{4}-\d{4}); call (\+\d \(\d{3}\) \d{3}-\d{4}) from (10\.\d+\.\d+\.\d+)\.", got[1][0]).groups()
    assert card.replace(" ", "") == same.replace("-", "") != "4" + "1" * 15 and _luhn(card.replace(" ", "")) and phone != "+1 (555) 010-9999"
    assert re.fullmatch(r"Mrs (Anna|Clara|Emma|Eva|Julia|Laura|Maria|Nina) [A-Z][a-z]+ met Mr\. [A-Z][a-z]+, Frau [A-Z][a-z]+ and Госпожа [А-Я][а-я]+ in 2016\.", got[2][0])
    assert [got[i] for i in (3, 4, 5)] == [(TEXTS[i], 0) for i in (3, 4, 5)] and [got[i][1] for i in (0, 1, 2)] == [3, 4, 4]
    assert _run(spark) == got and _run(spark, "other")[0] != got[0]


def test_entities_never_share_a_surrogate(spark):
    many = [("phone", f"phone:{i:03d}") for i in range(60)]
    rows = assign_surrogates(spark.createDataFrame(many, "kind string, entity string"), "k").collect()
    assert len(rows) == 60 and len({r.surrogate for r in rows}) == 60
    assert not {r.surrogate for r in rows} & {e.split(":")[1] for _, e in many}


def test_names_with_and_without_title_are_one_person(spark):
    """Made-up people; the second text has the family name without any title, so it stays."""
    texts = ["Mr. Miller, Mr Miller and Mr John Miller came. Later Miller left, John Miller stayed. Miller.x@mail.example.com Millerton",
             "Miller alone", "Mrs Ann Miller and Mr McDonald"]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    family, given = re.match(r"Mr\. (\w+), Mr \w+ and Mr (\w+) ", got[0].text).groups()
    assert re.fullmatch(f"Mr. {family}, Mr {family} and Mr {given} {family} came. Later {family} left, {given} {family} stayed. "
                        r"[a-z]+\.[a-z]+@example\.org Millerton", got[0].text) and got[0].n_replaced == 6
    assert "Miller" != family != given != "John" and got[1].text == texts[1]
    assert re.fullmatch(rf"Mrs (?!Ann )\w+ {family} and Mr (?!McDonald)\w+", got[2].text) and got[2].n_replaced == 2


def test_short_addresses_do_not_run_out(spark):
    """100 made-up one-letter addresses, more than there are letters."""
    texts = [f"{chr(97 + i % 26)}@host{i}.example.com" for i in range(100)]
    got = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    assert len(got) == len({r.text for r in got}) == 100 and all(re.fullmatch(r"[a-z]+@example\.org", r.text) for r in got)


def test_short_numbers_do_not_run_out(spark):
    """Every made-up number of two digits, so that none of that length is free."""
    rows = assign_surrogates(spark.createDataFrame([("phone", f"phone:{i:02d}") for i in range(100)], "kind string, entity string"), "k").collect()
    assert len(rows) == len({r.surrogate for r in rows}) == 100 and all(len(r.surrogate) > 2 for r in rows)


def test_dates_and_long_numbers_stay(spark):
    """Made-up numbers that are no cards: dates, times in milliseconds, ids, and a card whose check sum fails."""
    text = "open 2016-09-01 2016-09-02, at 1472688000000 ms, order 9000000000000007, 4111 1111 1111 1112, 12345678901234567890"
    rows = replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").collect()
    assert [(r.text, r.n_replaced) for r in rows] == [(text, 0)]


def test_cards_phones_and_academic_titles(spark):
    """Made-up personal data in the forms of several countries."""
    texts = ["5500005555555559", "3400 000000 00009", "+49 30 1234567", "+44 20 7946 0958", "Dr. Miller", "Prof. Dr. Anna Weber"]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    shape = lambda t: re.sub(r"\d", "0", t)
    for i in range(4):
        assert got[i].text != texts[i] and shape(got[i].text) == shape(texts[i]) and got[i].n_replaced == 1
    assert all(_luhn(re.sub(r"\D", "", got[i].text)) for i in (0, 1))
    assert re.fullmatch(r"Dr\. (?!Miller)[A-Z]\w+", got[4].text)
    assert re.fullmatch(r"Prof\. Dr\. (Clara|Emma|Eva|Julia|Laura|Maria|Nina|[A-Z]\w+(lia|na|ria|tta)) (?!Weber)[A-Z]\w+", got[5].text)


def test_telltale_signs_are_found_in_the_same_texts(spark):
    """Made-up pieces of personal data, whole and broken, side by side: no text is missed and none found in vain."""
    pieces = ["", " ", "a", "é", ".", "-", "@", "+", "7", "a@b.c", "@b.c", "a@b", "192.0.2.7", "(555) 010-9999", "+49 30 1234567",
              "4111 1111 1111 1111", "4111111111111111", "Mr. Miller", "Госпожа Иванова", "Dr Mr"]
    texts = spark.createDataFrame([("".join(p),) for p in itertools.product(pieces, repeat=3)] + [(None,)], "text string")
    text = F.col("text")
    both = texts.select("text", text.rlike(TELLTALE).alias("told"), text.rlike("|".join(f"(?:{p})" for p in (*KINDS.values(), TITLED))).alias("found")).collect()
    assert [r.text for r in both if r.told != r.found] == [] and {r.told for r in both} == {True, False, None}


def test_odd_rows(odd_docs, no_docs):
    got = replace_personal_data(odd_docs, "k").collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, ((r.doc_id, r.text) for r in odd_docs.collect())))
    assert replace_personal_data(no_docs, "k").count() == 0
