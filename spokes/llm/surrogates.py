"""Personal data replaced by surrogates that keep its kind, format and identity.

E-mail addresses, card and phone numbers, IP addresses and titled names get a
replacement derived from a secret key: the same entity gets the same one
everywhere, and different entities get different ones. Digits stay digits and
signs stay in place; a card number keeps a valid check digit; a name keeps its
title, so its gender, and its script. Given and family names are entities of
their own, and a name that stands with a title somewhere in a text is also
replaced where it stands there without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spokes.session import staged

TITLES = ["Mr", "Mrs", "Ms", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа", "Dr", "Prof"]
#: A capitalised word, and a title with one or two of them.
NAME = r"\p{Lu}\p{L}*\p{Ll}(?!\p{L})"
ANY_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
NO_TITLE = rf"(?!(?:{ANY_TITLE})(?!\p{{L}}))"
TITLED = rf"(?<!\p{{L}})(?:{ANY_TITLE})\.? {NO_TITLE}{NAME}(?: {NO_TITLE}{NAME})?"
#: Kinds other than names, in the order in which they are tried.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])(?:[3-6]\d{12,18}|\d{4}(?: \d{4}){2,3} \d{1,7}|\d{4}(?:-\d{4}){2,3}-\d{1,7}|3\d{3}[ -]\d{6}[ -]\d{5})(?![\d-])",
    "phone": r"(?<![\w+])\+\d(?:[ .()-]{0,2}\d){7,14}(?!\d)|(?<![\d+])\+?(?:\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)",
}
#: Every number begins with one of three kinds of sign, so that most places in a text need no further look.
NUMBER = rf"(?=[\d+(])(?:{'|'.join(f'(?:{KINDS[kind]})' for kind in ('ip', 'card', 'phone'))})"
ANY = rf"(?:{KINDS['email']})|{NUMBER}"
#: The same and every capitalised word that doesn't begin an e-mail address.
ANY_OR_WORD = rf"{ANY}|(?<!\p{{L}}){NAME}(?![A-Za-z0-9._%+-]*+@)"
#: Found in the same texts as ANY or TITLED, but only looked for at few places: an e-mail address is told by what stands around its @.
TELLTALE = (rf"(?=[@\d+({''.join(sorted({title[0] for title in TITLES}))}])"
            rf"(?:(?<=[A-Za-z0-9._%+-])@[A-Za-z0-9-]+\.[A-Za-z0-9-]|{NUMBER}|{TITLED})")
#: Syllables of made-up names and given names, by script; given names also by gender.
SYLLABLES = {"latin": "ba be bi bo da de do fa fe ga go ka ke ko la le li lo ma me mo na ne no ra re ro sa se ta te to".split(),
             "cyrillic": "ба бе би бо да де до фа фе га го ка ке ко ла ле ли ло ма ме мо на не но ра ре ро са се та те то".split()}
GIVEN = {("latin", "f"): "Anna Clara Emma Eva Julia Laura Maria Nina".split(), ("latin", "m"): "Adam Daniel David Felix Martin Oscar Paul Simon".split(),
         ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(), ("cyrillic", "m"): "Антон Борис Иван Игорь Максим Олег Павел Пётр".split()}
#: Endings of made-up given names.
ENDINGS = {("latin", "f"): "lia na ria tta".split(), ("latin", "m"): "bert mar rik ton".split(),
           ("cyrillic", "f"): "лия на рия сья".split(), ("cyrillic", "m"): "мир рий слав тон".split()}
FEMALE = ["Mrs", "Ms", "Frau", "Madame", "Señora", "Госпожа"]
#: Draws with as many digits as the original; further ones are longer.
SAME_LENGTH_DRAWS = 4


def kind_of(found: Column) -> Column:
    """The first kind whose pattern fits a whole match; of card numbers the check sum must hold too."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        fits = found.rlike(f"^(?:{pattern})$")
        kind = F.when(fits & F.call_function("luhn_check", F.regexp_replace(found, r"\D", "")) if name == "card" else fits, name).otherwise(kind)
    return kind


def identity(kind: Column, found: Column) -> Column:
    """What makes two spellings one entity: digits alone for numbers, lower case otherwise."""
    return F.concat_ws(":", kind, F.when(kind.isin("card", "phone"), F.regexp_replace(found, r"\D", "")).otherwise(F.lower(found)))


def number(digest: Column, i: Column | int, below: int) -> Column:
    """The ``i``-th of 16 numbers that a hexadecimal digest gives."""
    at = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(16)) * 4 + 1
    return (F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int") % below)


def pick(choices: list[str], digest: Column, i: int) -> Column:
    return F.get(F.split(F.lit(" ".join(choices)), " "), number(digest, i, len(choices)))


def disguise(value: Column, digest: Column) -> Column:
    """Other letters for letters and other digits for digits; everything else stays."""
    def other(c: Column, i: Column) -> Column:
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), number(digest, i, 26) + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), number(digest, i, 10).cast("string")).when(c.rlike("[a-z]"), letter)
                .when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c))
    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), other), "")


def with_check_digit(digits: Column) -> Column:
    """Digits whose last one is replaced so that the card check sum (Luhn) holds."""
    body = F.reverse(F.regexp_replace(digits, ".$", ""))
    def add(total: Column, piece: Column) -> Column:
        doubled = 2 * piece["d"].cast("int")
        return total + F.when(piece["i"] % 2 == 0, F.when(doubled > 9, doubled - 9).otherwise(doubled)).otherwise(piece["d"].cast("int"))
    parts = F.transform(F.regexp_extract_all(body, F.lit("."), F.lit(0)), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.concat(F.regexp_replace(digits, ".$", ""), F.pmod(-F.aggregate(parts, F.lit(0), add), F.lit(10)).cast("string"))


def ip_address(digest: Column, tries: int) -> Column:
    """An address of a private network; later draws use the reserved range, then IPv6 addresses for examples."""
    if tries < SAME_LENGTH_DRAWS:
        return F.concat_ws(".", F.lit("10"), *(number(digest, i, 256) for i in range(3)))
    if tries < 2 * SAME_LENGTH_DRAWS:
        return F.concat_ws(".", number(digest, 3, 15) + 240, *(number(digest, i, 256) for i in range(3)))
    return F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, 4 * i + 1, 4) for i in range(6)))


def surrogate(kind: Column, entity: Column, digest: Column, tries: int) -> Column:
    """A replacement in canonical form: digits for numbers, the full text otherwise.

    Addresses lie in the ranges kept free for examples and private networks.
    ``tries`` counts the draws before this one. Later draws are longer, so
    that no kind runs out of surrogates.
    """
    value = F.regexp_replace(entity, r"^\w+:", "")
    more = F.sha2(digest, 256)
    letters = F.translate(F.substring(more, 1, tries), "0123456789", "ghijklmnop")
    digits = F.translate(F.substring(more, 1, max(0, tries + 1 - SAME_LENGTH_DRAWS)), "abcdef", "012345")
    name = F.lit(None).cast("string")
    for script, syllables in SYLLABLES.items():
        made_up = F.concat(*(pick(syllables, digest, i) for i in range(1 + tries)))
        woman, man = (F.lower(pick(GIVEN[script, g], digest, 5)) if tries == 0 else F.concat(made_up, pick(ENDINGS[script, g], more, 5)) for g in "fm")
        family = F.concat(made_up, *(pick(syllables, more, i) for i in range(3)))
        name = F.when(value.rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic"),
                      F.when(kind == "woman", woman).when(kind == "man", man).otherwise(family)).otherwise(name)
    return (F.when(kind == "email", F.concat(disguise(F.substring_index(value, "@", 1), digest), letters, F.lit("@example.org")))
            .when(kind == "ip", ip_address(digest, tries))
            .when(kind == "card", with_check_digit(F.concat(disguise(value, digest), digits)))
            .when(kind == "phone", F.concat(disguise(value, digest), digits)).otherwise(name))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate``, no two alike and none equal to a real entity.

    ``entities`` has distinct ``kind`` and ``entity``. Of entities that draw the
    same surrogate the first keeps it; the others draw again.
    """
    waiting, done, tries = staged(entities, "entities"), None, 0
    real = waiting.select(F.regexp_replace("entity", r"^\w+:", "").alias("drawn"), "kind")
    while not waiting.isEmpty():
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tries), "entity"), 256)
        drawn = waiting.withColumn("digest", digest).withColumn("drawn", surrogate(F.col("kind"), F.col("entity"), F.col("digest"), tries))
        taken = real if done is None else real.union(done.select(F.col("surrogate").alias("drawn"), "kind"))
        free = drawn.join(taken.distinct().withColumn("taken", F.lit(True)), ["drawn", "kind"], "left").withColumn(
            "turn", F.row_number().over(Window.partitionBy("kind", "drawn").orderBy("entity")))
        free = staged(free.select("kind", "entity", "drawn", (F.col("taken").isNull() & (F.col("turn") == 1)).alias("ok")), "drawn")
        new = free.where("ok").select("kind", "entity", F.col("drawn").alias("surrogate"))
        done = new if done is None else done.union(new)
        waiting, tries = free.where("not ok").select("kind", "entity"), tries + 1
    return done.select("entity", "surrogate") if done is not None else entities.select("entity", F.col("entity").alias("surrogate"))


def laid_out(found: Column, kind: Column, new: Column) -> Column:
    """A surrogate in the format of the text that it replaces."""
    def step(acc: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct((acc["i"] + digit.cast("int")).alias("i"), F.concat(acc["text"], F.when(digit, F.substring(new, acc["i"], F.lit(1))).otherwise(c)).alias("text"))
    digits = F.aggregate(F.regexp_extract_all(found, F.lit("(?s)."), F.lit(0)), F.struct(F.lit(1).alias("i"), F.lit("").alias("text")), step, lambda acc: F.concat(acc["text"], F.substring(new, acc["i"], F.length(new))))
    return F.when(kind.isin("card", "phone"), digits).when(kind.isin("family", "woman", "man"), F.initcap(new)).otherwise(new)


def titled_names(texts: DataFrame) -> DataFrame:
    """``text_key``, ``found``, ``name_kind`` and ``name`` of each word that is part of a titled name in a text.

    A word that is both a family and a given name in one text counts as the family name.
    After a title that both men and women have, common women's names tell the gender.
    """
    split_names = F.transform(F.regexp_extract_all("text", F.lit(TITLED), F.lit(0)), lambda name: F.split(name, " "))
    parts = texts.where("has_names").select("text_key", F.explode(split_names).alias("words"))
    women = [name for (_, gender), names in GIVEN.items() if gender == "f" for name in names]
    is_woman = F.regexp_replace(F.col("words")[0], r"\.$", "").isin(FEMALE) | F.col("words")[1].isin(women)
    given = F.when(is_woman, "woman").otherwise("man")
    named = parts.select("text_key", given.alias("given"), F.size("words").alias("n"), F.posexplode("words").alias("i", "found")).where("i > 0")
    kinds = named.withColumn("name_kind", F.when(F.col("i") == F.col("n") - 1, "family").otherwise(F.col("given")))
    return kinds.groupBy("text_key", "found").agg(F.min("name_kind").alias("name_kind")).withColumn("name", identity(F.col("name_kind"), F.col("found")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``n_replaced`` for every document.

    Texts without personal data come back as they are; null stays null. Repeated
    rows are treated alike; further columns are ignored. Keep ``key`` secret:
    with it, surrogates can be recomputed from the originals.
    """
    docs = docs.select("doc_id", "text")
    has_any = F.coalesce(F.col("text").rlike(TELLTALE), F.lit(False))
    hit = staged(docs.where(has_any).withColumns({"text_key": F.sha2("text", 256), "has_names": F.col("text").rlike(TITLED)}), "personal-data")
    matches = F.when(F.col("has_names"), F.regexp_extract_all("text", F.lit(ANY_OR_WORD), F.lit(0))).otherwise(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    found = hit.groupBy("text_key").agg(F.first("text").alias("text"), F.first("has_names").alias("has_names")).select(
        "text_key", F.posexplode(matches).alias("place", "found")).withColumn("kind", kind_of(F.col("found")))
    found = staged(found.join(titled_names(hit), ["text_key", "found"], "left").select(
        "text_key", "place", "found", F.coalesce("kind", "name_kind").alias("kind"),
        F.when(F.col("kind").isNull(), F.col("name")).otherwise(identity(F.col("kind"), F.col("found"))).alias("entity")), "matches")
    chosen = assign_surrogates(found.where("kind is not null").select("kind", "entity").distinct(), key)
    replaced = found.where("kind is not null").join(chosen, "entity").select(
        "text_key", "place", "kind", laid_out(F.col("found"), F.col("kind"), F.col("surrogate")).alias("new"))
    kept = found.where("kind is null").select("text_key", "place", "kind", F.col("found").alias("new"))
    new = replaced.union(kept).groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("place", "kind", "new"))).alias("new"))
    gaps = F.when(F.col("has_names"), F.split("text", ANY_OR_WORD)).otherwise(F.split("text", ANY))
    pieces = F.zip_with("gaps", F.transform("new", lambda x: x["new"]), lambda gap, x: F.concat(gap, F.coalesce(x, F.lit(""))))
    # A given name right before a family name counts as one name with it.
    counted = F.filter("new", lambda x: x["kind"].isNotNull() & ~(x["kind"].isin("woman", "man") & (F.get("gaps", x["place"] + 1) == " ")
                                                                  & F.get("new", x["place"] + 1)["kind"].eqNullSafe("family")))
    changed = hit.join(new, "text_key").withColumn("gaps", gaps).select(
        "doc_id", F.array_join(pieces, "").alias("text"), F.size(counted).cast("long").alias("n_replaced"))
    return changed.union(docs.where(~has_any).withColumn("n_replaced", F.lit(0).cast("long")))
