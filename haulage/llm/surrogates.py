"""Replacement of personal data and credentials by surrogates.

Every detected entity is replaced by one of its own kind and format: a
phone number by other digits in the same layout, an address by another
address, a name by one of the same gender and script. The surrogate is
drawn by a keyed hash of the entity, so an entity has the same surrogate
wherever it occurs, also in another notation, and nobody without the key
can check a guess. The given names and the surname of a person are entities
of their own: whoever is named Keller has one new surname everywhere.

Two entities may draw the same surrogate, or an entity may draw one that
exists in the corpus. All entities are compared for this and the later one
draws again until all are distinct. Names grow with each draw, numbers and
credentials after some, so the search ends however many there are. Only
documents with such entities need what was found.

The key travels as data, not as a part of the query plan, which logs show.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.haulage.surrogateKey"
#: Draws in the format of the original; later ones get more digits.
SAME_LENGTH_DRAWS = 8

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Г-жа|Госпожа"
OTHER_TITLES = "Mr|Herr|Monsieur|Señor|Signor|Г-н|Господин"
FEMALE_NAMES = "Alice Clara Diana Emma Fiona Grace Helen Irene Julia Laura Martha Nora Olivia Paula Rose Sophie"
OTHER_NAMES = "Adam Bruno Carl David Edgar Felix George Henry Isaac Jacob Leon Martin Oscar Peter Simon Victor"
FEMALE_CYRILLIC_NAMES = "Анна Вера Галина Дарья Елена Инна Ксения Лариса Мария Нина Ольга Полина Раиса Софья Тамара Юлия"
OTHER_CYRILLIC_NAMES = "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий"
SYLLABLES = "bal cor den fal gor hal kes lin mar nor pel ros sel tam vin wes"
CYRILLIC_SYLLABLES = "бал вор гор дан жар зим кал лад мор нев пол рус сол том хар чер"
LETTERS = {
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[α-ω]": "αβγδεζηθικλμνξοπρστυφχψω",
    "[а-я]": "абвгдежзийклмнопрстуфхцчшщыэюя",
    "[А-Я]": "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

NAME = rf"(?:{FEMALE_TITLES}|{OTHER_TITLES})\.? \p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+){{0,2}}"
EMAIL = r"[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)+"
SETTING = r"(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
CREDENTIAL = rf"{SETTING}[^\s\"'=:<>]{{6,}}|AKIA[A-Z0-9]{{16}}(?![A-Z0-9])"
IP_ADDRESS = r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
IPV6_ADDRESS = (
    rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d)(?:{_HEX}:){{1,7}}:(?:{_HEX}(?::{_HEX}){{0,5}}(?:(?:\.\d{{1,3}}){{3}})?)?)(?!:?[\p{{L}}\d])")
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(rf'(?:{c})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}' for n, c in IBAN_COUNTRIES.items())})(?![\p{{L}}\d])"
#: Groups such as 0044 7911 123456 are a phone number's.
CARD = r"(?!00\d\d[ -]\d{4}[ -]\d{6}(?![ -]?\d))(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\p{L}\d])"
COUNTRY_CODE = r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_ABROAD = rf"{COUNTRY_CODE}[ .-]?(?:\(0\)[ .-]?)?"
PHONE = "(?:" + "|".join([
    rf"(?:{_ABROAD}|0)\d{{1,3}}(?:[ .-]\d{{2,3}}){{2,3}}[ .-]\d{{2}}",  # 06 12 34 56 78
    r"[6-9]\d{1,2}[ .-]\d{2,3}[ .-]\d{2}[ .-]\d{2}",  # 91 123 45 67
    rf"(?:{_ABROAD}\(?|\(?0)\d{{2,4}}\)?[ ./-]{{1,3}}\d{{5,9}}",  # 0170 1234567
    rf"{_ABROAD}\d{{7,12}}",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{2,4}[ .-]\d{3,4}",
    r"\+\d{8,14}",
]) + r")(?![\p{L}\d])"
#: Entities start where a word does, so most of a text is passed quickly.
ENTITY = rf"(?<![\p{{L}}\d])(?:{'|'.join([NAME, EMAIL, CREDENTIAL, IP_ADDRESS, IPV6_ADDRESS, IBAN, CARD, PHONE])})"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used there."""
    return F.transform(F.array(value), body)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _national(phone: Column) -> Column:
    """A phone number's digits without country code and leading zero."""
    return F.regexp_replace(_digits(F.regexp_replace(phone, f"^{COUNTRY_CODE}", "")), "^0", "")


def _full_ipv6(address: Column) -> Column:
    """All eight groups, without leading zeros."""
    groups = lambda text: F.filter(F.split(text, ":"), lambda g: g != "")
    left = groups(F.substring_index(address, "::", 1))
    right = F.when(address.contains("::"), groups(F.substring_index(address, "::", -1))).otherwise(F.array().cast("array<string>"))
    every = F.concat(left, F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right)), right)
    return F.lower(F.array_join(F.transform(every, lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":"))


def kind_of(mention: Column) -> Column:
    kinds = {"name": NAME, "email": EMAIL, "ip": IP_ADDRESS, "ipv6": IPV6_ADDRESS, "iban": IBAN, "card": CARD, "phone": PHONE}
    kind = F.when(F.lit(False), "")
    for name, pattern in kinds.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("credential")


def entity_of(mention: Column) -> Column:
    """Kind and plain notation, the same for all mentions of one entity."""

    def plain(m: Column, kind: Column) -> Column:
        return (
            F.when(kind == "name", F.regexp_replace(m, r"^\S+ ", "")).when(kind == "email", F.lower(m))
            .when(kind == "phone", _national(m)).when(kind == "card", _digits(m))
            .when(kind == "iban", F.regexp_replace(m, "[ -]", "")).when(kind == "ipv6", _full_ipv6(m))
            .when(kind == "credential", F.regexp_replace(m, f"^{SETTING}", "")).otherwise(m)
        )

    return _let(mention, lambda m: _let(kind_of(m), lambda kind: F.concat(kind, F.lit(":"), plain(m, kind))))


def _number(code: Column, i: Column | int) -> Column:
    """The ``i``-th number (0 to 255) of a hexadecimal hash."""
    i = F.lit(i) if isinstance(i, int) else i
    return F.conv(F.substring(code, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _pick(words: str, n: Column) -> Column:
    return F.get(F.lit(words.split()), n % len(words.split()))


def _digit(old: Column, n: Column) -> Column:
    return F.when(old == "0", n % 10).otherwise(n % 9 + 1).cast("string")


def _new_number(mention: Column, kind: Column, code: Column) -> Column:
    """Other digits in the same layout, by their place from the right; letters and a phone's country code stay."""

    def change(c: Column, i: Column, own: Column) -> Column:
        return _let(F.length(_digits(F.substring(mention, i + 2, F.length(mention)))), lambda after: F.when(
            c.rlike("[0-9]") & (after < own), _digit(c, _number(code, after))).otherwise(c))

    own_digits = F.length(F.when(kind == "phone", _national(mention)).otherwise(mention))
    return _let(own_digits, lambda own: F.array_join(F.transform(F.split(mention, ""), lambda c, i: change(c, i, own)), ""))


def _new_letters(text: Column, code: Column) -> Column:
    """Other letters and digits of the same case and script."""

    def change(c: Column, n: Column) -> Column:
        out = F.when(c.rlike("[0-9]"), _digit(c, n))
        for group, letters in LETTERS.items():
            out = out.when(c.rlike(group), F.substring(F.lit(letters), n % len(letters) + 1, F.lit(1)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), lambda c, i: _let(_number(code, i), lambda n: change(c, n))), "")


def _new_email(mention: Column, code: Column) -> Column:
    host = F.translate(F.substring(code, 101, 10), "0123456789", "ghijklmnop")
    return F.concat(_new_letters(F.substring_index(mention, "@", 1), code), F.lit("@"), host, F.lit(".example."), _pick("com org net", _number(code, 60)))


def _new_credential(mention: Column, code: Column) -> Column:
    def change(value: Column) -> Column:
        long = F.repeat(code, F.ceil(F.length(value) / 128).cast("int"))
        return F.when(value.rlike("^[0-9a-f]+$"), F.substring(long, F.lit(1), F.length(value))).otherwise(_new_letters(value, code))

    return F.concat(F.regexp_extract(mention, f"^{SETTING}", 0), _let(F.regexp_replace(mention, f"^{SETTING}", ""), change))


def _name_words(mention: Column) -> Column:
    return F.split(F.regexp_replace(mention, r"^\S+ ", ""), "[ -]")


def _name_parts(mention: Column) -> Column:
    """The entities of a name with its title: given names by gender, then the surname."""
    given = F.when(mention.rlike(f"^(?:{FEMALE_TITLES})"), "female:").otherwise("male:")
    return _let(_name_words(mention), lambda words: F.transform(
        words, lambda w, i: F.concat(F.when(i == F.size(words) - 1, "surname:").otherwise(given), w)))


def _new_name(entity: Column, key: Column, draw: Column) -> Column:
    """Another given name or surname in the same script; each draw adds a syllable."""

    def change(code: Column, cyrillic: Column) -> Column:
        surname, female = entity.startswith("surname:"), entity.startswith("female:")
        syllable = lambda i: F.when(cyrillic, _pick(CYRILLIC_SYLLABLES, _number(code, i))).otherwise(_pick(SYLLABLES, _number(code, i)))
        syllables = lambda n: F.array_join(F.transform(F.sequence(F.lit(1), n), syllable), "")
        last = F.concat(F.initcap(syllables(draw + 4)), F.when(~cyrillic, "").when(entity.endswith("а"), "ова").otherwise("ов"))
        n = _number(code, 0)
        first = (
            F.when(cyrillic & female, _pick(FEMALE_CYRILLIC_NAMES, n)).when(cyrillic, _pick(OTHER_CYRILLIC_NAMES, n))
            .when(female, _pick(FEMALE_NAMES, n)).otherwise(_pick(OTHER_NAMES, n)))
        return F.when(surname, last).when(draw == 0, first).otherwise(F.concat(first, syllables(draw + 1)))

    return _let(_hash(key, entity, draw), lambda code: _let(entity.rlike("[а-яА-Я]"), lambda cyrillic: change(code, cyrillic)))


def _new_person(mention: Column, key: Column, draw_of: Callable[[Column], Column]) -> Column:
    """The mention with its title and, word for word, other names."""
    words = F.transform(_name_parts(mention), lambda entity: _new_name(entity, key, draw_of(entity)))
    between = F.regexp_extract_all(F.regexp_replace(mention, r"^\S+ ", ""), F.lit("[ -]"), F.lit(0))
    joined = F.zip_with(words, between, lambda word, mark: F.concat(word, F.coalesce(mark, F.lit(""))))
    return F.concat(F.regexp_extract(mention, r"^\S+ ", 0), F.array_join(joined, ""))


def _hash(key: Column, *values: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *[v.cast("string") for v in values]), 512)


def entities_of(mention: Column) -> Column:
    """All entities that a mention names: the words of a name, else one."""
    return F.when(kind_of(mention) == "name", _name_parts(mention)).otherwise(F.array(entity_of(mention)))


def surrogate(mention: Column, key: Column, draw_of: Callable[[Column], Column]) -> Column:
    """What replaces a mention; ``draw_of`` tells how often an entity drew before."""

    def change(m: Column, kind: Column, entity: Column) -> Column:
        return _let(draw_of(entity), lambda draw: _let(_hash(key, entity, draw), lambda code: F.concat(like(m, kind, code), longer(kind, code, draw))))

    def longer(kind: Column, code: Column, draw: Column) -> Column:
        more = F.substring(F.translate(F.substring(code, 65, 64), "abcdef", "123456"), F.lit(1), draw - SAME_LENGTH_DRAWS)
        return F.when((draw <= SAME_LENGTH_DRAWS) | (kind == "email"), "").when(kind.isin("ip", "ipv6"), F.concat(F.lit(":"), more)).otherwise(more)

    def like(m: Column, kind: Column, code: Column) -> Column:
        address = F.concat_ws(".", *[(_number(code, i) % 254 + 1).cast("string") for i in range(4)])
        ipv6 = F.concat_ws(":", *[F.substring(code, 4 * i + 1, 4) for i in range(8)])
        return (
            F.when(kind == "email", _new_email(m, code)).when(kind == "ip", address)
            .when(kind == "ipv6", ipv6).when(kind == "credential", _new_credential(m, code)).otherwise(_new_number(m, kind, code))
        )

    return _let(mention, lambda m: _let(kind_of(m), lambda kind: F.when(kind == "name", _new_person(m, key, draw_of)).otherwise(
        _let(entity_of(m), lambda entity: change(m, kind, entity)))))


def with_key(rows: DataFrame, key: str) -> DataFrame:
    """Add the key as column ``_surrogate_key``; plans and event logs don't show its value."""
    return rows.withColumn("_surrogate_key", rows.sparkSession.createDataFrame([(key,)], "key string").scalar())


def repeated_draws(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate was taken, with the number of the ``draw`` that is free.

    ``entities`` has one row per ``entity`` with an example ``mention``. Of
    entities with one surrogate, the one with fewer draws (then the first by
    spelling) keeps it; surrogates that are themselves entities are free for none.
    """
    drawn = entities.withColumn("draw", F.lit(0))
    secret, entity, draw = F.col("_surrogate_key"), F.col("entity"), F.col("draw")
    name = F.regexp_extract("entity", "^(?:surname|female|male):", 0)
    taken = F.when(name != "", F.concat(name, _new_name(entity, secret, draw))).otherwise(entity_of(surrogate(F.col("mention"), secret, lambda _: draw)))
    while True:
        named = with_key(drawn, key).withColumn("taken", taken).drop("_surrogate_key")
        owners = named.groupBy("taken").agg(F.count("*").alias("n"), F.min(F.struct("draw", "entity"))["entity"].alias("owner"))
        real = named.join(entities.select(F.col("entity").alias("taken")), "taken", "left_semi").select("entity")
        shared = named.join(owners.where("n > 1"), "taken").where("entity <> owner").select("entity")
        again = real.union(shared).distinct().checkpoint()
        if again.isEmpty():
            return drawn.where("draw > 0").select("entity", "draw")
        more = drawn.join(again.withColumn("more", F.lit(1)), "entity", "left")
        drawn = more.select("entity", "mention", (F.col("draw") + F.coalesce("more", F.lit(0))).alias("draw")).checkpoint()


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all else stays as it is.

    ``count_col`` names a column to add with the number of replaced
    mentions. Numbers with the layout of a card count as cards whatever their
    check digit. Null texts stay null; ids don't matter, so they may be null or repeat.
    """
    found, draws = "_surrogate_mentions", "_surrogate_draws"
    text = F.col(text_col)
    marked = docs.withColumn(found, F.coalesce(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.array()))
    mentions = marked.select(F.explode(found).alias("mention")).select("mention", F.explode(entities_of(F.col("mention"))).alias("entity"))
    entities = mentions.groupBy("entity").agg(F.min("mention").alias("mention")).checkpoint()
    repeats = repeated_draws(entities, key).checkpoint()
    draw_of = lambda entity: F.lit(0)
    if not repeats.isEmpty():
        # Draws are looked up by the mentions of a document, not its id. Documents without any are spread by their text.
        lists = marked.where(F.size(found) > 0).select(found).distinct()
        own = lists.select(found, F.explode(F.array_distinct(F.flatten(F.transform(found, entities_of)))).alias("entity")).join(repeats, "entity")
        own = own.groupBy(found).agg(F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias(draws)).withColumnRenamed(found, "_list")
        listed = F.when(F.size(found) > 0, F.col(found)).otherwise(F.array(F.concat(F.lit("none:"), F.xxhash64(text))))
        marked = marked.withColumn("_list", listed).join(own, "_list", "left")
        draw_of = lambda entity: F.coalesce(F.element_at(F.col(draws), entity), F.lit(0))
    marked = with_key(marked, key)
    new = F.transform(found, lambda mention: surrogate(mention, F.col("_surrogate_key"), draw_of))
    parts = F.zip_with(F.split(text, ENTITY, -1), new, lambda part, name: F.concat(part, F.coalesce(name, F.lit(""))))
    replaced = F.when(F.size(found) > 0, F.array_join(parts, "")).otherwise(text)
    columns = [replaced.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if count_col:
        columns.append(F.size(found).cast("long").alias(count_col))
    return marked.select(columns)


def session_key(spark: SparkSession) -> str:
    """The key in the session's settings; a new random one if none is set."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def surrogate_texts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with surrogates, and how many mentions were replaced."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, session_key(spark), count_col="n_replaced")
