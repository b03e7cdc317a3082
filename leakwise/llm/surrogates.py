"""Replace personal data by keyed stand-ins of the same kind and form.

One pattern finds e-mail and network addresses, phone, card, account and social security numbers,
secret tokens, and names after a title; such a name is also replaced where it stands without one in the
same text. Every distinct entity of the corpus gets one stand-in, so
mentions of the same person or number still agree. A stand-in is drawn from a digest of the entity
and a secret key: digits become digits and letters become letters of the same case and script, card
numbers pass their checksum, and a name keeps its title and has an ending of the same gender. A
stand-in that another entity has too, or that is itself found in the corpus, is drawn again.

Everything is done by column expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.session import checkpoint_root

TITLES_F = "Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doctora|Dra|Profesora|Professorin|г-жа"
TITLES_M = r"Mr|Herrn?|Monsieur|M(?=\.)|Señor|Sr|г-н"
TITLES = rf"(?:(?:{TITLES_F}|{TITLES_M}|Dr|Doctor|Docteur|Doktor|Prof|Professor|Professeur|Profesor)\.? )"
#: One name, without the 's of a genitive.
NAME = r"\p{Lu}(?:\p{L}|['’\-]\p{L}\p{L})+"
#: Marks after a name as an entity: a woman's or a man's given name, or any other name.
WOMAN, MAN, OTHER = "♀", "♂", "⚲"
#: With a country's code; and, not within a longer number, with an area code of three digits or with a leading 0.
PHONES = (
    r"(?:\+\d{1,3}|\b00[1-9]\d{0,2}(?=[ .\-]))[ .\-]?(?:\(0\) ?)?\(?\d{1,4}\)?(?:[ .\-]?\d{2,4}){2,4}\b"
    r"|(?=[\d(])(?<![\p{L}\p{N}])(?<!\d[.,\-])(?:"
    r"(?:1[ .\-])?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}"
    r"|(?:\(0\d{1,4}\) ?|0\d{1,4}(?: ?[/\-] ?| ))(?:\d{5,9}|\d{3,4}[ \-]\d{3,5}|\d{3}[ \-]\d{2,3}[ \-]\d{2,3})"
    r"|0[1-9](?:(?:[ .\-]\d{2}){4}|\d{8,10})"
    r")\b(?![.,\-]\d)"
)
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+",
    "token": r"\b[0-9a-fA-F]{32,}+\b|\bAKIA[0-9A-Z]{16}\b|\b(?:sk|ghp|xoxb|xoxp)[-_][A-Za-z0-9_\-]{16,}",
    "address": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "phone": PHONES,
    "card": r"\b(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3})\b",
    # Groups of four and a shorter last one; if that stands apart, it holds a digit, so that it is no word after the number.
    "account": r"\b[A-Z]{2}\d{2}(?:(?: ?[A-Z0-9]{4}){3,7}(?:[A-Z0-9]{1,3}| (?=[A-Z]*\d)[A-Z0-9]{1,3})?|(?: ?[A-Z0-9]{4}){2} ?[A-Z0-9]{3})\b",
    "security": r"\b\d{3}-\d{2}-\d{4}\b",
    "name": rf"(?<![\p{{L}}\p{{N}}]){TITLES}++{NAME}(?: {NAME})?",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())

#: Letters by which letters are replaced; other signs stay as they are.
ALPHABETS = {
    r"\d": "0123456789",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[а-яё]": "абвгдежзиклмнопрстуфхцчшэюя",
    "[А-ЯЁ]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "[α-ωά-ώ]": "αβγδεζηθικλμνξοπρστυφχψω",
    "[Α-ΩΆ-Ώ]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "[א-ת]": "אבגדהוזחטיכלמנסעפצקרשת",
    "[ء-ي]": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHan}": "大小中山水火木金土日月人口手目田力石花草",
    r"\p{Ll}": "àâäçèéêíîñóôöùúûü",
    r"\p{Lu}": "ÀÂÄÇÈÉÊÍÎÑÓÔÖÙÚÛÜ",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
    r"\p{N}": "0123456789",
}
#: After so many draws a stand-in is one sign longer, and again after as many more: short forms run out.
DRAWS_BEFORE_GROWTH = 4


def _first(cases: list[tuple[Column, Column]], otherwise: Column) -> Column:
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), otherwise)


def _draw(seed: Column, i: Column) -> Column:
    """The i-th of a row of numbers from 0 to 65535 that follow from a digest."""
    return F.conv(F.substring(F.sha2(F.concat_ws("/", seed, i.cast("string")), 256), 1, 4), 16, 10).cast("int")


def _like(text: Column, seed: Column) -> Column:
    """`text` with each letter and digit replaced by one of its own kind."""

    def swap(sign: Column, i: Column) -> Column:
        pick = lambda letters: F.substring(F.lit(letters), F.pmod(_draw(seed, i), F.lit(len(letters))) + 1, F.lit(1))
        return _first([(sign.rlike(f"^{kind}$"), pick(letters)) for kind, letters in ALPHABETS.items()], sign)

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _last_digit(head: Column) -> Column:
    """The digit that, put after `head`, makes a number pass the Luhn test."""
    digits = F.reverse(F.split(F.regexp_replace(head, r"\D", ""), ""))
    doubled = lambda d, i: F.when(i % 2 == 1, d.cast("int")).when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)
    total = F.aggregate(F.transform(digits, doubled), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _head(number: Column) -> Column:
    return F.substring(number, F.lit(1), F.length(number) - 1)


def is_personal(entity: Column) -> Column:
    """False for numbers that look like card numbers and fail their checksum."""
    return ~entity.rlike(f"^(?:{PATTERNS['card']})$") | (F.right(entity, F.lit(1)) == _last_digit(_head(entity)))


def _name(value: Column, seed: Column, growth: Column) -> Column:
    """Another name of five letters or more for a marked one; a given name ends as its gender asks."""
    word = F.regexp_replace(F.regexp_replace(value, f"[{WOMAN}{MAN}{OTHER}]$", ""), "[àâäçèéêíîñóôöùúûü]", "e")
    # Short names have too few others of their length.
    word = F.concat(word, F.repeat(F.right(word, F.lit(1)), F.greatest(F.lit(0), 5 - F.length(word)) + growth))
    cyrillic = word.rlike("[А-Яа-яЁё]")
    ending = F.when(value.endswith(WOMAN), F.when(cyrillic, "а").otherwise("a"))
    ending = ending.when(value.endswith(MAN), F.when(cyrillic, "н").otherwise("n")).otherwise("")
    return F.concat(_like(word, seed), ending)


def _marked_names(found: Column) -> Column:
    """The names after titles among the entities of a text, each with its mark."""

    def names(entity: Column) -> Column:
        title = F.regexp_extract(entity, f"^{TITLES}+", 0)
        words = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
        gender = F.when(title.rlike(rf"(?<!\p{{L}})(?:{TITLES_F})[. ]"), WOMAN)
        gender = gender.when(title.rlike(rf"(?<!\p{{L}})(?:{TITLES_M})[. ]"), MAN).otherwise(OTHER)
        return F.transform(words, lambda word, i: F.concat(word, F.when((i == 0) & (F.size(words) > 1), gender).otherwise(OTHER)))

    titled = F.filter(found, lambda entity: entity.rlike(f"^(?:{PATTERNS['name']})$"))
    return F.array_distinct(F.flatten(F.transform(titled, names)))


def _pieces(entity: Column, names: Column) -> Column:
    """What to replace in a match: the match itself, or each name in it, with the text before that."""
    piece = lambda before, text, first: F.struct(before.alias("before"), text.alias("entity"), first.alias("first"))
    title = F.regexp_extract(entity, f"^{TITLES}*", 0)
    words = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")

    def named(word: Column, i: Column) -> Column:
        # All mentions in a text share one mark, so they get the same stand-in.
        marks = [(F.array_contains(names, F.concat(word, F.lit(mark))), F.concat(word, F.lit(mark))) for mark in (WOMAN, MAN)]
        return piece(F.when(i == 0, title).otherwise(" "), _first(marks, F.concat(word, F.lit(OTHER))), i == 0)

    is_name = (F.size(names) > 0) & entity.rlike(f"^{TITLES}*{NAME}(?: {NAME})*$")
    return F.when(is_name, F.transform(words, named)).otherwise(F.array(piece(F.lit(""), entity, F.lit(True))))


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """entity and stand_in for each row of `entities` (distinct `entity`, no nulls)."""
    secret = F.lit(key)

    def draw(rows: DataFrame) -> DataFrame:
        value = F.col("entity")
        seed = F.sha2(F.concat_ws("/", secret, F.col("turn").cast("string"), value), 256)
        octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(_draw(seed, i), F.lit(254)) + 1).cast("string")), ".")
        growth = F.floor(F.col("turn") / DRAWS_BEFORE_GROWTH).cast("int")
        longer = F.repeat(F.right(value, F.lit(1)), growth)
        ending = F.regexp_extract(value, r"\.[^.@]+$", 0)
        letter = F.regexp_extract(F.concat(value, F.lit("a")), r"[\p{L}\p{N}]", 0)
        email = F.concat(F.repeat(letter, growth), F.regexp_replace(value, r"\.[^.@]+$", ""))
        email = F.concat(_like(email, seed), ending)
        prefix = r"^(?:(?:\+|00)\d{1,3}(?=\D)|1(?=\D)|\(?0[1-9]?)"
        phone = F.concat(F.regexp_extract(value, prefix, 0), _like(F.concat(F.regexp_replace(value, prefix, ""), longer), seed))
        hexadecimal = F.substring(F.repeat(F.sha2(seed, 512), 64), F.lit(1), F.length(value))
        is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
        kinds = [
            (value.contains("@"), email),
            (is_a("address"), octets),
            (is_a("phone"), phone),
            (value.rlike(f"[{WOMAN}{MAN}{OTHER}]$"), _name(value, seed, growth)),
            (value.rlike("^[0-9a-f]{32,}$") & (F.length(value) <= 8192), hexadecimal),
        ]
        head = _head(F.col("__drawn"))
        card = F.concat(head, _last_digit(head))
        # Card numbers keep their length.
        other = _like(F.when(is_a("card"), value).otherwise(F.concat(value, longer)), seed)
        rows = rows.withColumn("__drawn", _first(kinds, other))
        return rows.select("entity", "turn", F.when(is_a("card"), card).otherwise(F.col("__drawn")).alias("stand_in"))

    found = draw(entities.select("entity", F.lit(0).alias("turn"))).checkpoint()
    while True:
        # The smallest entity keeps a stand-in that several drew, unless it occurs in the corpus.
        owners = found.groupBy("stand_in").agg(F.min("entity").alias("owner"))
        taken = F.regexp_replace("entity", f"[{WOMAN}{MAN}{OTHER}]$", "")
        owners = owners.join(found.select(taken.alias("stand_in")), "stand_in", "left_anti")
        good = found.join(owners.select("stand_in", F.col("owner").alias("entity")), ["stand_in", "entity"], "left_semi")
        bad = found.join(good.select("entity"), "entity", "left_anti").checkpoint()
        if bad.isEmpty():
            return found.select("entity", "stand_in")
        found = good.select("entity", "turn", "stand_in").union(draw(bad.withColumn("turn", F.col("turn") + 1))).checkpoint()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with stand-ins in `text`, plus `n_entities`, how many were put in.

    All other columns and all texts without personal data, null and empty ones among them, come back
    unchanged; an earlier column called n_entities is replaced. Repeated rows are changed alike.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_entities")
    has_any = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    # Names that follow a title are also looked for without one, in the same text.
    names = F.array_distinct(F.transform("__names", lambda name: F.substring(name, F.lit(1), F.length(name) - 1)))
    one = F.concat(F.lit(r"(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    further = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])"), one, F.lit("(?: "), one, F.lit(")*"))
    pattern = F.when(F.size("__names") > 0, further).otherwise(ANY)
    # Only texts with personal data are written and shuffled.
    marked = docs.where(has_any).withColumn("__found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    marked = marked.withColumn("__names", _marked_names(F.col("__found")))
    again = F.when(F.size("__names") > 0, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(F.col("__found"))
    marked = marked.withColumns({"__found": again, "__row": F.monotonically_increasing_id()}).checkpoint()
    pieces = F.flatten(F.transform("__found", lambda entity, at: F.transform(
        _pieces(entity, F.col("__names")), lambda piece: F.struct(at.alias("at"), piece.before.alias("before"), piece.entity.alias("entity"), piece.first.alias("first"))
    )))
    mentions = marked.select("__row", F.posexplode(pieces).alias("place", "piece")).select("__row", "place", "piece.*")
    known = stand_ins(mentions.select("entity").distinct().where(is_personal(F.col("entity"))), key)
    placed = mentions.join(known, "entity", "left").groupBy("__row")
    new = F.struct("place", "at", F.concat("before", F.coalesce("stand_in", "entity")).alias("text"))
    n_entities = F.count(F.when(F.col("first"), F.col("stand_in"))).alias("n_entities")
    placed = placed.agg(F.sort_array(F.collect_list(new)).alias("__new"), n_entities)
    # Each piece brings along the text after the match before it.
    between = F.col("__between")
    fresh = lambda new, i: (i == 0) | (new.at != F.get("__new", i - 1).at)
    parts = F.transform("__new", lambda new, i: F.concat(F.when(fresh(new, i), F.get(between, new.at)).otherwise(""), new.text))
    text = F.concat(F.array_join(parts, ""), F.element_at(between, -1))
    changed = marked.join(placed, "__row").withColumn("__between", F.split("text", pattern, -1)).withColumn("text", text)
    clean = docs.where(~has_any).withColumn("n_entities", F.lit(0).cast("long"))
    return clean.unionByName(changed.select(*docs.columns, "n_entities"))
