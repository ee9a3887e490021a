"""Replacing personal data by surrogates of the same kind and form.

Every e-mail address, phone, card, account and social security number, network
address and name found in the texts gets one surrogate for the whole corpus,
drawn from a keyed hash: mentions of one person or number stay together,
different ones stay apart. Names are found by a title or a common given name.
Surrogates keep what a reader or parser relies on: punctuation, number of
digits, check digits, country codes, letter case, script and gender. Everything
runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import write_scratch_table

# Titles before a name, by the gender they tell; n tells none.
TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Don", "Господин", "Κύριος"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña", "Госпожа", "Κυρία"),
    "n": ("Dr", "Doctor", "Prof", "Professor", "Mx", "Доктор", "Профессор", "Δρ"),
}
# Titles that in capitals could be ordinary words of a text in capitals.
WORDS_IN_CAPITALS = {"Don", "Miss", "Sr", "Sra", "Mx", "Δρ"}
# Offices that follow a title in place of a name.
OFFICES = ("President", "Speaker", "Chairman", "Chairwoman", "Chair", "Minister", "Chancellor", "Ambassador", "Secretary", "Mayor",
           "Governor", "Justice", "Judge", "Präsident", "Präsidentin", "Ministerin", "Kanzler", "Kanzlerin", "Président", "Presidente")
# Common given names that tell a name without a title.
COMMON = {
    "m": ("James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles", "Daniel", "Matthew", "Peter",
          "Hans", "Jürgen", "Klaus", "Wolfgang", "Stefan", "Pierre", "Jean", "Philippe", "Michel", "José", "Juan", "Carlos", "Luis", "Miguel"),
    "f": ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen", "Lisa", "Nancy", "Emily",
          "Ursula", "Monika", "Sabine", "Petra", "Renate", "Marie", "Nathalie", "Isabelle", "Sylvie", "Carmen", "Ana", "Isabel", "Pilar", "Dolores"),
}
# Given names by script and gender, and the syllables that family names are made of.
GIVEN = {
    ("Latin", "m"): ("Adam", "Bruno", "Carl", "Daniel", "Emil", "Felix", "Hugo", "Leon"),
    ("Latin", "f"): ("Anna", "Clara", "Diana", "Emma", "Julia", "Laura", "Maria", "Nina"),
    ("Latin", "n"): ("Alex", "Charlie", "Kim", "Robin", "Sam", "Sascha"),
    ("Cyrillic", "m"): ("Антон", "Борис", "Иван", "Павел"),
    ("Cyrillic", "f"): ("Анна", "Вера", "Мария", "Нина"),
    ("Cyrillic", "n"): ("Валя", "Женя", "Саша", "Шура"),
    ("Greek", "m"): ("Γιώργος", "Νίκος", "Πέτρος", "Σπύρος"),
    ("Greek", "f"): ("Άννα", "Ελένη", "Μαρία", "Σοφία"),
    ("Greek", "n"): ("Άρτεμις",),
}
SYLLABLES = {
    "Latin": ("ba", "de", "fo", "gu", "ka", "le", "mi", "no", "pe", "ra", "si", "to", "va", "wen", "xi", "zu"),
    "Cyrillic": ("ба", "во", "ги", "ду", "ка", "ле", "ми", "но", "па", "ро", "си", "ту", "фе", "хо", "це", "ша"),
    "Greek": ("βα", "γο", "δι", "ζε", "θα", "κο", "λι", "με", "να", "πο", "ρι", "σε", "τα", "φο", "χι", "ψε"),
}
# Draws that keep an entity's exact form. Later ones may be longer, so that even
# a corpus that uses up all addresses or names of one form gets surrogates.
FORM_DRAWS = 6
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]{1,4}"
# What can stand between two digits of a phone number, and a trunk zero in brackets.
_GAP = r"(?:[ \u00a0./-]?\(|\)[ \u00a0./-]?|[ \u00a0./-])?+"
_TRUNK = r"(?: ?\(0\))?+"
# Numbers with a country code, in any grouping. Where its countries' numbers have
# one length, the search ends there and leaves figures that follow alone.
_ABROAD = (rf"\+(?:(?:[17]|30|44){_TRUNK}(?:{_GAP}[0-9]){{10}}|(?:3[134]|4[18]|61){_TRUNK}(?:{_GAP}[0-9]){{9}}"
           rf"|[0-9](?:{_GAP}[0-9]){{7,14}}+)(?![0-9])")
# Numbers without one, as the countries group them.
_AT_HOME = "|".join((
    r"(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{4}",
    r"1?[2-9][0-9]{2}[2-9][0-9]{6}",
    r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4}|[0-9]{8,10})",
    r"(?:\(0[1-9][0-9]{1,3}\)[ /-]?|0[1-9][0-9]{1,3}[ /-])[0-9]{5,8}",
    r"[0-9]{2,3} [0-9]{3}(?: [0-9]{2}){2}", r"[6-9][0-9]{2}(?: [0-9]{2}){3}", r"[67][0-9]{2}(?: (?!000)[0-9]{3}){2}",
    r"(?:8[ -]?)?(?:\([0-9]{3}\)|[0-9]{3})[ -]?[0-9]{3}-[0-9]{2}-[0-9]{2}",
    r"2[1-8][0-9] ?[0-9]{7}|69[0-9]{8}",
))


def _forms(titles: tuple[str, ...]) -> str:
    """The titles as written, and in capitals where no other word looks like that."""
    return "|".join([*titles, *[t.upper() for t in titles if t not in WORDS_IN_CAPITALS]])


_TITLE = "|".join(map(_forms, TITLES.values()))
# One title, or several as in Frau Prof. Dr.
_TITLES = rf"(?:{_TITLE})\.?(?: (?:{_forms(TITLES['n'])})\.?){{0,3}} "
# A part of a name, without the 's of a possessive.
_PART = rf"(?!(?:{_TITLE})(?!\p{{L}}))" + r"\p{Lu}\p{L}*+(?:['-](?!s(?!\p{L}))\p{L}++)*+"
# Possessive quantifiers and the look-behinds keep the search linear in long texts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "network": rf"(?<![0-9.])(?:{_BYTE}\.){{3}}{_BYTE}(?![0-9]|\.[0-9])",
    "network6": (rf"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*+[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)"
                 r"(?![0-9A-Za-z]|:[0-9A-Fa-f:]|\.[0-9])"),
    "account": (r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
                r"(?![0-9A-Za-z])"),
    "social": r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])",
    "card": r"(?<![0-9A-Za-z+])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])",
    "phone": rf"(?<![0-9A-Za-z+])(?:{_ABROAD}|(?:{_AT_HOME})(?![0-9A-Za-z]))",
    "name": (rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_TITLES}(?!(?i:{'|'.join(OFFICES)})(?!\p{{L}})){_PART}(?: {_PART})?"
             rf"|(?:{'|'.join(n for names in COMMON.values() for n in names)}) {_PART})"),
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What no number or network address goes without: eight digits close together,
# two dots or colons around a part of an address, or the start of an account number.
_NUMBER = r"[0-9](?:[ \u00a0./()-]{0,3}[0-9]){7}|[0-9]\.[0-9]{1,3}\.[0-9]|:[0-9A-Fa-f]{0,4}:|[A-Z]{2}[0-9]{2}"


def may_hold_mentions(text: Column) -> Column:
    """A quick test that is true for every text in which ``ANY`` finds
    something, and for few others; false for null."""
    return F.coalesce(text.contains("@") | text.rlike(_NUMBER) | text.rlike(PATTERNS["name"]), F.lit(False))


def _kind(mention: Column) -> Column:
    """Which pattern a whole mention belongs to, in the order of the patterns."""
    return F.coalesce(*[F.when(mention.rlike(f"^(?:{p})$"), k) for k, p in PATTERNS.items()])


def _untitled(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{_TITLES}", "")


# Country codes: one digit, one of the two-digit ones, or three digits.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"


def _digits(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9]", "")


def _national(mention: Column) -> Column:
    """The digits of a phone number without country code and trunk digit, so
    that +44 7911 123456 and 07911 123456 are one number."""
    digits = _digits(mention)
    return (F.when(mention.startswith("+"), F.regexp_replace(digits, f"^{_COUNTRY}0?", ""))
            .when(digits.rlike("^[18][0-9]{10}$"), F.substring(digits, 2, 10)).otherwise(F.regexp_replace(digits, "^0", "")))


def _canonical(kind: Column, mention: Column) -> Column:
    """What the mentions of one entity share: digits alone for numbers, the
    family name for names, lower case for all letters."""
    return (F.when(kind == "phone", _national(mention)).when(kind.isin("card", "social"), _digits(mention))
            .when(kind == "account", F.lower(F.replace(mention, F.lit(" "), F.lit(""))))
            .when(kind == "name", F.lower(F.substring_index(mention, " ", -1))).otherwise(F.lower(mention)))


def _given(mention: Column) -> Column:
    """The gender and given name of a name's mention, like 'f jane'; null if it
    has the family name alone."""
    untitled = _untitled(mention)
    gender = F.lit("n ")
    for g in "mf":
        gender = F.when(mention.rlike(rf"^(?:(?:{_forms(TITLES[g])})\.?|{'|'.join(COMMON[g])}) "), f"{g} ").otherwise(gender)
    return F.when(untitled.contains(" "), F.concat(gender, F.lower(F.substring_index(untitled, " ", 1))))


def _remainder(account: Column) -> Column:
    """An account number modulo 97 as its check digits are defined: the first
    four characters last, letters as numbers from 10. Right numbers give 1."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, letter: Column) -> Column:
        return F.when(letter.rlike("[0-9]"), rest * 10 + letter.try_cast("int")).otherwise(rest * 100 + F.ascii(letter) - 87) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _pick(options: tuple[str, ...], draw: Column, place: int) -> Column:
    """One of the options, by two hexadecimal digits of the draw."""
    number = F.conv(F.substring(draw, 2 * place + 1, 2), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _person(kind: Column, entity: Column, draw: Column, longer: Column, family: Column) -> Column:
    """A family name, or for other kinds a given name of the entity's gender,
    in the script of the family name. It gets more syllables if it is to be
    ``longer``."""
    found = F.lit(None).cast("string")
    script = {s: family.rlike(rf"\p{{Is{s}}}") for s in ("Cyrillic", "Greek")} | {"Latin": F.lit(True)}
    for name, fits in reversed(script.items()):
        syllables = [_pick(SYLLABLES[name], draw, k) for k in range(8, 20)]
        last = F.initcap(F.concat(*syllables[:4], F.when(longer, F.concat(*syllables[4:])).otherwise("")))
        first = (F.when(entity.startswith("f "), _pick(GIVEN[name, "f"], draw, 0))
                 .when(entity.startswith("m "), _pick(GIVEN[name, "m"], draw, 0)).otherwise(_pick(GIVEN[name, "n"], draw, 0)))
        first = F.when(longer, F.concat(first, F.lit("-"), F.initcap(F.concat(*syllables[:4])))).otherwise(first)
        found = F.when(fits, F.when(kind == "name", last).otherwise(first)).otherwise(found)
    return found


def _characters(kind: Column, entity: Column, draw: Column) -> Column:
    """The entity with digits for digits and letters for letters. A network
    address stays valid, an e-mail address keeps its last label."""
    size = F.length(entity)
    free = F.when(kind == "email", size - F.length(F.substring_index(entity, ".", -1))).otherwise(size)

    def other(letter: Column, at: Column) -> Column:
        number = F.conv(F.substring(F.sha2(F.concat_ws("|", draw, (at / 16).cast("int")), 256), (at % 16) * 4 + 1, F.lit(4)),
                        16, 10).cast("int")
        leads = (kind == "network") & F.substring(entity, at + 2, F.lit(2)).rlike("^[0-9]")
        hundreds = leads & F.substring(entity, at + 2, F.lit(2)).rlike("^[0-9]{2}$")
        inner = (at > 0) & F.substring(entity, at, F.lit(1)).rlike("^[0-9]$")
        social = F.when(at == 0, number % 5 + 1).otherwise(number % 8 + 1).cast("string")  # no part may be all zeros
        digit = (F.when(kind == "social", social).when(hundreds & ~inner, "1").when(leads & ~inner, (number % 9 + 1).cast("string"))
                 .otherwise((number % 10).cast("string")))
        return (F.when(at >= free, letter).when(letter.rlike("[0-9]"), digit)
                .when(letter.rlike("[a-z]"), F.char(number % F.when(kind == "network6", 6).otherwise(26) + 97)).otherwise(letter))

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _checked(number: Column, entity: Column, draw: Column) -> Column:
    """The card number with its last digit chosen such that the check digit is
    right exactly if the entity's is."""
    valid = lambda x: F.call_function("luhn_check", x)
    stem = F.substring(number, F.lit(1), F.length(number) - 1)
    ends = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(stem, d.cast("string"))),
                    lambda whole: valid(whole) == valid(entity))
    return F.element_at(ends, F.conv(F.substring(draw, 1, 4), 16, 10).cast("int") % F.size(ends) + 1)


def _account(made: Column, entity: Column) -> Column:
    """The account number with the entity's country and right check digits."""
    country, rest = F.substring(entity, 1, 2), F.substring(made, F.lit(5), F.length(made))
    check = 98 - _remainder(F.concat(country, F.lit("00"), rest))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)


def _longer(kind: Column, made: Column, draw: Column) -> Column:
    """A surrogate from a wider range: an e-mail address with a longer first
    part, any network address; phone numbers have digits enough as they are."""
    number = lambda k: F.conv(F.substring(draw, 2 * k + 1, 2), 16, 10).cast("int")
    return (F.when(kind == "email", F.concat(F.substring(draw, 1, 12), made))
            .when(kind == "network", F.concat_ws(".", number(0) % 223 + 1, number(1), number(2), number(3)))
            .when(kind == "network6", F.concat_ws(":", *[F.substring(draw, 4 * k + 1, 4) for k in range(8)]))
            .otherwise(made))


# Given names are told apart within each family: their kind is this and its name.
GIVEN_IN = "given name in "


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` to every distinct ``(kind, entity)``.

    Surrogates that two entities share, or that are entities themselves, are
    drawn again, for all but one of those that share it, until there are none.
    After ``FORM_DRAWS`` draws they may be longer than the entity.
    """
    state = entities.select("kind", "entity", F.lit(0).alias("attempt"))
    while True:
        draw = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "attempt"), 256)
        entity, drawing, made = F.col("entity"), F.col("draw"), F.col("made")
        longer = F.col("attempt") >= FORM_DRAWS
        named = (F.col("kind") == "name") | F.col("kind").startswith(GIVEN_IN)
        family = F.when(F.col("kind") == "name", entity).otherwise(F.col("kind"))
        drawn = (state.withColumn("draw", draw)
                 .withColumn("made", _characters(F.col("kind"), entity, drawing))
                 .select("kind", "entity", "attempt",
                         F.when(named, _person(F.col("kind"), entity, drawing, longer, family))
                         .when(F.col("kind") == "card", _checked(made, entity, drawing))
                         .when(F.col("kind") == "account", _account(made, entity))
                         .when(longer, _longer(F.col("kind"), made, drawing))
                         .otherwise(made).alias("surrogate")).checkpoint())
        drawn = drawn.withColumn("form", F.lower("surrogate"))
        first = (drawn.groupBy("kind", "form").agg(F.min("entity").alias("keeper"))
                 .join(entities.select("kind", F.col("entity").alias("form"), F.lit(True).alias("real")),
                       ["kind", "form"], "left"))
        judged = drawn.join(first, ["kind", "form"]).withColumn(
            "clash", (F.col("entity") != F.col("keeper")) | F.col("real").isNotNull())
        if not judged.where("clash").limit(1).count():
            return drawn.select("kind", "entity", "surrogate")
        state = judged.select("kind", "entity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt")).checkpoint()


def _render(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the form of a mention: its punctuation, title and case.
    A phone number keeps its country code and trunk digit."""
    kept = F.when(kind == "phone", F.length(_digits(mention)) - F.length(_national(mention))).otherwise(0)

    def put(state: Column, letter: Column) -> Column:
        counts = F.when(kind == "account", letter != " ").otherwise(letter.rlike("[0-9]"))
        new = F.when(state["at"] < 1, letter).otherwise(F.substring(surrogate, state["at"], F.lit(1)))
        return F.struct((state["at"] + counts.cast("int")).alias("at"),
                        F.concat(state["text"], F.when(counts, new).otherwise(letter)).alias("text"))

    number = F.aggregate(F.split(mention, ""), F.struct((1 - kept).alias("at"), F.lit("").alias("text")), put, lambda s: s["text"])
    title = F.regexp_extract(mention, f"^{_TITLES}", 0)
    upper = (mention == F.upper(mention)) & (mention != F.lower(mention))
    plain = (F.when(kind.isin("card", "phone", "social", "account"), number)
             .when(kind == "name", F.concat(title, surrogate)).otherwise(surrogate))
    return F.when(upper, F.upper(plain)).otherwise(plain)


def _join_titles(surrogates: DataFrame) -> DataFrame:
    """Give names whose title tells no gender the surrogate of the same name
    with one that does, if there is any: Dr. Jane Roe can be Mrs. Jane Roe."""
    given = F.col("kind").startswith(GIVEN_IN)
    told = (surrogates.where(given & ~F.col("entity").startswith("n "))
            .groupBy("kind", F.concat(F.lit("n "), F.substring("entity", F.lit(3), F.length("entity"))).alias("entity"))
            .agg(F.min_by("surrogate", "entity").alias("told")))
    return (surrogates.join(told, ["kind", "entity"], "left")
            .select("kind", "entity", F.coalesce("told", "surrogate").alias("surrogate")))


def _surrogates_by_text(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Per text, its mentions with their surrogates as a map, and in another map
    what its people are called without a title: full names and family names."""
    given = surrogates.where(F.col("kind").startswith(GIVEN_IN)).select(
        F.col("kind").alias("given_kind"), F.col("entity").alias("given"), F.col("surrogate").alias("first"))
    mention, untitled = F.col("mention"), _untitled(F.col("mention"))
    family, person = F.substring_index(untitled, " ", -1), F.concat_ws(" ", "first", "surrogate")
    called = [F.struct(name.alias("name"), _render(name, F.lit("name"), new).alias("surrogate"))
              for name, new in ((untitled, person), (family, F.col("surrogate")))]
    rendered = (mentions.join(surrogates, ["kind", "entity"]).join(given, ["given_kind", "given"], "left")
                .select("content", F.struct("mention", _render(mention, F.col("kind"), person).alias("surrogate")).alias("known"),
                        F.when(F.col("kind") == "name", F.array(*called)).alias("called")))
    names = F.array_sort("names")  # one name can have titles of both genders: the first surrogate counts
    first = F.filter(names, lambda x, i: (i == 0) | (x["name"] != F.get(names, i - 1)["name"]))
    return (rendered.groupBy("content").agg(F.map_from_entries(F.collect_list("known")).alias("surrogates"),
                                            F.array_distinct(F.flatten(F.collect_list("called"))).alias("names"))
            .select(F.struct("content", "surrogates", F.map_from_entries(first).alias("names")).alias("surrogates_of")))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` and add ``n_replaced``, the
    number of mentions replaced (0 for null and empty texts). People named in
    full or with a title are replaced in the rest of that text, too, where
    their full or family name stands alone. All text between is kept.

    All rows and other columns are kept; ``key`` decides the surrogates, so
    keep it secret and reuse it to get the same ones. Texts are matched to
    their surrogates by their content: repeated rows are worked out once, and
    null or repeated IDs make no difference. Texts without any mention, most of
    an ordinary corpus, are passed on where they are read and never shuffled.
    ``docs`` is read several times, so it must give the same rows each time.
    """
    concerned = may_hold_mentions(F.col(text_col))
    columns = [c for c in docs.columns if c != "n_replaced"]
    untouched = docs.where(~concerned).select(*columns, F.lit(0).alias("n_replaced"))
    docs = docs.where(concerned)
    text = F.col(text_col)
    content = F.xxhash64(text)
    kind, mention = F.col("kind"), F.col("mention")
    mentions = (docs.select(content.alias("content"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
                .select("content", F.explode(F.array_distinct("found")).alias("mention")).distinct()
                .withColumn("kind", _kind(mention)).withColumn("entity", _canonical(kind, mention))
                .withColumn("given", F.when(kind == "name", _given(mention)))
                .withColumn("given_kind", F.when(F.col("given").isNotNull(), F.concat(F.lit(GIVEN_IN), "entity"))))
    mentions = write_scratch_table(mentions, "mentions").where((kind != "account") | (_remainder(F.col("entity")) == 1))
    given = mentions.where("given is not null").select(F.col("given_kind").alias("kind"), F.col("given").alias("entity"))
    entities = mentions.select("kind", "entity").union(given).distinct()
    surrogates = _join_titles(draw_surrogates(entities, key))
    by_text = write_scratch_table(_surrogates_by_text(mentions, surrogates), "surrogates")
    # Most corpora name too many people for a broadcast, so the join is planned alike for all.
    joined = docs.join(by_text.hint("merge"), content == by_text["surrogates_of.content"], "left")
    known = by_text["surrogates_of.surrogates"]
    names = by_text["surrogates_of.names"]
    full, single = (F.filter(F.map_keys(names), lambda n: n.contains(" ") == two) for two in (True, False))
    sought = F.concat(F.lit(ANY), F.when(F.size(names) > 0, F.concat(
        F.lit(r"|(?<!\p{L})(?=\p{Lu})(?:"), F.array_join(F.concat(full, single), "|"), F.lit(r")(?!-?\p{L})"))).otherwise(""))
    found = F.regexp_extract_all(text, sought, F.lit(0))
    new = lambda old: F.coalesce(F.element_at(known, old), F.element_at(names, old))
    put = F.zip_with(F.split(text, sought, -1), found, lambda gap, old: F.concat(gap, F.coalesce(new(old), old, F.lit(""))))
    replaced = F.when(known.isNotNull(), F.array_join(put, "")).otherwise(docs[text_col]).alias(text_col)
    count = F.size(F.filter(found, lambda old: new(old).isNotNull()))
    return joined.select(*[replaced if c == text_col else docs[c] for c in columns],
                         F.when(known.isNotNull(), count).otherwise(0).alias("n_replaced")).union(untouched)
