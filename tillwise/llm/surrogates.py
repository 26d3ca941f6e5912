"""Personal data and secrets replaced by keyed surrogates of the same type and format, in Spark SQL functions only.

The same value gets the same surrogate wherever it stands, and different values
never share one: surrogates that collide, or that equal a real value, are drawn
again before any text is rewritten.  Names are replaced word by word, so a person
stays the same one whether a text gives the full name, the surname or the given
name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

#: What is looked for, by kind; where two could start at one place the first wins.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----",
    "email": r"\b[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}\b",
    "secret": r"\b(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}+",
    "access_key": r"\b(?:AKIA|ASIA|ghp_|gho_|sk-|xox[bp]-)[0-9A-Za-z_-]{16,}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?\b",
    "ipv6": r"(?<![\w:])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[23][\da-fA-F]{3}|[fF][\da-fA-F]{3})(?::[\da-fA-F]{1,4}){0,6}::"
            r"(?:[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,6})?)(?![\w:])",
    "ipv4": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.\d)",
    "national_id": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b\d(?:[ -]?\d){12,18}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}\b|\b\d{3}[.-]\d{3}[.-]\d{4}\b"
             r"|\b0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4}\b",
    # Numbers that could be years do not begin an address.
    "address": r"\b(?!(?:1[5-9]|20)\d\d )\d{1,5}[a-zA-Z]? (?:\p{Lu}\p{L}+ ){1,3}(?:Street|Road|Avenue|Lane|Drive|Boulevard|Court|Terrace)\b"
               r"|\b\p{Lu}\p{L}+(?:straße|strasse|gasse|platz|weg) \d{1,4}[a-z]?\b",
}
#: No value begins inside a word, so most places of a text are passed over at once.
ANY = rf"(?!\B\w)(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})"
#: Start of a key block; an encrypted one also names its cipher.
KEY_HEADER = r"^(-----BEGIN [A-Z ]*-----(?:\s*Proc-Type: [\dA-Z,]+\s+DEK-Info: [\w-]+,)?)"

#: What announces a name: a form of address, by the gender it tells, or a phrase before a given name.
TITLES = {"f": "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Г-жа|Κα", "m": "Mr|Herr|Monsieur|Señor|Sr|Г-н|Κος", "": "Dr|Prof"}
PHRASES = "my name is|mein Name ist|ich heiße|je m'appelle|me llamo|mi nombre es|меня зовут|με λένε"
NAME_WORD = r"\p{Lu}[\p{L}'’-]*\p{L}"
#: The letters that these begin with let a search pass over most words at once.
FIRST_LETTERS = "".join(sorted({x[0] for t in TITLES.values() for x in t.split("|")} | {c for x in PHRASES.split("|") for c in (x[0], x[0].upper())}))
BEFORE_NAME = (rf"(?=[{FIRST_LETTERS}])(?<![\p{{L}}\p{{N}}])(?:(?:(?:{'|'.join(TITLES.values())})\.? )+|(?iu:{PHRASES}) )(?:\p{{Lu}}\. ?)*")
NAMED = rf"{BEFORE_NAME}{NAME_WORD}(?: (?:\p{{Lu}}\. )?{NAME_WORD}){{0,2}}"
#: Given names that the last letter would put on the wrong side: a, а, я, α, η and ω end women's names, all else men's.
OTHER_FEMALE = ("Alice Anne Beatrice Carmen Catherine Charlotte Claire Edith Elizabeth Ellen Emily Esther Grace Helen Ingrid Isabel Jane Jennifer Joan "
                "Judith Karen Kate Katherine Lily Lucy Margaret Marie Mary Megan Nancy Nicole Rachel Ruth Sarah Sharon Sophie Susan Zoe Любовь")
OTHER_MALE = "Andrea Elia Joshua Luca Mustafa Nicola Илья Лука Никита Фома Савва"
#: Marks a word of a name among the found values; its role (s, f or m) and a colon follow.
NAME = "\u0001"
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшыэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}
#: For names that can be spoken: consonants, vowels, and the last letters of women's and men's given names and of surnames.
SOUNDS = {"latin": ("bdfgklmnprstvz", "aeiou", "a", "nrs", "dklmnrt"), "cyrillic": ("бвгдзклмнпрст", "аеиоу", "а", "нрс", "вкн"),
          "greek": ("βγδζκλμνπρστφ", "αειου", "α", "ς", "ς")}


def kind_of(value: Column) -> Column:
    """Kind of a found value."""
    out = F.lit("other")
    for kind, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(out)
    return F.when(value.startswith(NAME), "name").otherwise(out)


def as_written(value: Column) -> Column:
    """A found value as it stands in the text."""
    return F.regexp_replace(value, f"^{NAME}.:", "")


def name_words(text: Column) -> Column:
    """Sorted different words of the names that a title or phrase announces in ``text``, each with its role.

    Given names come before surnames.  The title tells a person's gender, or else the given name.
    """
    def roles(name: Column) -> Column:
        before = F.regexp_extract(name, f"^{BEFORE_NAME}", 0)
        words = F.regexp_extract_all(F.substr(name, F.length(before) + 1), F.lit(NAME_WORD), F.lit(0))
        titled = before.rlike(rf"^(?:{'|'.join(TITLES.values())})\b")

        def role(word: Column, i: Column) -> Column:
            gender = F.when(before.rlike(rf"(?:^| )(?:{TITLES['f']})\.? "), "f").when(before.rlike(rf"(?:^| )(?:{TITLES['m']})\.? "), "m").when(
                word.isin(OTHER_FEMALE.split()), "f").when(word.isin(OTHER_MALE.split()), "m").when(word.rlike("[aAаАяЯαΑάηΗήωΩώ]$"), "f").otherwise("m")
            surname = (i == F.size(words) - 1) & (titled | (i > 0))
            return F.concat(F.lit(NAME), F.when(surname, "s").otherwise(gender), F.lit(":"), word)

        return F.transform(words, role)

    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAMED), F.lit(0)), roles))))


def _spoken(word: Column, role: Column, attempt: Column, seed: Column) -> Column:
    """A made-up name in the script and case of ``word``, with an ending that suits its role; it grows with the attempts."""
    def of_script(sounds: tuple[str, ...]) -> Column:
        consonants, vowels, *ends = sounds
        pick = lambda letters, i: F.substr(F.lit(letters), _draw(seed, i, len(letters)) + 1, F.lit(1))
        # A woman's given name ends in a vowel after a consonant, the others in a consonant after a vowel.
        pairs = F.greatest(F.lit(2), F.least(F.lit(4), F.floor(F.length(word) / 2))) + F.floor(attempt / 4)
        stem = F.array_join(F.transform(F.sequence(F.lit(1), pairs.cast("int")), lambda i: F.concat(pick(consonants, 2 * i), pick(vowels, 2 * i + 1))), "")
        return F.concat(stem, F.when(role == "f", F.concat(pick(consonants, 0), pick(ends[0], 1))).when(role == "m", pick(ends[1], 1)).otherwise(pick(ends[2], 1)))

    new = F.when(word.rlike(r"\p{IsCyrillic}"), of_script(SOUNDS["cyrillic"])).when(
        word.rlike(r"\p{IsGreek}"), of_script(SOUNDS["greek"])).otherwise(of_script(SOUNDS["latin"]))
    return F.when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new))


def _draw(seed: Column, i: Column | int, sides: int) -> Column:
    """A number from 0 to ``sides`` - 1 that depends on ``seed`` and place ``i`` alone."""
    return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(sides)).cast("int")


def _scrambled(text: Column, seed: Column) -> Column:
    """Every letter and digit replaced by another of its script and case; all else stays.  Hexadecimal stays so."""
    hexadecimal = text.rlike(r"^(?=.*\d)[\da-fA-F:]+\W?$")

    def other(old: Column, place: Column, seed: Column, hexadecimal: Column) -> Column:
        i = place + 1
        letter = lambda script: F.substr(F.lit(LETTERS[script]), F.when(hexadecimal, _draw(seed, i, 6)).otherwise(
            _draw(seed, i, len(LETTERS[script]))) + 1, F.lit(1))
        new = F.when(old.rlike(r"\p{IsCyrillic}"), letter("cyrillic")).when(old.rlike(r"\p{IsGreek}"), letter("greek")).otherwise(letter("latin"))
        return F.when(old.rlike(r"\p{Nd}"), _draw(seed, i, 10).cast("string")).when(
            old.rlike(r"\p{L}"), F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)).otherwise(old)

    # An array of one keeps the seed from being computed again for each character.
    once = F.array(F.struct(seed.alias("seed"), hexadecimal.alias("hexadecimal")))
    new = F.transform(once, lambda o: F.array_join(F.transform(F.split(text, ""), lambda old, i: other(old, i, o["seed"], o["hexadecimal"])), ""))
    return F.when(F.length(text) > 0, new[0]).otherwise("")


def _luhn(number: Column) -> Column:
    """The card number with its last digit set so that its checksum holds."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    total = F.aggregate(F.transform(F.slice(digits, 2, 30), lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda a, b: a + b)
    return F.concat(F.regexp_replace(number, r"\d$", ""), ((10 - total % 10) % 10).cast("string"))


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The replacement of one found value; another ``attempt`` draws another."""
    kind, seed = kind_of(value), F.sha2(F.concat_ws("\u0000", F.lit(key), attempt.cast("string"), value), 256)
    kept = lambda pattern: F.regexp_extract(value, pattern, 1)
    after = lambda pattern: F.concat(kept(pattern), _scrambled(F.substr(value, F.length(kept(pattern)) + 1), seed))
    byte = lambda i: (_draw(seed, i, 254) + 1).cast("string")

    return (F.when(kind == "private_key", F.concat(kept(KEY_HEADER), _scrambled(F.regexp_extract(
                F.substr(value, F.length(kept(KEY_HEADER)) + 1), r"^([\s\S]*)-----END", 1), seed), kept(r"(-----END [A-Z ]*-----)$")))
            .when(kind == "email", F.concat(_scrambled(kept(r"^(.*)\.\p{L}+$"), seed), kept(r"(\.\p{L}+)$")))
            .when(kind == "secret", after(r"^([^=:]*[=:]\s*[\"']?)"))
            .when(kind == "access_key", after(r"^(AKIA|ASIA|gh[po]_|sk-|xox[bp]-)"))
            .when(kind == "iban", after(r"^([A-Z]{2})"))
            .when(kind == "ipv4", F.concat_ws(".", *map(byte, range(4))))
            .when(kind == "card", _luhn(after(r"^(\d)")))
            .when(kind == "phone", after(r"^(\+\d{1,3}(?!\d))"))
            .when(kind == "address", F.when(value.rlike(r"^\d"), F.concat(_scrambled(kept(r"^(.*) \p{L}+$"), seed), kept(r"( \p{L}+)$"))).otherwise(
                F.concat(_scrambled(kept(r"^(.*?)(?:straße|strasse|gasse|platz|weg) "), seed), kept(r"((?:straße|strasse|gasse|platz|weg) )\d"),
                         _scrambled(kept(r"(\S+)$"), seed))))
            .when(kind == "name", _spoken(as_written(value), F.substr(value, F.lit(2), F.lit(1)), attempt,
                                          F.sha2(F.concat_ws("\u0000", F.lit(key), attempt.cast("string"), F.lower(value)), 256)))
            .otherwise(_scrambled(value, seed)))


def repeated_draws(values: DataFrame, draw=surrogate, key: str = "", most: int = 50) -> DataFrame:
    """``value`` and ``attempt`` of the distinct ``values`` that cannot have their first surrogate.

    Of several values with one surrogate the smallest keeps it, and none may
    equal a real value.  The others draw again until all differ; more than
    ``most`` draws raise ``RuntimeError``.
    """
    known, attempt = values.select("value", F.lit(0).alias("attempt")), 0
    while True:
        drawn = known.withColumn("drawn", draw(F.col("value"), F.col("attempt"), key))
        shared = (drawn.withColumn("place", F.row_number().over(Window.partitionBy("drawn").orderBy("attempt", "value")))
                  .join(values.select(as_written(F.col("value")).alias("drawn"), F.lit(True).alias("real")).distinct(), "drawn", "left"))
        known = stored(shared.select("value", "attempt", ((F.col("place") > 1) | F.col("real").isNotNull()).alias("again")), "surrogates")
        if known.where("again").isEmpty():
            return known.where("attempt > 0").select("value", "attempt")
        attempt += 1
        if attempt > most:
            raise RuntimeError("the surrogates of some values cannot be told apart")
        known = known.select("value", F.when(F.col("again"), attempt).otherwise(F.col("attempt")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite column ``text`` with every found value replaced, and add ``replaced``, their number.

    ``key`` is a secret: the same key gives the same surrogates on the same
    table.  A name counts once a title or a phrase like "my name is" stands before
    it somewhere in the text; then all its words go, with or without the title,
    which stays, as do initials.  Null texts stay null with 0 replaced; text around
    the values stays as it is; all other columns stay, and an earlier column
    ``replaced`` goes.
    """
    docs = docs.drop("replaced")
    found, names = F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), name_words(F.col("text"))
    values = stored(docs.select(F.explode(F.concat(found, names)).alias("value")).distinct(), "values")
    again = repeated_draws(values, key=key)
    marked = docs.withColumns({"_found": found, "_names": names})
    if again.isEmpty():
        attempt = lambda value: F.lit(0)
    else:
        by_text = (docs.select(F.xxhash64("text").alias("_text"), F.explode(F.array_distinct(F.concat(found, names))).alias("value")).distinct()
                   .join(again, "value").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("_again")))
        marked = marked.withColumn("_text", F.xxhash64("text")).join(by_text, "_text", "left")
        attempt = lambda value: F.coalesce(F.element_at("_again", value), F.lit(0))

    def rewritten(text: Column, pattern: Column, found: Column, new: Column) -> Column:
        return F.when(F.size(found) > 0, F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(text)

    text = rewritten(F.col("text"), F.lit(ANY), F.col("_found"), F.transform("_found", lambda v: surrogate(v, attempt(v), key)))
    # The longest of words that begin alike stands first; neighbouring words of names are one mention.
    word = F.concat(F.lit("(?:"), F.array_join(F.sort_array(F.transform("_names", as_written), asc=False), "|"), F.lit(")"))
    mention = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), word, F.lit("(?: "), word, F.lit(r")*(?![\p{L}\p{N}])"))
    rename = lambda w: F.transform(F.slice(F.filter("_names", lambda v: as_written(v) == w), 1, 1), lambda v: surrogate(v, attempt(v), key))[0]
    marked = marked.withColumn("text", text).withColumn("_mention", F.when(F.size("_names") > 0, mention))
    marked = marked.withColumn("_people", F.regexp_extract_all("text", F.col("_mention"), F.lit(0)))
    people = F.transform("_people", lambda m: F.array_join(F.transform(F.split(m, " "), rename), " "))
    count = lambda c: F.greatest(F.lit(0), F.coalesce(F.size(c), F.lit(0)))
    return marked.withColumns({"text": rewritten(F.col("text"), F.col("_mention"), F.col("_people"), people),
                               "replaced": count("_found") + count("_people")}).select(*docs.columns, "replaced")
