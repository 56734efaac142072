"""Replacement of personal data in text by keyed surrogates of the same kind.

Addresses, numbers, secrets and titled names are found by patterns. Each value
is replaced by one that is derived from a key and the value alone, so the same
person or number gets the same surrogate in every text. The surrogates of all
distinct values are compared; a value whose surrogate is taken, or is itself a
value of the corpus, gets another. First and family names are values of their
own, so that all who share a family name still share one afterwards. Everything
runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailseg.llm.common import store

# Groups repeat a bounded number of times or possessively: each further repeat takes space on the stack.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,20}[A-Za-z]{2,}"
SECRET = (
    r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|A[KS]IA[A-Z0-9]{16}|gh[opsru]_[A-Za-z0-9]{30,}+"
    r"|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+)(?![A-Za-z0-9])"
)
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
# National numbers: North American, Russian, and those that begin with a 0, in the groups in which they are written.
LOCAL_PHONE = (
    r"(?<![\w+])(?<!\d[.-])(?:(?:1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:1[ .-])?(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|[2-9]\d\d \d{3}[ -])\d{4}"
    r"|(?:8[ -]?)?\(\d{3,4}\) ?\d{2,3}-\d\d-\d\d|8[ -]\d{3}[ -]\d{3}[ -]\d\d[ -]\d\d|0[1-9](?:[ .-]\d\d){4}"
    r"|(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ /-])(?:\d{5,8}|\d{3}[ -]\d{2,3}[ -]\d\d|\d{3,4}[ -]\d{3,4}))(?!\w|[.-]\d)"
)
NATIONAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
MALE, FEMALE = r"Mr|Herr|Monsieur|Señor|господин", r"Mrs|Ms|Frau|Madame|Señora|госпожа"
WORD, INITIALS = r" \p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{Lu}))++", r"(?: \p{Lu}\.){0,3}"
NAME = rf"(?<!\p{{L}})(?:{MALE}|{FEMALE})\.?{INITIALS}{WORD}(?:{INITIALS}(?! (?:{MALE}|{FEMALE})(?!\p{{L}})){WORD})?"
TITLE = rf"^(?:{MALE}|{FEMALE})\.?$"
# Parts of a name that stay.
KEPT = rf"{TITLE}|^\p{{Lu}}\.$"
PATTERN = "|".join([EMAIL, SECRET, IBAN, IP, PHONE, CARD, LOCAL_PHONE, NATIONAL, NAME])
# A text without these has nothing to find.
HINT = rf"[@\d]|A[KS]IA|gh[opsru]_|sk-|xox|[a-f]{{32}}|[A-F]{{32}}|{MALE}|{FEMALE}"

FIRST_NAMES = {
    ("latin", "m"): "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jakob Karim Leo Marco Nils Oscar Paul",
    ("latin", "f"): "Anna Berta Clara Diana Emma Frida Greta Hanna Irene Julia Karla Lena Maria Nora Olga Paula",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
    ("cyrillic", "f"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса Софья",
}
SYLLABLES = {
    "latin": "ba de fi go hu ka le mi no pu ra se ti vo wu zan",
    "cyrillic": "ба де фи го ху ка ле ми но пу ра се ти во ву зан",
}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, not again for each character whose replacement refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _number(stream: Column, at: Column | int, digits: int = 4) -> Column:
    """A whole number from some hexadecimal digits of the stream, counted from 0 and wrapping at 120."""
    start = (F.lit(at) * digits) % 120 + 1
    return F.conv(F.substring(stream, start, F.lit(digits)), 16, 10).cast("int")


def _pick(words: str, stream: Column, at: int) -> Column:
    options = words.split()
    return F.element_at(F.array(*map(F.lit, options)), _number(stream, at) % len(options) + 1)


def _same_shape(value: Column, stream: Column, fixed: Column) -> Column:
    """Keyed digits for digits and letters for letters of the same case, after the first `fixed` characters."""

    def letter(first: str, count: int, i: Column) -> Column:
        return F.char(F.lit(ord(first)) + _number(stream, i, 2 if count < 20 else 4) % count)

    def replace(c: Column, i: Column) -> Column:
        changed = F.when(c.between("0", "9"), letter("0", 10, i)).when(c.between("a", "z"), letter("a", 26, i))
        return F.when(i < fixed, c).otherwise(changed.when(c.between("A", "Z"), letter("A", 26, i)).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), replace), "")


def _bare(names: Column | str) -> Column:
    return F.transform(names, lambda n: F.substring_index(n, " ", -1))


def _parts(value: Column, names: Column | None = None, bare: Column | None = None) -> Column:
    """What of a found value gets surrogates of its own: the value, or each name in it with its role.

    The role of a name follows from its place after a title; without a title, from `names`, those of the text,
    which `bare` holds without their roles.
    """
    words = F.split(value, " ")
    role = F.when(words[0].rlike(rf"^(?:{MALE})\.?$"), "his ").otherwise("her ")

    def part(word: Column, i: Column) -> Column:
        named = F.concat(F.when(i == F.size(words) - 1, "family ").otherwise(role), word)
        return F.when(word.rlike(KEPT), word).otherwise(named)

    def known(word: Column) -> Column:
        return F.get(names, F.array_position(bare, word).cast("int") - 1)

    titled = F.when(words[0].rlike(TITLE), F.transform(words, part))
    if names is None:
        return titled
    return titled.when(known(words[0]).isNotNull(), F.transform(words, known)).otherwise(F.array(value))


def _with_names(docs: DataFrame, text: str) -> DataFrame:
    """Add `_names`, the titled names of each text, and `_pattern`, which also finds them without a title."""
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda v: _parts(v)))
    # Sorted, so that a word that is both a family and a first name counts as the former.
    names = F.array_sort(F.array_distinct(F.filter(parts, lambda p: ~p.rlike(KEPT))))
    docs = docs.withColumn("_names", F.when(F.col(text).rlike(f"{MALE}|{FEMALE}"), names))
    words = F.array_join(_bare("_names"), "|")
    again = F.concat(F.lit(PATTERN + r"|(?<!\p{L})(?=\p{Lu})(?:"), words, F.lit(")(?: (?:"), words, F.lit(r")){0,3}(?![\p{L}\p{M}])"))
    return docs.withColumn("_pattern", F.when(F.size("_names") > 0, again).otherwise(F.lit(PATTERN)))


def _name(value: Column, stream: Column, attempt: Column) -> Column:
    """An invented name of the same role and script; later attempts give longer ones, so there are always more."""
    role = F.substring_index(value, " ", 1)

    def by_script(script: str) -> Column:
        options = F.array(*map(F.lit, SYLLABLES[script].split()))

        def syllables(n: Column) -> Column:
            drawn = F.transform(F.array_repeat(F.lit(0), n), lambda _, i: F.element_at(options, _number(stream, i + 1) % F.size(options) + 1))
            return F.array_join(drawn, "")

        first = F.when(role == "his", _pick(FIRST_NAMES[script, "m"], stream, 0)).otherwise(_pick(FIRST_NAMES[script, "f"], stream, 0))
        return F.when(role == "family", F.initcap(syllables(attempt + 5))).otherwise(F.concat(first, syllables(attempt * 3)))

    return F.concat_ws(" ", role, F.when(value.rlike(r"\p{IsCyrillic}"), by_script("cyrillic")).otherwise(by_script("latin")))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of a part of a found value; another attempt gives another surrogate."""
    return _once(F.sha2(F.concat_ws("|", F.lit(key), attempt, value), 512), lambda stream: _drawn(value, stream, attempt))


def _drawn(value: Column, stream: Column, attempt: Column) -> Column:
    """The surrogate that a stream of hexadecimal digits gives for a part of a found value."""
    local = F.substring_index(value, "@", 1)
    domain = F.concat(*(F.char(F.lit(97) + _number(stream, 20 + i) % 26) for i in range(5)))
    email = F.concat(_same_shape(local, stream, F.lit(0)), F.lit("@"), domain, F.lit(".example."), _pick("com net org", stream, 26))
    ip = F.concat_ws(".", *((_number(stream, i) % 254 + 1).cast("string") for i in range(4)))
    hexadecimal = F.substring(F.repeat(stream, (F.length(value) / 128).cast("int") + 1), F.lit(1), F.length(value))
    country = r"^(\+\d{1,3}(?=[ .(-])|\+|[A-Z]{2}(?=\d\d)|A[KS]IA|gh[opsru]_|sk-|xox[abprs]-"
    trunk = r"|\(?0(?!\d\d-\d\d-)|[18](?=[ .-]?\(|[ .-]\d{3}[ .-]\d{3}[ .-])|)"
    country_code = F.length(F.regexp_extract(value, country + trunk, 1))
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike("^(?:family|his|her) "), _name(value, stream, attempt))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), ip)
        .when(value.rlike(r"^[0-9a-f]{32,}$"), hexadecimal)
        .when(value.rlike(r"^[0-9A-F]{32,}$"), F.upper(hexadecimal))
        .otherwise(_once(country_code, lambda fixed: _same_shape(value, stream, fixed)))
    )


def _attempts(values: DataFrame, key: str) -> DataFrame:
    """How many surrogates each distinct value has to skip so that all surrogates differ."""
    state = store(values.select("value", F.lit(0).alias("attempt")), "values")
    while True:
        named = state.withColumn("surrogate", surrogate(F.col("value"), key, F.col("attempt")))
        owners = named.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"), F.count("*").alias("n"))
        shared = named.join(owners.where("n > 1"), "surrogate").where("value != owner.value").select("value")
        real = named.join(state.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")
        clashes = store(shared.union(real).distinct().withColumn("clash", F.lit(1)), "clashes")
        if clashes.isEmpty():
            return state.where("attempt > 0")
        state = store(
            state.join(clashes, "value", "left").select("value", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt")),
            "values",
        )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with personal data in `text` replaced, and the number of replacements in `n_replaced`.

    Equal values get equal surrogates in all texts and different values get
    different ones. Kept are the kind and form of a value: digits stay digits,
    separators and country codes stay, a name keeps its title, gender and
    script. First and family names are replaced one by one, so relatives keep a
    common family name. Names that have a title somewhere in a text are also
    replaced where they stand without one in the same text, in the same spelling. New mail addresses lie in domains reserved for examples. Null texts
    stay null; texts with nothing to replace stay as they are, byte for byte.
    Rows keep their number and other columns; a column `n_replaced` is replaced.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    body = F.col(text)
    docs = _with_names(docs, text)
    found_values = F.when(body.rlike(HINT), F.regexp_extract_all(body, F.col("_pattern"), F.lit(0)))
    found = _once(_bare("_names"), lambda bare: F.transform(found_values, lambda v: _parts(v, F.col("_names"), bare)))
    parts = F.filter(F.flatten(found), lambda p: ~p.rlike(KEPT))
    values = docs.select(F.explode(parts).alias("value")).distinct()
    moved = _attempts(values, key)

    found_docs = docs.select(*columns, "_pattern", F.coalesce(found, F.array().cast("array<array<string>>")).alias("_found"))
    taken = F.create_map().cast("map<string,int>")
    if not moved.isEmpty():
        # Only texts that hold one of the few moved values need the list of attempts.
        holders = (
            docs.select(F.xxhash64(text).alias("_hash"), F.explode(F.array_distinct(parts)).alias("value"))
            .distinct()
            .join(moved, "value")
            .groupBy("_hash")
            .agg(F.map_from_entries(F.collect_set(F.struct("value", "attempt"))).alias("_taken"))
        )
        found_docs = found_docs.withColumn("_hash", F.xxhash64(text)).join(holders, "_hash", "left")
        taken = F.coalesce("_taken", taken)

    def replace(part: Column) -> Column:
        new = surrogate(part, key, F.coalesce(F.element_at(taken, part), F.lit(0)))
        return F.when(part.rlike(KEPT), part).otherwise(F.regexp_replace(new, "^(?:family|his|her) ", ""))

    new = F.transform("_found", lambda parts: F.array_join(F.transform(parts, replace), " "))
    between = F.split(body, F.col("_pattern"), -1)
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    replaced = F.when(F.size("_found") > 0, joined).otherwise(body)
    return found_docs.select(*(replaced.alias(c) if c == text else F.col(c) for c in columns), F.size("_found").alias("n_replaced"))
