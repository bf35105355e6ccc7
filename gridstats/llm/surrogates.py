r"""Replacing personal data with surrogates that keep its type and format, in Spark functions alone.

Found are email addresses, phone numbers, account and card numbers, IBANs, IPv4 addresses,
long hexadecimal secrets, and names after a title such as Mr or Frau: all capitalised words that
follow, with initials and particles.  Wherever a word of such a name stands alone in the same document,
it is replaced too.

The same value gets the same surrogate in every document, and two values of one type never
share one.  For everything but names this holds by construction: the characters go through
three keyed rounds in which each half of the value shifts the other within its alphabet,
which can be undone with the key and so never joins two values.  Digits stay digits and letters
letters of the same case; a card number or IBAN that passed its check still does; an address stays one.
Names come from lists by gender and script, chosen by a keyed hash of each name's word, so
"Mrs Anna Berg" and "Mrs Berg" stay one person.  Words that meet in one surrogate within a
document are told apart by further names joined to it, however many there are.

A null text stays null; texts without personal data are unchanged.  Nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\p{L}\p{M}\w.%+-])[\p{L}\p{M}\w.%+-]++@[\p{L}\p{M}0-9-]++(?:\.[\p{L}\p{M}0-9-]++)++"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{24,}+|[0-9A-F]{24,}+)(?![0-9A-Za-z])"
# After a country code, digits stand in groups of any length: ten with +1 and +7, else up to fifteen with the code.
# The second form is the French one.  In the others, marks may stand between the parts, as in quoted or decorated text.
_GAP = r"[ \u00a0./()-]{0,3}"
PHONE = rf"(?<![\w+])(?:\+[17](?:{_GAP}\d){{10}}|(?:\+|00(?=[1-9]\d{{0,2}}[ \u00a0./(-]))[2-689](?:{_GAP}\d){{7,14}})(?!\d)"
PHONE += r"|(?<![\w+-])0\d(?:[ .\u00a0-]\d{2}){4}(?![\w-])"
PHONE += r"|(?<![\w+])(?:\+\d{1,3}[^\w\n]{0,6})?\(?\d{3}\)?[^\w\n]{1,6}\d{3}[-. ]\d{4}(?!\d)|(?<![\w-])\d{3}-\d{4}(?![\w-])"
IPV4 = rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)"
NUMBER = r"(?<![\w-])(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\w-])"
# With or without spaces between groups of four; every group but the first has a digit, which words in capitals have not.
_GROUP = r"(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4})"
IBAN = (rf"(?<!\w)[A-Z]{{2}}(?!00|01|99)\d{{2}} ?[A-Z0-9]{{4}}(?:{_GROUP}{{2,6}}(?: ?(?=[A-Z]{{0,2}}\d)[A-Z0-9]{{1,3}})?|{_GROUP} ?\d{{3}})(?!\w)"
        r"|(?<!\w)[A-Z]{2}(?!00|01|99)\d{2}(?=[A-Z]*\d[A-Z]*\d[A-Z]*\d[A-Z]*\d)[A-Z0-9]{11,30}(?!\w)")
# Titles that say a person's gender.
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Signor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Signora", "Госпожа")
_TITLE = rf"(?:{'|'.join(sorted(MALE + FEMALE, key=len, reverse=True))})"
_TITLES = rf"{_TITLE}\.? (?:(?:Dr|Prof|Professor|Doktor|Doctor|Docteur|Доктор)\.? ){{0,8}}"
# A word of a name: Smith, McCoy, O'Brien, d'Arc; not the s of Smith's.
WORD = r"(?<![\p{L}\p{M}])(?:\p{L}[\x27’])?\p{Lu}[\p{L}\p{M}]++(?:[\x27’]\p{Lu}[\p{L}\p{M}]++)*+"
_PARTICLES = r"(?:(?:von|van|vom|de|del|della|di|da|du|dos|ter)(?: (?:der|den|dem|la|las|los))? )?"
_PART = rf"{_PARTICLES}(?!{_TITLE}(?!\p{{L}}))(?:{WORD}|(?:\p{{Lu}}\.)++|\p{{Lu}}(?= \p{{Lu}}))"
# Initials without a space after them, as in J.Smith, too.  Repeats never give back what they took, so names of any length need no stack.
NAME = rf"(?<!\p{{L}}){_TITLES}{_PART}(?:(?:[ -]|(?<=\.)){_PART})*+"
ANY = "|".join((EMAIL, NAME, SECRET, IPV4, IBAN, NUMBER, PHONE))

# Surrogate names by script and kind.
NAMES = {
    "latin": {
        "male": ["Adrian", "Bruno", "Carl", "David", "Emil", "Felix", "Gabriel", "Hugo", "Ivan", "Jonas", "Leo", "Martin"],
        "female": ["Alma", "Bianca", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Irene", "Julia", "Laura", "Marta"],
        "family": ["Albers", "Barros", "Castel", "Dorn", "Esser", "Ferrand", "Galvez", "Holm", "Ibarra", "Janssen", "Keller",
                   "Lambert", "Moreau", "Navarro", "Olsen", "Perrin", "Quint", "Rossi", "Sander", "Thorne", "Urban", "Vogel"],
    },
    "cyrillic": {
        "male": ["Андрей", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Игорь", "Кирилл"],
        "female": ["Алла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Ирина", "Ксения"],
        "family": ["Беленко", "Гайдук", "Дубчак", "Живаго", "Коваль", "Лысенко", "Мороз", "Пинчук", "Савчук", "Ткачук"],
    },
}


def _bind(value: Column, f: Callable[[Column], Column]) -> Column:
    """f of a value that is computed once, however often f uses it."""
    return F.transform(F.array(value), f)[0]


def _shifted(half: Column, seed: Column, letters: int) -> Column:
    """Each digit and ASCII letter moved within its alphabet (the first `letters` letters) by a hash of the seed and its place."""

    def move(seed: Column, c: Column, i: Column) -> Column:
        by = F.xxhash64(seed, i)
        within = lambda first, n: F.char(F.pmod(F.ascii(c) - ord(first) + F.pmod(by, F.lit(n)), F.lit(n)) + ord(first))
        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", letters))
                .when(c.between("A", "Z"), within("A", letters)).otherwise(c))

    return F.array_join(_bind(seed, lambda own: F.transform(F.split(half, ""), lambda c, i: move(own, c, i))), "")


def _permuted(value: Column, key: str, letters: int = 26) -> Column:
    """A value of the same format; different values give different ones."""
    seed = lambda half, n: F.sha2(F.concat(F.lit(f"{key}/{letters}/{n}/"), half), 256)
    middle = F.ceil(F.length(value) / 2).cast("int")
    left, right = F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value))
    return _bind(_shifted(right, seed(left, 1), letters), lambda r: _bind(
        _shifted(left, seed(r, 2), letters), lambda l: F.concat(l, _shifted(r, seed(l, 3), letters))))


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid (Luhn), given those before it."""

    def add(total: Column, d: Column) -> Column:
        return F.struct((total["sum"] + F.when(total["double"], 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d)).alias("sum"),
                        (~total["double"]).alias("double"))

    backwards = F.transform(F.reverse(F.split(digits, "")), lambda c: F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)))
    start = F.struct(F.lit(0).alias("sum"), F.lit(True).alias("double"))
    return F.aggregate(backwards, start, add, lambda total: F.pmod(-total["sum"], F.lit(10)))


def _number(value: Column, key: str) -> Column:
    """Digits permuted; the last keeps its distance from the check digit, so valid numbers stay valid."""
    plain = lambda text: F.regexp_replace(text, "[^0-9]", "")
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    last = F.right(value, F.lit(1)).cast("int")
    return _bind(_permuted(body, key), lambda new: F.concat(
        new, F.pmod(last - _check_digit(plain(body)) + _check_digit(plain(new)), F.lit(10)).cast("string")))


def _iban(value: Column, key: str) -> Column:
    """The country stays; the check digits keep their distance from the right ones, so valid numbers stay valid."""

    def right(account: Column) -> Column:
        digits = F.split(F.concat(F.regexp_replace(account, " ", ""), F.left(value, F.lit(2)), F.lit("00")), "")
        step = lambda rest, c: F.when(c.between("A", "Z"), rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97
        return 98 - F.aggregate(F.filter(digits, lambda c: c != ""), F.lit(0), step)

    account = F.substring(value, F.lit(5), F.length(value))
    check = F.substring(value, F.lit(3), F.lit(2)).cast("int")
    return _bind(_permuted(account, key), lambda new: F.concat(
        F.left(value, F.lit(2)), F.lpad((F.pmod(check - right(account) + right(new) - 2, F.lit(97)) + 2).cast("string"), 2, "0"), new))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address: the same three rounds over its halves of 16 bits."""
    octet = lambda i: F.split(value, r"\.")[i].cast("int")
    moved = lambda half, other, n: F.pmod(half + F.pmod(F.xxhash64(F.sha2(F.concat(F.lit(f"{key}/ip/{n}/"), other.cast("string")), 256)),
                                                        F.lit(65536)), F.lit(65536))
    text = lambda half: F.concat_ws(".", F.floor(half / 256).cast("string"), (half % 256).cast("string"))
    return _bind(octet(0) * 256 + octet(1), lambda left: _bind(moved(octet(2) * 256 + octet(3), left, 1), lambda r: _bind(
        moved(left, r, 2), lambda l: F.concat_ws(".", text(l), text(moved(r, l, 3))))))


def _phone(value: Column, key: str) -> Column:
    """The country code stays, and so does the 0 before a number in pairs."""
    code = F.regexp_extract(value, r"^(?:(?:\+|00)\d{1,3}|0(?=\d(?:[^\d]\d\d){4}$))", 0)
    return F.concat(code, _permuted(F.substring(value, F.length(code) + 1, F.length(value)), key))


def _rewritten(text: Column, pattern: str, new: Column) -> Column:
    """The text with the values of an array in place of what matches the pattern."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda before, n: F.concat(before, F.coalesce(n, F.lit("")))), "")


def _name_words(name: Column) -> Column:
    """The words after a name's titles, each with the list it belongs to: male, female or family, and a script."""
    gender = F.when(F.regexp_extract(name, r"^\p{L}+", 0).isin(*MALE), "male").otherwise("female")
    parts = F.split(F.regexp_replace(name, f"^{_TITLES}", ""), " ")
    # Bound, so that a long name is taken apart once and not for each of its words.
    return _bind(F.struct(parts.alias("parts"), (F.size(parts) - 1).alias("last"), gender.alias("gender")), lambda whole: F.flatten(
        F.transform(whole["parts"], lambda part, i: F.transform(F.regexp_extract_all(part, F.lit(WORD), 0), lambda w: F.struct(
            F.when(w.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin").alias("script"),
            F.when(i < whole["last"], whole["gender"]).otherwise("family").alias("kind"), w.alias("word"))))))


def _listed(word: Column, key: str) -> Column:
    """The list of a name word and its place there by a keyed hash, or the next place if the name there is the word itself."""
    lists = F.lit(None).cast("array<string>")
    for script, kinds in NAMES.items():
        for kind, names in kinds.items():
            lists = F.when((word["script"] == script) & (word["kind"] == kind), F.array(*map(F.lit, names))).otherwise(lists)

    def place(names: Column) -> Column:
        n = F.pmod(F.xxhash64(F.lit(key), word["word"]), F.size(names)).cast("int")
        return F.struct(names.alias("names"), F.when(names[n] == word["word"], F.pmod(n + 1, F.size(names))).otherwise(n).alias("place"))

    return _bind(lists, place)


def _name_table(hits: Column, key: str) -> Column:
    """Surrogates by name word of one document, no two alike; null without names.

    The first word that meets a listed name gets it.  The n-th after it gets the same one with n written behind it,
    in base 8 with the list's first names as digits.  No listed name begins another, so these differ too.
    """
    words = F.flatten(F.transform(F.filter(hits, lambda h: h.rlike(f"^{NAME}$")), _name_words))
    distinct = _bind(words, lambda all_: _bind(all_["word"], lambda texts: F.transform(
        F.array_distinct(texts), lambda t: all_[(F.array_position(texts, t) - 1).cast("int")])))

    def entry(w: Column, i: Column) -> Column:
        return _bind(_listed(w, key), lambda at: F.struct(
            at["names"][at["place"]].alias("base"), i.alias("i"), w["word"].alias("word"), at["names"].alias("names")))

    def value(e: Column, n: Column) -> Column:
        digits = F.regexp_extract_all(F.conv(n.cast("string"), 10, 8), F.lit("."), 0)
        return F.when(n == 0, e["base"]).otherwise(F.concat(
            e["base"], F.lower(F.array_join(F.transform(digits, lambda d: e["names"][d.cast("int")]), ""))))

    table = _bind(F.array_sort(F.transform(distinct, entry)), lambda rows: _bind(rows["base"], lambda bases: F.map_from_arrays(
        rows["word"], F.transform(rows, lambda e, i: value(e, i + 1 - F.array_position(bases, e["base"]))))))
    return F.when(F.size(words) > 0, table)


def _initials(key: str) -> tuple[str, str]:
    """Capital letters, and another one of the same script for each."""
    shift = int.from_bytes(hashlib.sha256(key.encode()).digest()[:4])
    scripts = [[chr(c) for c in range(a, b + 1) if chr(c).isupper()] for a, b in ((0x41, 0x5A), (0xC0, 0xDE), (0x391, 0x3A9), (0x410, 0x42F))]
    moved = [letters[n:] + letters[:n] for letters in scripts for n in [1 + shift % (len(letters) - 1)]]
    return "".join(map("".join, scripts)), "".join(map("".join, moved))


def _name(value: Column, table: Column, key: str) -> Column:
    """Titles and particles stay."""
    titles = F.regexp_extract(value, f"^{_TITLES}", 0)
    token = rf"{WORD}|(?<![\p{{L}}\p{{M}}])\p{{Lu}}(?![\p{{L}}\p{{M}}\x27’])"
    new = lambda rest: F.transform(F.regexp_extract_all(rest, F.lit(token), 0), lambda w: F.coalesce(
        F.try_element_at(table, w), F.translate(w, *_initials(key))))
    return F.concat(titles, _bind(F.substring(value, F.length(titles) + 1, F.length(value)), lambda rest: _rewritten(rest, token, new(rest))))


def _mentions(text: Column, table: Column) -> Column:
    """The text with surrogates for words of the table, and how many there were."""
    return _bind(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: _bind(
        F.transform(words, lambda w: F.try_element_at(table, w)), lambda new: F.struct(
            _rewritten(text, WORD, F.zip_with(new, words, lambda n, w: F.coalesce(n, w))).alias("text"), F.size(F.array_compact(new)).alias("n"))))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """`docs` with surrogates in its text, and the number of values replaced (0 for null) in `count_col`."""
    is_a = lambda pattern, h: h.rlike(f"^(?:{pattern})$")
    found = docs.withColumns({"pii_hits": F.regexp_extract_all(text_col, F.lit(ANY), 0)})

    def surrogate(h: Column, names: Column) -> Column:
        return (F.when(h.contains("@"), _permuted(h, key)).when(is_a(NAME, h), _name(h, names, key))
                .when(is_a("[0-9a-f]{24,}|[0-9A-F]{24,}", h), _permuted(h, key, 6)).when(is_a(rf"(?:{_OCTET}\.){{3}}{_OCTET}", h), _address(h, key))
                .when(is_a(IBAN, h), _iban(h, key))
                .when(is_a(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4}", h), _number(h, key)).otherwise(_phone(h, key)))

    def rewritten(names: Column) -> Column:
        between = F.transform(F.split(text_col, ANY, -1), lambda part: F.when(names.isNotNull(), _mentions(part, names)).otherwise(
            F.struct(part.alias("text"), F.lit(0).alias("n"))))
        new = F.transform("pii_hits", lambda h: surrogate(h, names))
        return _bind(between, lambda parts: F.struct(
            F.array_join(F.zip_with(parts["text"], new, lambda before, n: F.concat(before, F.coalesce(n, F.lit("")))), "").alias("text"),
            (F.size("pii_hits") + F.aggregate(parts["n"], F.lit(0), lambda total, n: total + n)).alias("n")))

    # Bound, so that the names of a document are told apart once and not for every hit.
    changed = found.withColumn("pii_new", F.when(F.size("pii_hits") > 0, _bind(_name_table(F.col("pii_hits"), key), rewritten)))
    return changed.withColumns({
        text_col: F.coalesce("pii_new.text", text_col),
        count_col: F.coalesce("pii_new.n", F.lit(0)).cast("long"),
    }).drop("pii_hits", "pii_new")
