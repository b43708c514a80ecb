"""Replacing personal data by surrogates of the same kind and format.

All values of one format stand in a secret cyclic order, and a value's surrogate is its successor.  So equal values get
equal surrogates in every document, different values get different ones, no value stays as it is, and nothing has to be
remembered or shared between tasks.  The order comes from a keyed permutation: a Feistel network over the number that a
value's letters and digits spell.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.llm.columns import rewritten
from boxpulse.llm.words import small_batches

# Letters that stand for each other: a vowel for a vowel, each in its own script.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáèéêëìíîïòóôöùúûü", "çñ",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_CLASS = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
_HEX = {digit: "0123456789abcdef" for digit in "0123456789abcdef"}
# Given names by gender and script.
GIVEN_NAMES = [
    ["Alice", "Anna", "Carmen", "Catherine", "Clara", "Elena", "Elizabeth", "Emily", "Emma", "Hannah", "Isabella", "Jessica",
     "Julia", "Katharina", "Laura", "Linda", "Louise", "Lucía", "Maria", "María", "Marie", "Mary", "Olivia", "Patricia",
     "Sarah", "Sofia", "Sophie", "Susan", "Ursula"],
    ["Alexander", "Andreas", "Antonio", "Carlos", "Charles", "Daniel", "David", "François", "George", "Hans", "James", "Jean",
     "John", "José", "Juan", "Jürgen", "Klaus", "Lukas", "Michael", "Miguel", "Paul", "Peter", "Pierre", "Richard", "Robert",
     "Stefan", "Thomas", "William", "Wolfgang"],
    ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    ["Александр", "Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей"],
]
_GIVEN = {name: names for names in GIVEN_NAMES for name in names}
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Г-н|Г-жа"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
KINDS = {
    "email": r"[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<=[\"'])[A-Za-z0-9_\-/+]{20,}={0,2}(?=[\"'])",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "address6": rf"(?<![\w:.])(?:{_GROUPS}{{7}}|{_GROUPS}{{0,5}}::(?:{_GROUPS}{{0,5}})?)(?![\w:])",
    "social": r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
}


class Surrogates:
    """The surrogates of one secret ``key``."""

    def __init__(self, key: str) -> None:
        self.key = key.encode()
        self.successor = lru_cache(100_000)(self._successor)

    def _draw(self, name: str, size: int) -> int:
        digest = hashlib.blake2b(name.encode(), key=self.key[:64], digest_size=min(64, size // 8 + 1)).digest()
        while len(digest) * 8 < size:
            digest += hashlib.blake2b(digest, key=self.key[:64]).digest()
        return int.from_bytes(digest, "big") & ((1 << size) - 1)

    def _permuted(self, value: int, count: int, tweak: str, back: bool = False) -> int:
        """A permutation of the numbers below ``count``, or its inverse: Feistel rounds, again while out of range."""
        half = max(1, ((count - 1).bit_length() + 1) // 2)
        while True:
            left, right = value >> half, value & ((1 << half) - 1)
            for turn in (range(7, -1, -1) if back else range(8)):
                if back:
                    left, right = right ^ self._draw(f"{tweak}/{turn}/{left}", half), left
                else:
                    left, right = right, left ^ self._draw(f"{tweak}/{turn}/{right}", half)
            value = left << half | right
            if value < count:
                return value

    def _successor(self, value: int, count: int, tweak: str) -> int:
        place = (self._permuted(value, count, tweak) + 1) % count
        return self._permuted(place, count, tweak, back=True)

    def of(self, kind: str, value: str) -> str:
        """The surrogate of one value; letters outside the known alphabets stay."""
        if kind == "address":
            number = self.successor(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "person":
            return re.sub(r"[^\W\d_]+", lambda name: self._name(name[0]), value)
        if kind == "email":
            name, _, host = value.partition("@")
            site, _, ending = host.rpartition(".")
            return f"{self._spelt(kind + host.lower(), name)}@{self._spelt('host' + ending.lower(), site)}.{ending}"
        if kind == "address6":
            return self._spelt(kind, value, classes=_HEX)
        if kind == "social":
            while not re.fullmatch(KINDS[kind], value := self._spelt(kind, value)):
                pass  # on in the order until the number is one that is given out
            return value
        if kind == "iban":
            body = self._spelt(kind + value[:2], value[4:])
            return f"{value[:2]}{98 - _rest(value[:2] + '00', body):02}{body}"
        if kind == "phone":
            country = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
            return country + self._spelt(kind + country, value[len(country):])
        if kind == "card":
            return self._card(value)
        return self._spelt(kind, value, cased=True)

    def _spelt(self, tweak: str, value: str, cased: bool = False, classes: dict[str, str] = _CLASS) -> str:
        """The successor among all values with the same sequence of letter classes and other characters."""
        low = value.lower() if len(value.lower()) == len(value) else value
        shape = "".join(classes[c][0] if c in classes else c for c in low)
        number, count = 0, 1
        for c in low:
            if c in classes:
                number, count = number * len(classes[c]) + classes[c].index(c), count * len(classes[c])
        if count == 1:
            return value
        # Where letter case carries meaning, values that differ in it are in different orders.
        case = "".join("A" if c.isupper() else "a" for c in value) if cased else ""
        number, out = self.successor(number, count, f"{tweak}/{shape}/{case}"), []
        for c, old in zip(reversed(low), reversed(value)):
            if c in classes:
                number, at = divmod(number, len(classes[c]))
                c = classes[c][at]
            out.append(c.upper() if old.isupper() else c)
        return "".join(reversed(out))

    def _name(self, name: str) -> str:
        given = name.capitalize()
        if names := _GIVEN.get(given):
            other = names[self.successor(names.index(given), len(names), "given" + names[0])]
            return other.upper() if name.isupper() else other
        return self._spelt("name", name)

    def _card(self, value: str) -> str:
        """Another number whose last digit checks."""
        body = self._spelt("card", value[:-1])
        return f"{body}{_check_digit(body)}"


def _check_digit(body: str) -> int:
    """The last digit that makes a card number valid (Luhn)."""
    digits = [int(c) for c in reversed(body) if c.isdigit()]
    return -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def _rest(start: str, body: str) -> int:
    """What an account number leaves when divided by 97; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in body + start if c != " ")) % 97


# Whether a value is what it looks like: numbers that fail their check are something else.
_CHECKS = {
    "card": lambda value: int(value[-1]) == _check_digit(value[:-1]),
    "iban": lambda value: _rest(value[:4], value[4:]) == 1,
    "address6": lambda value: value.count(":") > 2,
}
_KNOWN = ("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items())
          # What is set as a key, token or password, if it has a digit.
          + r"|(?i:api[_-]?key|access[_-]?key|secret|token|passw(?:or)?d)[\w-]{0,20}\s?[=:]\s?"
            r"(?P<assigned>(?=[^\s\d]*\d)[A-Za-z0-9_\-/+]{8,}={0,2})")
_FOUND = re.compile(_KNOWN)
_CAPITALS = r"[A-ZÀ-ÖØ-ÞА-ЯΑ-Ω][^\W\d_]+"
_TITLED = re.compile(rf"\b(?i:{TITLES})\b\.? ({_CAPITALS})(?:[ -]({_CAPITALS}))?")
_PAIR = re.compile(rf"\b({_CAPITALS})(?= ({_CAPITALS}))")


def names_in(text: str) -> set[str]:
    """The names of the persons in a text: what follows a title, and known given names with the name after them."""
    found = {name for names in _TITLED.findall(text) for name in names if name}
    for given, name in _PAIR.findall(text):
        if given.capitalize() in _GIVEN:
            found |= {given, name}
    return found


def replace_personal_data(text: str, surrogates: Surrogates) -> tuple[str, dict[str, int]]:
    """``text`` with surrogates, and the number of values replaced by kind.

    A person's names are replaced wherever they stand in the text, alone or together, always by the same ones.  Should two
    other values of a text meet in one surrogate (they may if they are of different kinds), the later one moves on in its
    order until they differ.
    """
    given, taken, counts, pattern = {}, {}, {}, _FOUND
    if names := names_in(text):
        # Longest first, or a name would be found in the beginning of another.
        one_name = "|".join(map(re.escape, sorted({n for name in names for n in (name, name.upper(), name.capitalize())},
                                                  key=lambda name: (-len(name), name))))
        pattern = re.compile(rf"{_KNOWN}|\b(?P<person>(?:{one_name})(?:[ -](?:{one_name}))*)\b")

    def one(found: re.Match) -> str:
        kind = found.lastgroup
        value, start = found[kind], found.start(kind) - found.start()
        kind = "secret" if kind == "assigned" else kind
        if kind in _CHECKS and not _CHECKS[kind](value):
            return found[0]
        counts[kind] = counts.get(kind, 0) + 1
        new = surrogates.of(kind, value)
        if kind != "person":
            same = (kind, value if kind == "secret" else value.lower())
            if same not in given:
                while taken.setdefault(new.lower() if kind != "secret" else new, same) != same:
                    new = surrogates.of(kind, new)
                given[same] = new
            elif given[same].lower() != new.lower():
                new = given[same]
        return found[0][:start] + new
    return pattern.sub(one, text), counts


def _replace(key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                done = [(None, {}) if text is None else replace_personal_data(text, surrogates)
                        for text in batch["text"].to_pylist()]
                own = {"text": pa.array([text for text, _ in done], pa.string()),
                       "replaced": pa.array([sorted(counts.items()) for _, counts in done],
                                            pa.map_(pa.string(), pa.int32()))}
                yield pa.RecordBatch.from_arrays([own.get(n, batch[n]) for n in batch.schema.names],
                                                 names=batch.schema.names)
    return run


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs(text, ...)`` with personal data replaced, and ``replaced``: how many values of each kind were.

    ``replaced`` takes the place of a column of that name.  A NULL text stays NULL; a text without personal data stays
    as it is, and repeated rows are changed alike.  Whoever holds ``key`` can find the originals, so keep it as secret as them.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text",
                       F.expr("cast(map() as map<string, int>)").alias("replaced"))
    done = rows.mapInArrow(_replace(key), rows.schema)
    return done.select(*rewritten([c for c in docs.columns if c != "replaced"], F.col("text")), "replaced")
