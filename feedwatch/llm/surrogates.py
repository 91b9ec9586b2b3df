"""Replace personal data and secrets in texts by surrogates of the same type and format.

Every entity becomes a value that looks like it: a phone number keeps its
punctuation and country code, card numbers and IBANs get valid check digits, a
common given name becomes another one of its gender and script, any other name
keeps its script, length, vowels and ending, an e-mail address its shape. A
surrogate depends on a secret key and the entity alone, so one person keeps one
surrogate in all texts, without any exchange between tasks.

Each format is a finite set of values, and the key selects one cycle through all
of them; an entity is replaced by the next value on the cycle. Hence two
entities never get the same surrogate, and none stays as it was.
``check_surrogates`` verifies this for a corpus, and counts surrogates that are
also real values elsewhere in it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from ipaddress import IPv6Address
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedwatch.llm.words import parts

_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_KEY = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Letters that replace one another in names: vowels and consonants of each script, in both cases.
_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñßšžčřłń",
            "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_CLASSES = [_DIGITS, *_LETTERS, *[x.replace("ß", "").upper() for x in _LETTERS]]
_CLASS_OF = {c: alphabet for alphabet in _CLASSES for c in alphabet}

#: Common given names by script and gender; names that both men and women bear replace one another.
GIVEN_NAMES = {
    "latin, female": """Alice Amelia Anna Anne Barbara Carmen Carolina Catherine Charlotte Chiara Christine Claire Claudia Elena Elisabeth
        Elizabeth Emily Emma Eva Francesca Giulia Hannah Heike Helen Ines Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda
        Lucia Margaret Maria Marie Martina Mary Monika Nicole Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Teresa Ursula""",
    "latin, male": """Alexander Andreas Antonio Bernd Carlos Charles Christopher Daniel David Edward Fernando Francesco Frank George Giovanni
        Hans Henry James Javier Jean John José Joseph Juan Jürgen Klaus Lorenzo Louis Luis Manuel Marco Mark Martin Michael Miguel Nicolas
        Pablo Paul Peter Philippe Pierre Richard Robert Stefan Stephen Thomas Walter Will William Wolfgang""",
    "latin, either": "Alex Andrea Camille Chris Dominique Jordan Kim Robin Sam Taylor",
    "cyrillic, female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "cyrillic, male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "greek, female": "Αικατερίνη Άννα Βασιλική Ελένη Μαρία Σοφία",
    "greek, male": "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Νικόλαος",
}
_GIVEN = {name: (group, at, names.split()) for group, names in GIVEN_NAMES.items() for at, name in enumerate(names.split())}
#: Names that are ordinary words, too; alone, they count as names only inside a sentence, where ordinary words have no capital.
_WORDS = set("""Art Baker Bill Black Brown Carpenter Chase Cook Cross Day Field Fisher Frank Grace Gray Green Hill Hope Hunter King Lane Long
    Mark May Miller Page Pat Price Rich Rose Short Smith Stone Sue Taylor Young White Will Wood""".split())

_CAPITAL = "A-ZÀ-ÖØ-ÞŠŽČŘŁŃА-ЯΑ-ΩΆΈΉΊΌΎΏ"
_CAPITALISED = re.compile(rf"[{_CAPITAL}][^\W\d_]+")
_REST = rf"(?: (?:[{_CAPITAL}]\. )?(?:(?:von|van|der|den|de|del|della|di|da|dos|la|le) ){{0,2}}[{_CAPITAL}][^\W\d_]+(?:-[{_CAPITAL}][^\W\d_]+)?)"
_TITLED = re.compile(r"\b(?:Mr|Mrs|Ms|Miss|Sir|Lady|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame|Mme|господин|госпожа|г-н|г-жа|κύριος|κυρία)"
                     rf"\.? ([{_CAPITAL}][^\W\d_]+(?:-[{_CAPITAL}][^\W\d_]+)?{_REST}?)")
_SURNAME = re.compile(rf"(?:-[{_CAPITAL}][^\W\d_]+)?{_REST}")

_IBAN = re.compile(r"(?<!\w)(?=([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w))")
#: Kind, texts of which one must occur for the pattern to match, and the pattern; its first group is the entity.
PATTERNS: list[tuple[str, tuple[str, ...], re.Pattern]] = [
    ("email", ("@",), re.compile(r"(?<![\w.+-])([\w.+-]+@[\w-]+(?:\.[\w-]+)+)")),
    ("secret", ("=", ":"), re.compile(r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?([0-9a-f]{12,}|[\w/+]{12,})")),
    ("secret", ("assw", "ASSW", "mot de passe", "contraseña"), re.compile(
        r"(?i:password|passwort|mot de passe|contraseña)(?: (?:is|was|ist|lautet|est|es)| ?[=:]) ?[\"']?(?=[^\s\"']*\d)([^\s\"']{5,}\w)")),
    ("access_key", ("AKIA",), re.compile(r"\bAKIA([A-Z0-9]{16})\b")),
    ("iban", ("",), _IBAN),
    ("card", ("",), re.compile(r"(?<![\w.-])(\d{4}([ -]?)\d{4}\2\d{4}\2\d{4}|3\d{14})(?![\w-])")),
    ("ip", (".",), re.compile(r"(?<![\w.])((?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)")),
    ("ipv6", (":",), re.compile(r"(?<![\w:])([0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]{3,33}[0-9A-Fa-f])(?![\w:])")),
    ("ssn", ("-",), re.compile(r"(?<![\w-])((?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4})(?![\w-])")),
    ("phone", ("",), re.compile(r"(?<![\w.])(\+\d[\d ().-]{6,16}\d|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[-.]\d{3}[-.]\d{4})(?!\w)")),
]
_DIGIT = re.compile(r"\d")


class Cycle:
    """A keyed order of 0 .. size - 1 in which every number has a next one."""

    def __init__(self, key: bytes, context: str, size: int) -> None:
        self._key = hashlib.blake2b(context.encode(), key=key, digest_size=32).digest()
        self._size, self._half = size, max(1, ((size - 1).bit_length() + 1) // 2)

    def _round(self, number: int, value: int) -> int:
        data = number.to_bytes(1, "big") + value.to_bytes(self._half // 8 + 1, "big")
        out = hashlib.blake2b(data, key=self._key).digest()
        for k in range(1, self._half // 512 + 1):  # values too long for one digest
            out += hashlib.blake2b(data + bytes([k]), key=self._key).digest()
        return int.from_bytes(out, "big") & ((1 << self._half) - 1)

    def _mix(self, x: int, rounds: range) -> int:
        """A Feistel network over twice ``half`` bits, repeated until the result is in range again."""
        while True:
            a, b = x >> self._half, x & ((1 << self._half) - 1)
            for r in rounds:
                a, b = (b, a ^ self._round(r, b)) if rounds.step > 0 else (b ^ self._round(r, a), a)
            x = a << self._half | b
            if x < self._size:
                return x

    def next(self, x: int) -> int:
        return self._mix((self._mix(x, range(8)) + 1) % self._size, range(7, -1, -1))


def _replaced(value: str, key: bytes, kind: str, alphabet_of: Callable[[int, str], str | None]) -> str:
    """Move ``value`` one step on the cycle of all values with the same fixed characters and alphabets."""
    alphabets = [alphabet_of(i, c) for i, c in enumerate(value)]
    number, size = 0, 1
    for c, a in zip(value, alphabets):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
    if size == 1:
        return value
    shape = "\0".join(a or c for c, a in zip(value, alphabets))
    number, out = Cycle(key, f"{kind}\1{shape}", size).next(number), []
    for c, a in zip(reversed(value), reversed(alphabets)):
        if a:
            number, digit = divmod(number, len(a))
            c = a[digit]
        out.append(c)
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    """The digit that makes a card number's checksum right."""
    return -sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))) % 10


def _iban_remainder(iban: str) -> int:
    """The remainder of an IBAN's checksum; 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of an entity; equal up to case and punctuation for equal entities."""
    by_class = lambda i, c: _CLASS_OF.get(c)
    if kind == "email":
        name, domain = value.lower().split("@")
        labels = domain.split(".")
        new = [_replaced(x, key, "domain", by_class) if len(x) > 3 and x != "example" else x for x in labels[:-1]]
        return f"{_replaced(name, key, 'mailbox', by_class)}@{'.'.join([*new, labels[-1]])}"
    if kind == "secret":
        return _replaced(value, key, kind, (lambda i, c: _HEX) if set(value) <= set(_HEX) else by_class)
    if kind == "access_key":
        return _replaced(value, key, kind, lambda i, c: _KEY if set(value) <= set(_KEY) else _CLASS_OF.get(c))
    if kind == "ip":
        a, b, c, d = map(int, value.split("."))
        low, high = (1, 223) if 1 <= a <= 223 else (a, a)
        number = ((a - low) << 24) + (b << 16) + (c << 8) + d
        number = Cycle(key, f"ip{low}", (high - low + 1) << 24).next(number)
        return ".".join(str(x) for x in (low + (number >> 24), number >> 16 & 255, number >> 8 & 255, number & 255))
    if kind == "ipv6":  # the first 16 bits tell the type of address
        number = int(IPv6Address(value))
        top, rest = number >> 112, number & ((1 << 112) - 1)
        return str(IPv6Address(top << 112 | Cycle(key, f"ipv6 {top}", 1 << 112).next(rest)))
    if kind == "ssn":  # no area is 000, 666 or above 899, no group 00 and no serial number 0000
        area, group, serial = map(int, value.split("-"))
        number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        number, serial = divmod(Cycle(key, kind, 898 * 99 * 9999).next(number), 9999)
        area, group = divmod(number, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"
    if kind == "iban":
        plain = value.replace(" ", "")
        account = _replaced(plain[4:], key, plain[:2], by_class)
        at = iter(f"{plain[:2]}{98 - _iban_remainder(f'{plain[:2]}00{account}'):02d}{account}")
        return "".join(c if c == " " else next(at) for c in value)
    if kind == "name":
        if value in _GIVEN:
            group, number, names = _GIVEN[value]
            return names[Cycle(key, group, len(names)).next(number)]
        last = len(value) - 1  # a final vowel often tells the gender
        while True:  # common given names are a format of their own
            value = _replaced(value, key, kind, lambda i, c: None if i == last else _CLASS_OF.get(c))
            if value not in _GIVEN:
                return value
    digits = re.sub(r"\D", "", value)
    if kind == "card":
        body = digits[0] + _replaced(digits[1:-1], key, digits[0], lambda i, c: _DIGITS)
        new = body + str((_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10)
    else:  # a phone number's last ten digits, wherever the country code ends
        own = digits[-10:]
        # Area and exchange codes that start with 0 or 1 are a format of their own, so that no two formats share a surrogate.
        new = digits[:-10] + _replaced(own, key, kind, lambda i, c: _DIGITS if i not in (0, 3) else _DIGITS[2:] if c in _DIGITS[2:] else _DIGITS[:2] if i else None)
    at = iter(new)
    return "".join(next(at) if c.isdigit() else c for c in value)


def _checked(kind: str, m: re.Match) -> tuple[int, int] | None:
    """Where the entity of a match lies, if its check digits or its form are right."""
    start, end = m.span(1)
    if kind == "card":
        digits = re.sub(r"\D", "", m[1])
        return (start, end) if _check_digit(digits[:-1]) == int(digits[-1]) else None
    if kind == "ipv6":
        try:
            IPv6Address(m[1])
        except ValueError:
            return None
        return (start, end) if _DIGIT.search(m[1]) and len(m[1]) > 5 else None
    if kind == "iban":  # words in capitals may follow the last group
        value = m[1]
        while len(value) > 14:
            if _iban_remainder(value.replace(" ", "")) == 1:
                return start, start + len(value)
            value = value.rpartition(" ")[0]
        return None
    return start, end


def _in_order(spans: Iterable[tuple[int, int] | None]) -> Iterator[tuple[int, int]]:
    """The spans that start after the end of the one before."""
    last = 0
    for span in spans:
        if span and span[0] >= last:
            last = span[1]
            yield span


def _starts_word(text: str, at: int) -> bool:
    return not at or not (text[at - 1].isalnum() or text[at - 1] == "_")


def _names(text: str) -> list[tuple[int, int]]:
    """Each part of the names in ``text``.

    A name follows a title, or starts with a common given name and goes on with
    another capitalised word. Its parts count wherever the text repeats them,
    but for ordinary words (by list, or as the text has them without a capital)
    at the start of a sentence.
    """
    full = [m.span(1) for m in _TITLED.finditer(text)]
    given = (m for m in _CAPITALISED.finditer(text) if m[0] in _GIVEN and _starts_word(text, m.start()))
    full += [(m.start(), rest.end()) for m in given if (rest := _SURNAME.match(text, m.end()))]
    if not full:
        return []
    direct = {m.span() for a, b in full for m in _CAPITALISED.finditer(text, a, b)}
    known = {text[a:b] for a, b in direct}
    ordinary = {x for x in known if x in _WORDS} | ({x.lower() for x in known} & set(text.split()))

    def counts(m: re.Match) -> bool:
        a, word = m.start(), m[0]
        if m.span() in direct:
            return True
        if word not in known or not _starts_word(text, a) or text[m.end():m.end() + 1].isdigit():
            return False
        return not (word in ordinary or word.lower() in ordinary) or a > 1 and text[a - 1] == " " and (text[a - 2].isalnum() or text[a - 2] == ",")

    return [m.span() for m in _CAPITALISED.finditer(text) if counts(m)]


def _added(found: list[tuple[int, int, str]], spans: Iterable[tuple[int, int]], kind: str) -> list[tuple[int, int, str]]:
    """``found`` and those of ``spans`` that overlap none of it; both are in order."""
    out, at = [], 0
    for start, end in spans:
        while at < len(found) and found[at][1] <= start:
            out.append(found[at])
            at += 1
        if at == len(found) or end <= found[at][0]:
            out.append((start, end, kind))
    return out + found[at:]


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and without overlaps; earlier kinds come first."""
    found: list[tuple[int, int, str]] = []
    if _DIGIT.search(text) or "@" in text or "=" in text or ":" in text:
        for kind, needed, pattern in PATTERNS:
            if any(x in text for x in needed):
                found = _added(found, _in_order(_checked(kind, m) for m in pattern.finditer(text)), kind)
    return _added(found, _names(text), "name")


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, original, surrogate) for each entity."""
    entities = find_entities(text) if text else []
    if not entities:
        return text, []
    changed = [(kind, text[a:b], surrogate(kind, text[a:b], key)) for a, b, kind in entities]
    between = [text[:entities[0][0]], *[text[x[1]:y[0]] for x, y in pairwise(entities)], text[entities[-1][1]:]]
    return between[0] + "".join(c[2] + rest for c, rest in zip(changed, between[1:])), changed


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``entity_kinds``, the kind of each one in order.

    One pass without a shuffle; all other columns stay, but for one named
    ``entity_kinds``. Null and empty texts stay as they are. Whoever knows
    ``key`` can compute surrogates, so keep it out of the result.
    """
    kept, secret = documents.drop("entity_kinds"), hashlib.sha256(key.encode()).digest()
    at = kept.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                texts, changed = zip(*[replace_entities(t, secret) for t in part.column("text").to_pylist()])
                columns = list(part.columns)
                columns[at] = pa.array(texts, pa.string())
                kinds = pa.array([[c[0] for c in row] for row in changed], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*columns, kinds], names=[*part.schema.names, "entity_kinds"])

    return kept.mapInArrow(replace, StructType([*kept.schema.fields, StructField("entity_kinds", ArrayType(StringType()))]))


def check_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """For each kind of entity: how many there are, how many surrogates, and how many of these are real values too.

    ``entities`` and ``surrogates`` are equal if no two entities share one.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, str(IPv6Address(old)) if kind == "ipv6" else old, new)
                     for t in batch.column("text").to_pylist() for kind, old, new in replace_entities(t, secret)[1]}
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*found) if found else ([], [], []))],
                                             names=["kind", "original", "surrogate"])

    plain = lambda c: F.when(F.col("kind").isin("phone", "card"), F.regexp_replace(c, r"\D", "")).otherwise(F.replace(F.lower(c), F.lit(" "), F.lit("")))
    found = (documents.select("text").mapInArrow(pairs, "kind string, original string, surrogate string")
             .select("kind", plain("original").alias("original"), plain("surrogate").alias("surrogate")))
    values = found.select("kind", F.col("original").alias("value"), F.lit(1).alias("real")).unionByName(
        found.select("kind", F.col("surrogate").alias("value"), F.lit(2).alias("real")))
    each = values.groupBy("kind", "value").agg(F.bit_or("real").alias("seen"))
    count = lambda c: F.count_if(c).cast(LongType())
    return each.groupBy("kind").agg(count(F.col("seen") != 2).alias("entities"), count(F.col("seen") != 1).alias("surrogates"),
                                    count(F.col("seen") == 3).alias("reused"))
