"""Personal data replaced by keyed stand-ins of the same kind and format.

Found are e-mail addresses, phone numbers, IP addresses, card, bank account (IBAN)
and social security numbers, access keys, passwords and tokens after their label,
and names after a form of address with all their other mentions in the text. Each replaceable character changes within its own class (vowel,
consonant or digit, upper or lower case, of its script), so a stand-in keeps
length, punctuation, script and case; card and account numbers keep valid checksums,
and a name keeps its form of address and last letter, which carry the gender.

The change is a keyed permutation of all values of one format without fixed
points: equal values get equal stand-ins in every document, different values
different ones, and no value stands for itself. A phone number's stand-in has the
same digits however it is written. Whoever holds the key can undo the change, so it
must be secret; a key made for one run cannot be used again. ``clashes`` checks that on the
entities of a corpus.

Text outside entities is kept byte for byte; null stays null.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.llm.common import with_workers

#: Letters that may stand in for each other: vowels and consonants by script and case.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü", "çñß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
DIGITS, HEX = "0123456789", "0123456789abcdef"
CLASS = {c: group for low in LETTERS for group in (low, low.upper()) for c in group if len(group) == len(low)} | dict.fromkeys(DIGITS, DIGITS)
KEY_CLASS = dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") | dict.fromkeys("0189", "0189")

ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
CARD = r"(?<!\w)\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})(?!\w)"
NATIONAL_PHONE = r"(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)"
#: Digits after the country code, for countries whose numbers all have as many.
PHONE_DIGITS = {"1|7|30|44|52|90|91": 10, "31|33|34|41|48|61|351|420": 9, "45|47": 8}
#: Numbers of other lengths are groups of digits that end before an address, a card or another number.
PHONE = "|".join([
    *(rf"(?<![\w+])\+(?:{codes})(?:[ .()-]{{0,2}}\d){{{digits}}}(?!\w)" for codes, digits in PHONE_DIGITS.items()),
    *(
        rf"(?<![\w+])\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?(?!{stop})\d{{2,4}}){{2}}"
        rf"(?:[ .-]?(?!{ADDRESS}|{CARD}|{NATIONAL_PHONE})\d{{2,4}}){{0,2}}(?!\w)"
        for stop in (f"{ADDRESS}|{CARD}|{NATIONAL_PHONE}", ADDRESS)  # a number's own groups can look like a card
    ),
    NATIONAL_PHONE,
])

PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "phone": PHONE,
    "address": ADDRESS,
    "card": CARD,
    "network_address": r"(?i:(?<![\w:.])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[23][0-9a-f]{3}|f[cde][0-9a-f]{2})(?::[0-9a-f]{1,4}){0,5}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?)(?![\w:]))",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "social_security": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "access_key": r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)",
    "secret": r"(?i:(?<!\w)(?:password|passwd|secret|token|api_key))\s*[=:]\s*[\"']?[A-Za-z0-9_+/-]{8,}",
}
FINDERS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
NAME = re.compile(r"(?<!\w)(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\.? ([^\W\d_a-z](?:['’-]?[^\W\d_])+(?: [^\W\d_a-z](?:['’-]?[^\W\d_])+)?)")
SECRET_LABEL = re.compile(r"(?i)^\w+\s*[=:]\s*[\"']?")


def _keyed(key: bytes, salt: str, rounds: int, value: int, size: int) -> int:
    digest = hashlib.blake2b(f"{salt}|{rounds}|{value}".encode(), key=key, digest_size=16 + size.bit_length() // 8).digest()
    return int.from_bytes(digest, "big") % size


def shuffle(value: int, left: int, right: int, key: bytes, salt: str, back: bool = False, rounds: int = 8) -> int:
    """Keyed permutation of 0 .. left * right - 1 (a Feistel network), or its inverse."""
    a, b = divmod(value, right)
    for i in reversed(range(rounds)) if back else range(rounds):
        sign = -1 if back else 1
        if i % 2:
            b = (b + sign * _keyed(key, salt, i, a, right)) % right
        else:
            a = (a + sign * _keyed(key, salt, i, b, left)) % left
    return a * right + b


def _replace(values: list[int], sizes: list[int], key: bytes, salt: str) -> list[int]:
    """Move a tuple of digits of the given radixes one step along a keyed cycle
    through all such tuples; no tuple stays where it is."""
    half = len(sizes) // 2
    left = right = 1
    for size in sizes[:half]:
        left *= size
    for size in sizes[half:]:
        right *= size
    number = 0
    for value, size in zip(values, sizes):
        number = number * size + value
    number = shuffle((shuffle(number, left, right, key, salt, back=True) + 1) % (left * right), left, right, key, salt)
    out = []
    for size in reversed(sizes):
        number, value = divmod(number, size)
        out.append(value)
    return out[::-1]


def _by_class(text: str, classes: dict[str, str], key: bytes, kind: str) -> str:
    places = [i for i, c in enumerate(text) if c in classes]
    if not places:
        return text
    groups = [classes[text[i]] for i in places]
    salt = kind + "|" + "".join("\0" if c in classes else c for c in text) + "|" + "".join(g[0] for g in groups)
    chars = list(text)
    for i, group, value in zip(places, groups, _replace([g.index(text[i]) for i, g in zip(places, groups)], [len(g) for g in groups], key, salt)):
        chars[i] = group[value]
    return "".join(chars)


def _luhn(digits: str) -> int:
    """The digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _account_check(country: str, body: str) -> int:
    """The two digits that complete an account number."""
    return 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The stand-in of one value."""
    if kind == "address":
        return ".".join(map(str, _replace([int(x) for x in value.split(".")], [256] * 4, key, kind)))
    if kind == "card":  # first digit names the network, last one is the checksum
        digits = re.sub(r"\D", "", value)
        body = digits[0] + _by_class(digits[1:-1], CLASS, key, kind + digits[0])
        last = (int(digits[-1]) - _luhn(digits[:-1]) + _luhn(body)) % 10
        fresh = iter(body + str(last))
        return re.sub(r"\d", lambda _: next(fresh), value)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D|$)|\+\d|", value)[0]
        fresh = iter(_by_class(re.sub(r"\D", "", value[len(country) :]), CLASS, key, kind))
        return country + re.sub(r"\d", lambda _: next(fresh), value[len(country) :])
    if kind == "network_address":
        first, rest = value[:4], value[4:].lower()
        fresh = _by_class(rest, dict.fromkeys(HEX, HEX), key, kind + first.lower())
        return first + (fresh.upper() if value.isupper() else fresh)
    if kind == "account":
        plain = value.replace(" ", "")
        body = _by_class(plain[4:], CLASS, key, kind + plain[:2])
        check = (int(plain[2:4]) - _account_check(plain[:2], plain[4:]) + _account_check(plain[:2], body) - 2) % 97 + 2
        fresh = iter(f"{plain[:2]}{check:02d}{body}")
        return re.sub(r"\w", lambda _: next(fresh), value)
    if kind == "email":
        name, dot, top = value.rpartition(".")
        return _by_class(name, CLASS, key, kind + top) + dot + top
    if kind == "access_key":
        return value[:4] + _by_class(value[4:], KEY_CLASS, key, kind)
    if kind == "secret":
        label = SECRET_LABEL.match(value)[0]
        body = value[len(label) :]
        return label + _by_class(body, dict.fromkeys(HEX, HEX) if set(body) <= set(HEX) else CLASS, key, kind)
    if kind == "name":
        if value.isupper():  # the same person as in mixed case
            return surrogate(kind, value.title(), key).upper()
        return _by_class(value[:-1], CLASS, key, kind + value[-1]) + value[-1]
    if kind in ("social_security", "rest"):
        return _by_class(value, CLASS, key, kind)
    raise ValueError(f"unknown kind {kind}")


def replace_entities(text: str, stand_in: Callable[[str, str], str]) -> tuple[str, list[tuple[str, str]]]:
    """Return the text with every entity replaced, and the entities found."""
    found: list[tuple[str, str]] = []

    def note(kind: str, value: str) -> str:
        found.append((kind, value))
        return stand_in(kind, value)

    names = {part for m in NAME.finditer(text) for part in m[1].split(" ")}
    names |= {name.upper() for name in names}
    finders = [(kind, pattern) for kind, pattern in FINDERS.items() if _possible(kind, text)]
    if names:  # later mentions without form of address are the same person
        finders.append(("name", re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(names))) + r")(?!\w)")))
    out, at = [], 0
    for start, end, kind in _entities(text, finders):
        out += [text[at:start], note(kind, text[start:end])]
        at = end
    return "".join([*out, text[at:]]), found


def _entities(text: str, finders: list[tuple[str, re.Pattern]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and kind of the entities in order. Of overlapping ones the first
    and longest counts; the text after it is searched again, and what only the
    others cover there is of the kind ``rest``."""
    ahead: list[tuple[int, int, int]] = []

    def search(finder: int, begin: int) -> None:
        if match := finders[finder][1].search(text, begin):
            heapq.heappush(ahead, (match.start(), -match.end(), finder))

    for finder in range(len(finders)):
        search(finder, 0)
    at = covered = 0
    while ahead:
        start, end, finder = heapq.heappop(ahead)
        if start < at:
            covered = max(covered, -end)
        else:
            if any(c in CLASS for c in text[at : min(start, covered)]):
                yield at, min(start, covered), "rest"
            yield start, -end, finders[finder][0]
            at = -end
        search(finder, at)
    if any(c in CLASS for c in text[at:covered]):
        yield at, covered, "rest"


def _possible(kind: str, text: str) -> bool:
    if kind == "email":
        return "@" in text
    if kind == "access_key":
        return "AKIA" in text
    if kind == "secret":
        return "=" in text or ":" in text
    return _DIGIT.search(text) is not None


_DIGIT = re.compile(r"[0-9]")


def with_surrogates(documents: DataFrame, key: bytes, text: str = "text") -> Column:
    """Struct ``text, entities`` of a text column: the text with stand-ins, and
    for each entity its kind, a keyed digest of the value, and the stand-in."""
    with_workers(documents.sparkSession)
    entity = T.StructType([T.StructField(n, T.StringType()) for n in ("kind", "digest", "surrogate")])
    result = T.StructType([T.StructField("text", T.StringType()), T.StructField("entities", T.ArrayType(entity))])

    @F.arrow_udf(result)
    def replace(texts: pa.Array) -> pa.Array:
        kind_of_row = pa.list_(pa.struct([(f.name, pa.string()) for f in entity]))
        clean, listed = [], []
        for scalar in texts:
            value = scalar.as_py()
            fresh, found = (None, []) if value is None else replace_entities(value, lambda k, v: surrogate(k, v, key))
            clean.append(fresh)
            listed.append([
                {"kind": k, "digest": hashlib.blake2b(v.encode(), key=key, digest_size=16).hexdigest(), "surrogate": surrogate(k, v, key)}
                for k, v in found
            ])
        return pa.StructArray.from_arrays([pa.array(clean, pa.string()), pa.array(listed, kind_of_row)], ["text", "entities"])

    return replace(text)


def clashes(replaced: DataFrame) -> DataFrame:
    """Stand-ins shared by different values, or values with several stand-ins.

    ``replaced`` has the ``entities`` of ``with_surrogates``. Empty if
    distinctness and coreference hold over the whole corpus."""
    pairs = replaced.select(F.explode("entities").alias("e")).select("e.*").distinct()
    shared = pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("n")).where("n > 1").select("kind", F.col("surrogate").alias("value"))
    split = pairs.groupBy("kind", "digest").agg(F.count("*").alias("n")).where("n > 1").select("kind", F.col("digest").alias("value"))
    return shared.union(split)
