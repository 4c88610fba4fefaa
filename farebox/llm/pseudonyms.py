"""Format-preserving pseudonyms for personal data.

A private value is replaced by another valid value of the same format: digits by digits,
letters by letters, a card number by one with a right check digit, a date by a date. A
keyed Feistel network permutes all values of a format, so the same value gets the same
pseudonym in every document, two values never share one, and who holds the key can
reverse it. Only values that pass their format's checks are touched.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

from farebox.llm.word_arrays import row_parts

_ROUNDS = 10


class FeistelCipher:
    """Keyed permutations of the integers below a size, a different one for every format."""

    def __init__(self, key: bytes):
        self._key = blake2b(key, digest_size=32).digest()

    def permute(self, value: int, size: int, format_name: str, reverse: bool = False) -> int:
        """The value's partner below ``size``; ``reverse`` leads back.

        The network permutes a square of at least ``size`` values. A result outside the
        wanted range is permuted again until it falls inside, which keeps it one to one.
        """
        side = 1
        while side * side < size:
            side *= 2
        while True:
            left, right = divmod(value, side)
            for step in range(_ROUNDS):
                if reverse:
                    left, right = (right - self._noise(_ROUNDS - 1 - step, left, size, format_name)) % side, left
                else:
                    left, right = right, (left + self._noise(step, right, size, format_name)) % side
            value = left * side + right
            if value < size:
                return value

    def _noise(self, step: int, half: int, size: int, format_name: str) -> int:
        message = f"{format_name}|{size}|{step}|{half}".encode()
        return int.from_bytes(blake2b(message, digest_size=16, key=self._key).digest())

    def digits(self, digits: str, format_name: str, reverse: bool = False) -> str:
        if not digits:
            return digits
        return f"{self.permute(int(digits), 10 ** len(digits), format_name, reverse):0{len(digits)}d}"


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    following = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(following), shape)


# First digits of payment cards, with the lengths they come in.
_CARD = re.compile(r"4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|6(?:011|5\d\d)\d{12}")

# How a card number may be written, tried in this order: in one run, in the usual groups
# whatever number follows, or in any groups with no number beside them.
_CARD_FORMS = [
    re.compile(form)
    for form in (
        r"\d{13,19}(?!\d)",
        r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\d)",
        r"\d{4}([ -])\d{6}\1\d{5}(?!\d)",
        r"(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)",
    )
]


def _card_end(line: str, start: int) -> int | None:
    """Where the valid card number that begins at ``start`` ends."""
    for form in _CARD_FORMS:
        if match := form.match(line, start):
            digits = re.sub(r"\D", "", match[0])
            if _CARD.fullmatch(digits) and check_digit(digits[:-1]) == digits[-1]:
                return match.end()
    return None


def _card(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    digits = re.sub(r"\D", "", text)
    body = digits[0] + cipher.digits(digits[1:-1], "card" + digits[0], reverse)
    while not _CARD.fullmatch(body + "0"):
        body = digits[0] + cipher.digits(body[1:], "card" + digits[0], reverse)
    return _refill(text, body + check_digit(body))


def _phone(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    digits = re.sub(r"\D", "", text)
    kept = len(digits) - 10
    return _refill(text, digits[:kept] + cipher.digits(digits[kept:], "phone", reverse))


_CALLING_CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_ABROAD = re.compile(rf"((?:\+|00)[ .-]?{_CALLING_CODE}(?:[ .-]?\(0\))?)(.*)")


def _phone_abroad(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    """The calling code stays; what follows changes as it does in a call from the same country."""
    code, number = _ABROAD.fullmatch(text).groups()
    if re.sub(r"\D", "", code) in ("1", "001"):
        return code + _phone(number, cipher, reverse)
    return code + _phone_at_home(number, cipher, reverse)


def _phone_at_home(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    """A leading 0 and the first digit after it stay, as they tell the kind of number."""
    digits = re.sub(r"\D", "", text)
    kept = 2 if digits[0] == "0" else 1
    return _refill(text, digits[:kept] + cipher.digits(digits[kept:], "phone", reverse))


# Characters of an account number (IBAN) by country.
_IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}


def _iban_check(country: str, account: str) -> str:
    """The two digits that make the whole number leave 1 when divided by 97."""
    number = "".join(str(int(c, 36)) for c in re.sub("[ -]", "", account) + country + "00")
    return f"{98 - int(number) % 97:02d}"


def _iban_end(line: str, start: int) -> int | None:
    """Where the valid account number that begins at ``start`` ends."""
    country = line[start : start + 2]
    more = _IBAN_LENGTHS.get(country, 4) - 4
    match = re.compile(rf"(?:[ -]?[0-9A-Z]){{{more}}}(?![0-9A-Za-z])").match(line, start + 4)
    if more and match and _iban_check(country, match[0]) == line[start + 2 : start + 4]:
        return match.end()
    return None


def _iban(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    account = _mapped(text[4:], _LETTERS, cipher, "iban letters", reverse)
    account = _refill(account, cipher.digits(re.sub(r"\D", "", account), "iban digits", reverse))
    return text[:2] + _iban_check(text[:2], account) + account


def _social_security(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = text.replace("-", "")
    if not valid(digits):
        return text
    while not valid(digits := cipher.digits(digits, "social security", reverse)):
        pass
    return _refill(text, digits)


def _address(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    parts = text.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return text
    number = cipher.permute(int.from_bytes(bytes(map(int, parts))), 1 << 32, "address", reverse)
    return ".".join(map(str, number.to_bytes(4)))


_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099


def _date(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    first, second, third = (int(part) for part in re.split(r"\D", text))
    year_first = len(re.split(r"\D", text)[0]) == 4
    orders = [(first, second, third)] if year_first else [(third, second, first), (third, first, second)]
    for place, (year, month, day) in enumerate(orders):
        try:
            ordinal = dt.date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= ordinal < _DAYS:
            return text
        # Days up to 12 stay so, and later ones too. The new date is then read in the order of the
        # old one, and a day has one pseudonym in all notations.
        while True:
            ordinal = cipher.permute(ordinal, _DAYS, "date", reverse)
            new = dt.date.fromordinal(ordinal + _FIRST_DAY)
            if (new.day > 12) == (day > 12):
                break
        return _refill(text, f"{new:%Y%m%d}" if year_first else f"{new:%d%m%Y}" if place == 0 else f"{new:%m%d%Y}")
    return text


_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_HEX = "0123456789abcdef"


def _mapped(text: str, alphabet: str, cipher: FeistelCipher, format_name: str, reverse: bool) -> str:
    """Permute the characters of ``alphabet`` in ``text`` as one number, keeping case and the rest."""
    places = [i for i, c in enumerate(text) if c.lower() in alphabet and c.isascii()]
    base, number = len(alphabet), 0
    for i in places:
        number = number * base + alphabet.index(text[i].lower())
    number = cipher.permute(number, base ** len(places), format_name, reverse) if places else 0
    out = list(text)
    for i in reversed(places):
        number, code = divmod(number, base)
        out[i] = alphabet[code].upper() if text[i].isupper() else alphabet[code]
    return "".join(out)


def _email(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    """The name before the @ changes; the mail host, which many people share, stays."""
    name, _, host = text.rpartition("@")
    name = _mapped(name, _LETTERS, cipher, "mail letters", reverse)
    digits = re.sub(r"\D", "", name)
    return _refill(name, cipher.digits(digits, "mail digits", reverse)) + "@" + host


def _secret(text: str, cipher: FeistelCipher, reverse: bool) -> str:
    start = re.search(r"[0-9a-fA-F]{32,}$", text).start()
    upper = text[start:].upper() == text[start:]
    changed = _mapped(text[start:].lower(), _HEX, cipher, "secret", reverse)
    return text[:start] + (changed.upper() if upper else changed)


Replace = Callable[[str, FeistelCipher, bool], str]

# Kinds of private values: the pattern that proposes them and the function that checks and replaces them.
KINDS: dict[str, tuple[str, Replace]] = {
    "email": (r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}", _email),
    "secret": (r"(?i:token|secret|password|api_?key)[\"']?[ \t]*[=:][ \t]*[\"']?[0-9a-fA-F]{32,}(?![0-9a-zA-Z])", _secret),
    "address": (r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)", _address),
    "date": (r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}(?P<mark>[./-])\d{2}(?P=mark)\d{4})(?![\d]|[./-]\d)", _date),
    "social_security": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d]|-\d)", _social_security),
    "phone": (r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)", _phone),
    "phone_abroad": (
        # One run of digits after 00 may be any number, so it counts only with a length that fits its country.
        r"(?<![\w+])(?!00(?!1|3[34]|49\d{7,11}(?!\d))\d{7})"
        r"(?:\+|(?<!\d[ .,/-])00)[ .-]?(?:1(?:_\d){10}|3[34](?:[ .-]?\(0\))?(?:_\d){9}"
        r"|(?!1|3[34])[2-9]\d(?:[ .-]?\(0\))?(?:_\d){7,12})(?!\d)".replace("_", "(?: ?[()/-]? ?|[.])"),
        _phone_abroad,
    ),
    "phone_at_home": (
        # In pairs or one run (French), area code first (German), in the Spanish groups, or after a word for it.
        r"(?<!\w)(?<!\d[.,])0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}(?!\d)"
        r"|(?<!\w)(?<!\d[ .,/-])(?:01[5-7]\d{8,9}|(?:0[1-9]\d{1,3}|\(0[1-9]\d{1,3}\))(?: ?[/-] ?| )"
        r"(?=(?:[ -]?\d){6,9}(?!\d))\d{2,8}(?:[ -]\d{1,5}){0,3})(?!\d)"
        r"|(?<!\w)(?<!\d[ .,/-])(?:[6-9]\d\d \d\d|[89]\d \d{3}) \d\d \d\d(?![ .,-]?\d)"
        r"|(?<!\w)(?i:tel|tél|tlf|tfno|teléfono|telefono|móvil|movil|fax)[.:]{0,2} ?[6-9](?:[ .-]?\d){8}(?!\d)",
        _phone_at_home,
    ),
    # Of these two only the start; the functions in ENDS find the rest.
    "iban": (r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?=(?:[ -]?[0-9A-Z]){11})", _iban),
    "card": (r"(?<!\d)[2-6](?:[ -]?\d){12}", _card),
}
ENDS = {"iban": _iban_end, "card": _card_end}

_PROPOSED = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
# Every private value holds one of these and lies in one line, so other lines are passed over.
_SIGN = re.compile(r"[0-9@]")
_RUN = re.compile(r"[A-Z]*\d+")


@lru_cache(maxsize=4)
def _cipher(key: bytes) -> FeistelCipher:
    return FeistelCipher(key)


def pseudonymise_text(text: str, key: bytes, reverse: bool = False) -> tuple[str, Counter]:
    """The text with its private values replaced, and how many of each kind there were."""
    cipher, found = _cipher(key), Counter()

    def replaced(line: str) -> str:
        parts, done, at = [], 0, 0
        while match := _PROPOSED.search(line, at):
            kind = next(k for k in KINDS if match[k] is not None)
            start, at = match.start(), match.end()
            if kind in ENDS and (at := ENDS[kind](line, start)) is None:
                at = _RUN.match(line, start).end()  # a private value may begin at the next number
                continue
            new = KINDS[kind][1](line[start:at], cipher, reverse)
            found[kind] += new != line[start:at]
            parts += [line[done:start], new]
            done = at
        return "".join([*parts, line[done:]])

    if not _SIGN.search(text):
        return text, found
    return "\n".join(replaced(line) if _SIGN.search(line) else line for line in text.split("\n")), found


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """All columns of ``docs`` with new texts, and ``pii_counts``: replaced values by kind.

    NULL and empty texts stay as they are; a text without private values is unchanged.
    A column already named ``pii_counts`` is replaced.
    """
    kept = docs.drop("pii_counts")
    schema = StructType([*kept.schema.fields, StructField("pii_counts", MapType(StringType(), IntegerType()))])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            at = batch.schema.names.index("text")
            texts, counts = [], []
            for value in batch.column(at):
                text, found = value.as_py(), Counter()
                if text:
                    text, found = pseudonymise_text(text, key)
                texts.append(text)
                counts.append([(kind, n) for kind, n in found.items() if n])
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            maps = pa.array(counts, pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, maps], [*batch.schema.names, "pii_counts"])

    return kept.mapInArrow(replace, schema)
