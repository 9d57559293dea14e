"""Personal data in texts: proposed by patterns, confirmed by checksums, weighed by context.

Every kind of data has a pattern that proposes spans, a validator that confirms them and a
first score.  Words that usually stand near such data, within ``NEAR`` characters of the
span, add ``CONTEXT`` to the score; a passed checksum counts as ``CHECKED`` from the start.
Spans that reach ``ENOUGH`` are kept.

The base kinds ``email``, ``ip``, ``card`` and ``phone`` have strict enough patterns that each
valid span is kept, whatever stands near.  The other kinds, ``iban``, ``cpf`` (the
Brazilian taxpayer number), ``ssn`` and ``local_phone`` (without a country code), are left out where
a span found before already covers them.

Matches of one kind don't overlap, and the leftmost wins; one that fails its validator is not tried
again in part.  Positions count characters, not bytes.  Whole texts are searched, and every
pattern takes time in proportion to the text.  A null text has no spans.  Repeated
rows get equal results.  Other columns pass through; ``out`` replaces a column of that name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import prepare, text_function

NEAR = 40
CHECKED, CONTEXT, ENOUGH = 0.7, 0.4, 0.5
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

#: Length of an international bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "RS": 22, "SA": 24,
    "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """The checksum of payment cards."""
    twice = str.maketrans("0123456789", "0246813579")
    return sum(map(int, number[::-2] + number[-2::-2].translate(twice))) % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def cpf(number: str) -> bool:
    """The two check digits of a Brazilian taxpayer number; a repeated digit is no number."""
    check = [sum(int(d) * (k + 1 - i) for i, d in enumerate(number[:k])) * 10 % 11 % 10 for k in (9, 10)]
    return len(set(number)) > 1 and number[9:] == f"{check[0]}{check[1]}"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Found from the @ sign, as a search from the left tries every start in a long word.
    stop = 0
    for found in re.finditer(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text):
        free = max(stop, text.rfind("@", stop, found.start()) + 1)
        name = re.search(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\Z", text[free:found.start()])
        if name:
            stop = found.end()
            yield free + name.start(), stop


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Spans that begin like an account number, as long as their country has them."""
    for found in re.finditer(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?: ?[A-Z0-9]){11,27}", text):
        places = [i for i in range(*found.span()) if text[i] != " "]
        size = IBAN_LENGTHS.get(found[1], len(places) + 1)
        if size <= len(places) and not re.match("[A-Za-z0-9]", text[places[size - 1] + 1:]):
            yield found.start(), places[size - 1] + 1


@dataclass(frozen=True)
class Kind:
    """How spans of one kind are found, confirmed and weighed."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: str


_PHONE_WORDS = r"phone|\bt[eé]l\b|fone|\bcall\b|\bfax\b|\bmobile\b|m[oó]vil|celular|whatsapp"
BASE = (
    Kind("email", _emails, lambda t: True, CHECKED, r"e-?mail|contact|write|correo|courriel"),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
         lambda t: all(len(p) < 4 and int(p) < 256 for p in (x.lstrip("0") or "0" for x in t.split("."))), ENOUGH, r"\bip\b|address|host|server|login"),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++"), lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t)), CHECKED,
         r"card|visa|master|amex|cart[aãe]|tarjeta|karte|credit"),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda t: 9 <= len(digits(t)) <= 15, ENOUGH, _PHONE_WORDS),
)
MORE = (
    Kind("iban", _accounts, lambda t: mod_97(t.replace(" ", "")), CHECKED, r"iban|account|bank|konto|compte|cuenta|conta"),
    Kind("cpf", _matches(r"(?<![0-9.-])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9-])"), lambda t: cpf(digits(t)), CHECKED, r"cpf|contribuinte"),
    Kind("ssn", _matches(r"(?<![0-9.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), lambda t: True, 0.2,
         r"\bssn\b|social security"),
    Kind("local_phone", _matches(r"(?<![0-9.+(-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![0-9-])"), lambda t: True, 0.2, _PHONE_WORDS),
)
BASE_NAMES = tuple(kind.name for kind in BASE)
_CONTEXT = {kind.name: re.compile(kind.context, re.IGNORECASE) for kind in BASE + MORE}


def find(text: str) -> list[dict]:
    """All spans of a text, by kind in the order of ``BASE`` and ``MORE`` and then by place."""
    spans: list[dict] = []
    for kind in BASE + MORE:
        taken = [] if kind in BASE else [(s["start"], s["end"]) for s in spans]
        for start, end in kind.propose(text):
            if not kind.valid(text[start:end]) or any(a <= start and end <= b for a, b in taken):
                continue
            near = text[max(0, start - NEAR):start] + "\n" + text[end:end + NEAR]
            score = kind.score + CONTEXT * bool(_CONTEXT[kind.name].search(near))
            if score >= ENOUGH:
                spans.append({"kind": kind.name, "start": start, "end": end, "score": min(score, 1.0)})
    return spans


def personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add ``out``, the spans of personal data as an array of ``kind, start, end, score``."""
    prepare(docs.sparkSession)

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([find(t or "") for t in texts.to_pylist()], SPANS)

    return docs.withColumn(out, text_function(search, SPANS)(F.col(text).cast("string")))
