"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Each kind has a pattern, a validator (Luhn for payment cards, the remainder
modulo 97 for bank accounts, ranges and lengths elsewhere), a base score and
context words that raise the score when they stand just before the match.
Kinds that are certain enough by form alone pass whatever their context; the
others need it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.textscan import pieces

#: Characters before a match in which context words count, what one adds, and the score that a span needs.
CONTEXT_CHARS, CONTEXT_BONUS, MIN_SCORE = 48, 0.4, 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has remainder 1."""
    s = account.replace(" ", "")
    return 15 <= len(s) <= 34 and int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, leftmost first, found outwards from each @ sign so
    that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


#: Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")


def find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that their remainder confirms.

    Words in capitals or digits may follow a number and look like more of it,
    so it ends where its country's length says, or else at the last word end
    that the remainder confirms.
    """
    found = _IBAN.search(text)
    while found:
        a, b = found.span()
        ends = [b, *(i for i in range(b - 1, a, -1) if text[i] == " ")]
        exact = [i for i in ends if len(text[a:i].replace(" ", "")) == IBAN_LENGTHS.get(text[a : a + 2])]
        end = next((i for i in exact or ends if mod97(text[a:i])), None)
        if end:
            yield a, end
        found = _IBAN.search(text, end or a + 4)


def _finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer
    return lambda text: (m.span() for m in find(text))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern


#: Kinds in the order in which spans are listed.  A digit run is entered only at its start.
KINDS = (
    Kind("email", find_emails, lambda s: True, 0.9, re.compile(r"(?i)mail|contact")),
    Kind("ip", _finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), lambda s: all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in s.split(".")), 0.6, re.compile(r"(?i)\bip\b|address|host")),
    Kind("card", _finder(r"[0-9](?:[ -]?[0-9])+"), lambda s: 16 <= len(d := _digits(s)) <= 19 and luhn(d), 0.8, re.compile(r"(?i)card|visa|credit")),
    Kind("phone", _finder(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 8 <= len(_digits(s)) <= 15, 0.7, re.compile(r"(?i)phone|tel|call|mobile")),
    Kind("iban", find_ibans, lambda s: True, 0.7, re.compile(r"(?i)iban|account|bank")),
    Kind("ssn", _finder(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.2, re.compile(r"(?i)\bssn\b|social security")),
)

#: Kinds that their form alone makes certain.
BASE_KINDS = ("email", "ip", "card", "phone")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span in code points, by kind, then start."""
    out = []
    for kind in KINDS:
        for a, b in kind.find(text):
            if kind.valid(text[a:b]):
                score = min(1.0, kind.score + CONTEXT_BONUS * bool(kind.context.search(text[max(0, a - CONTEXT_CHARS) : a])))
                if score >= MIN_SCORE:
                    out.append((kind.name, a, b, score))
    return out


def redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with each span replaced by its kind in angle brackets;
    overlapping spans become one, named after the first."""
    out, at = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind.upper()}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def _map_texts(documents: DataFrame, make: Callable[[str], tuple], fields: dict[str, pa.DataType], sql: str, keep: list[str]) -> DataFrame:
    types = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            made = [make(t) for t in piece.column("text").to_pylist()]
            columns = [pa.array([m[i] for m in made], t) for i, t in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), *columns], [*keep, *fields])

    return documents.select(*(f"`{c}`" for c in dict.fromkeys([*keep, "text"]))).mapInArrow(run, ", ".join([*types, sql]))


def personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, counts of the four base kinds, base_sha256, spans and scores.

    Spans are written ``kind:start:end``, comma-joined; base_sha256 digests
    those of the base kinds; scores lists each span's score in the same order.
    A null text has no span; repeated rows stay.
    """

    def listed(text: str | None) -> tuple:
        spans = find_spans(text or "")
        names = [s[0] for s in spans]
        as_text = [f"{k}:{a}:{b}" for k, a, b, _ in spans]
        base = ",".join(s for s, k in zip(as_text, names, strict=True) if k in BASE_KINDS)
        return (*(names.count(k) for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(as_text), [s[3] for s in spans])

    fields = {f"n_{k}": pa.int64() for k in BASE_KINDS} | {"base_sha256": pa.string(), "spans": pa.string(), "scores": pa.list_(pa.float64())}
    sql = ", ".join([*(f"n_{k} long" for k in BASE_KINDS), "base_sha256 string, spans string, scores array<double>"])
    return _map_texts(documents, listed, fields, sql, ["doc_id"])


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data replaced in text (null stays null) and
    n_chars, where there is one, counted anew."""
    keep = [c for c in documents.columns if c not in ("text", "n_chars")]

    def cleaned(text: str | None) -> tuple:
        new = None if text is None else redact(text, find_spans(text))
        return new, None if new is None else len(new)

    out = _map_texts(documents, cleaned, {"text": pa.string(), "n_chars": pa.int64()}, "text string, n_chars long", keep)
    return out.select(*(f"`{c}`" for c in documents.columns))
