"""Personal data: all addresses and numbers below are made up for the tests."""

import re

from ledgerlens.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT = (
    "Mail a.b+c@mail.example.com or x@@y.org or x@y@z.example.org, host 10.0.0.256 and 10.20.30.40.50.60.70.80 "
    "é 4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (555) 010-2345 +49 +12 1.2.3.4 0001.2.3.4 +1234567890123456 "
    "account DE89 3704 0044 0532 0130 00 but DE89 3704 0044 0532 0130 01. SSN 123-45-6789, part 123-45-6780"
)


def valid(kind, s):
    digits = re.sub("[^0-9]", "", s)
    if kind == "ip":
        return all(int(x) <= 255 for x in s.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_kinds_equal_their_patterns():
    found = pii.find_spans(TEXT)
    for kind, pattern in PATTERNS.items():
        expected = [m.span() for m in re.finditer(pattern, TEXT) if valid(kind, m[0])]
        assert [(a, b) for k, a, b, _ in found if k == kind] == expected, kind
        assert expected


def test_checksums_and_context_decide():
    found = [(k, TEXT[a:b]) for k, a, b, _ in pii.find_spans(TEXT) if k not in PATTERNS]
    assert found == [("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "123-45-6789"), ("ssn", "123-45-6780")]
    assert pii.find_spans("part 123-45-6780") == []


def test_redaction_and_odd_rows(spark, corpus, no_documents):
    assert pii.redact("to a@b.example now", pii.find_spans("to a@b.example now")) == "to <EMAIL> now"
    out = pii.personal_data(corpus).collect()
    assert len(out) == corpus.count() and all(r.spans == "" and r.n_email == 0 for r in out)
    cleaned = pii.redact_documents(corpus)
    assert cleaned.columns == corpus.columns and sorted(map(str, cleaned.collect())) == sorted(map(str, corpus.collect()))
    assert pii.personal_data(no_documents).count() == 0


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+" * 300_000, "a@" * 150_000, "+1" + " " * 300_000):
        pii.find_spans(run)


def test_words_after_an_account_number():
    spanish, belgian = "ES91 2100 0418 4502 0005 1332", "BE68539007547034"
    for text, expected in (
        (f"{spanish} BIC CAIXESBB", [spanish]), (f"pay {belgian} EUR 100", [belgian]), (f"AB12 {spanish} {belgian} 2024", [spanish, belgian]),
        (f"{spanish[:-1]}3 BIC", []),
    ):
        assert [text[a:b] for k, a, b, _ in pii.find_spans(text) if k == "iban"] == expected, text
    assert pii.redact(f"to {spanish} BIC", pii.find_spans(f"to {spanish} BIC")) == "to <IBAN> BIC"
