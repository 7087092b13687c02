"""Personal data in texts: patterns propose spans, checksums confirm them, context words decide the doubtful.

Every span has a score. A form that is telling by itself (an e-mail address, a card number that passes Luhn, an IBAN that
passes mod 97) starts above the threshold. A vague form (a local phone number, a run of
random letters and digits) needs a context word before it. Every pattern takes time linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import slices

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "local_phone", "secret"]
THRESHOLD = 0.5
CONTEXT_CHARS = 30  # how far before a span a context word counts

MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
IBAN_LEAST = 15  # characters of the shortest IBAN
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,5}\)?[ /-][0-9][0-9 -]{4,10}[0-9](?![0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{16,}+")

CONTEXT = {
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|telefon|anrufen|téléphone|appeler|teléfono|llamar)\b"),
    "secret": re.compile(r"(?i)(?:\b|_)(?:password|passwd|pwd|secret|token|api_?key|key)\b"),
}
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "local_phone": 0.3, "secret": 0.2}
CONTEXT_SCORE = 0.4


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without blanks passes its checksum."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans, found from each @ outwards so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        name = text[end:at]
        start = end + len(name.rstrip(MAIL_NAME))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        end = host.end() if host else at + 1
        if host:
            yield start, end
        at = text.find("@", end)


def _accounts(text: str) -> list[tuple[int, int]]:
    """IBAN spans. A spaced match can run on into numbers or capitals that follow, so it is also tried without its last groups.

    Any run passes the checksum by chance once in 97 times, so among overlapping ones those of their country's length go first.
    """
    valid, at = [], 0
    while match := IBAN.search(text, at):
        start, groups = match.start(), match[0].split(" ")
        for n in range(len(groups), 0, -1):
            account = "".join(groups[:n])
            if (n == len(groups) or len(account) >= IBAN_LEAST) and mod97(account):
                valid.append((len(account) != IBAN_LENGTHS.get(account[:2]), start, -n, start + len(account) + n - 1))
        at = start + 4
    spans, taken = [], bytearray(len(text) if valid else 0)
    for _, a, _, b in sorted(valid):
        if taken.find(1, a, b) < 0:
            spans.append((a, b))
            taken[a:b] = b"\1" * (b - a)
    return spans


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data of a text, ordered by start, then kind; offsets in code points."""
    if not text:
        return []
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(d := p.lstrip("0")) < 4 and int(d or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    more = [("iban", a, b) for a, b in _accounts(text)]
    more += [("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
    more += [("secret", *m.span()) for m in SECRET.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    scored = [(k, a, b, BASE_SCORE[k]) for k, a, b in found]
    cards, others = (bytearray(len(text) if more else 0) for _ in range(2))  # places that are part of a span
    for kind, a, b in found if more else ():
        (cards if kind == "card" else others)[a:b] = b"\1" * (b - a)
    for kind, a, b in sorted(more, key=lambda s: (KINDS.index(s[0]), s[1])):
        score = BASE_SCORE[kind]
        if kind in CONTEXT and CONTEXT[kind].search(text, max(0, a - CONTEXT_CHARS), a):
            score += CONTEXT_SCORE
        # Digits of an account number, with a number after it, can pass as a card; the account number is still reported.
        if score >= THRESHOLD and others.find(1, a, b) < 0 and (kind == "iban" or cards.find(1, a, b) < 0):
            scored.append((kind, a, b, round(score, 2)))
            others[a:b] = b"\1" * (b - a)
    return sorted(scored, key=lambda s: (s[1], KINDS.index(s[0])))


def redact_text(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """Replace each span by its kind in brackets; overlapping spans are replaced once."""
    out, at = [], 0
    for kind, a, b, _ in spans:
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join(out) + text[at:] if spans else text


def find_personal_data(docs: DataFrame, text_col: str = "text", redact: bool = False) -> DataFrame:
    """Add the column spans (kind, start, end, score) to every row, or replace the text by its redacted form.

    Null and empty texts have no spans and stay as they are. An existing column spans is replaced.
    """
    rest = [c for c in docs.columns if c != "spans"] if not redact else docs.columns
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(text_col).to_pylist()
            found = [find_spans(t) for t in texts]
            columns = {c: batch.column(c) for c in rest}
            if redact:
                columns[text_col] = pa.array(map(redact_text, texts, found), pa.string())
            else:
                columns["spans"] = pa.array([[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in f] for f in found],
                                            pa.list_(span))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    more = "" if redact else ", spans array<struct<kind string, start long, end long, score double>>"
    return docs.select(*[f"`{c}`" for c in rest]).mapInArrow(scan, fields + more)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
