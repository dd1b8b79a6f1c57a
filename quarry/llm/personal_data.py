"""Find personal data in texts, disguised or plain, at exact source positions.

Plain e-mail and IP addresses, card numbers and phone numbers are found in the
text as it is.  Texts with signs of disguise are also rewritten: look-alike
letters and foreign digits become ASCII, spelled digits become digits, "(at)"
and "dot" become "@" and ".".  Every rewritten piece remembers where it came
from, so what is found in the rewritten text maps back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrow_text import text_slices
from quarry.llm.top_level_domains import TOP_LEVEL_DOMAINS
from quarry.llm.workers import ship_code
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like a Latin letter, and that letter.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХавеѕіјкмнорстухԁһӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυχ",
                      "ABESIJKMHOPCTYXabesijkmhopctyxdhlABEZHIKMNOPTYXaikvoptux", strict=True))
# Digit words of English, German, French and Spanish, 0 to 9.
DIGIT_WORDS = {word: str(value) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for value, word in enumerate(words.split())}
WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
DOT, AT = "(?:dot|punkt|point|punto)", "(?:at|arobase|arroba)"
ANY_DOT = rf"(?:\.|\s*[\[({{<]\s*{DOT}\s*[\])}}>]\s*|\s+dot\s+)"
# Without brackets, "at" is part of an address only if a domain follows.  "At the dot in" is prose, and nobody has
# mail at "www.".
ENDING = "(?:" + "|".join(sorted(TOP_LEVEL_DOMAINS, key=len, reverse=True)) + ")"
NO_DOMAIN = r"(?:(?:the|an?|this|that|each|every)\s+dot\s|www\.)"
INVISIBLE = "­​-‍⁠﻿"
FOREIGN = "Ͱ-ϿЀ-ԯ٠-٩۰-۹०-९！-～\U0001d400-\U0001d7ff"
#: White space, if any, tried only from its first character: long runs of it would otherwise take quadratic time.
GAP = r"(?:(?<!\s)\s++)?"
REWRITE = re.compile(
    rf"(?P<at>{GAP}[\[({{<]\s*{AT}\s*[\])}}>]\s*|(?<!\s)\s++at\s++(?!{NO_DOMAIN})(?=[\w-]+(?:{ANY_DOT}[\w-]+)*?{ANY_DOT}{ENDING}\b))"
    rf"|(?P<dot>{GAP}[\[({{<]\s*{DOT}\s*[\])}}>]\s*|(?<=\w)\s++dot\s++(?=\w))"
    rf"|(?P<digits>\b(?:plus\s+)?{WORD}(?:[\s-]+{WORD})+\b|\b{WORD}(?=\s+dot\b)|(?<=\bdot\s){WORD}\b)"
    rf"|(?P<invisible>[{INVISIBLE}]+)|(?P<letter>[{FOREIGN}])", re.IGNORECASE)
# Arrow's regular expressions know fewer kinds of white space, and do not take a dotless or dotted i for an i.
SPACE, TURKISH = r"[\s\x0b\x1c-\x1f\x{85}\pZ]", "İı"
#: Cheap signs that a text may need rewriting, in the syntax of Arrow's regular expressions.  Wherever ``REWRITE``
#: matches, one of them does.
SIGNS = (rf"(?i)[\[({{<]{SPACE}*(?:{AT}|{DOT}){SPACE}*[\])}}>]|{SPACE}dot{SPACE}|{SPACE}at{SPACE}+[^\s.]+\.\S"
         rf"|{WORD}(?:{SPACE}|-)+(?:{WORD}|dot)|dot{SPACE}{WORD}|[{TURKISH}{INVISIBLE}{FOREIGN}]")
# "Available at github.com" is prose.  Before a plainly written domain, a bare "at" belongs to an address only if the name
# looks like one or a word nearby speaks of writing or asking somebody.
PLAIN_DOMAIN = re.compile(rf"[\w-]+(?:\.[\w-]+)*\.{ENDING}\b(?!\s*[\[({{<]|\s+dot\b)", re.IGNORECASE)
MAILBOX = re.compile(r"[\w.+%-]*[._\d][\w.+%-]*\Z")
WRITING = re.compile(r"\b(?:(?:e-?)?mails?|mailto|write|contact|reach|ask|reply|send|schreib\w*|kontakt\w*|écri\w*|contacte\w*|"
                     r"correo|escrib\w*)\b", re.IGNORECASE)
PLAIN_CASE = str.maketrans("İıſ\u212a", "iisk")


class Span(NamedTuple):
    """A piece of personal data: code points ``start`` to ``end``, end exclusive."""

    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield Span("email", start, free)
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly, per kind from left to right without overlap."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return sort_spans(found)


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _rewritten(m: re.Match[str]) -> str:
    if m.lastgroup == "digits":
        words = re.findall(r"[^\W\d_]+", m[0].translate(PLAIN_CASE).lower())
        return "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in words)
    if m.lastgroup == "letter":
        plain = LOOKALIKES.get(m[0]) or unicodedata.normalize("NFKC", m[0])
        digit = unicodedata.digit(plain, None) if len(plain) == 1 else None
        return plain if digit is None else str(digit)
    if m.lastgroup == "at" and m[0].strip().lower() == "at" and PLAIN_DOMAIN.match(m.string, m.end()):
        before = m.string[max(0, m.start() - 60):m.start()]
        if not MAILBOX.search(before) and not WRITING.search(before):
            return m[0]
    return {"at": "@", "dot": ".", "invisible": ""}[m.lastgroup]


def disguised_spans(text: str) -> list[Span]:
    """Personal data that shows only once the text is rewritten, at its place in ``text``."""
    pieces: list[str] = []
    begins, sources, changed = [0], [(0, 0)], [False]  # of each piece: place in the new text, in the old one, rewritten?
    length = last = 0
    for m in REWRITE.finditer(text):
        for piece, source, new in ((text[last:m.start()], (last, m.start()), False), (_rewritten(m), m.span(), True)):
            begins.append(length)
            sources.append(source)
            changed.append(new)
            pieces.append(piece)
            length += len(piece)
        last = m.end()
    if not last:
        return []
    pieces.append(text[last:])
    begins.append(length)
    sources.append((last, len(text)))
    changed.append(False)
    found = []
    for span in plain_spans("".join(pieces)):
        first, final = bisect_right(begins, span.start) - 1, bisect_right(begins, span.end - 1) - 1
        if any(changed[first:final + 1]):
            start = sources[first][0] + (0 if changed[first] else span.start - begins[first])
            end = sources[final][1] if changed[final] else sources[final][0] + span.end - begins[final]
            found.append(Span(span.kind, start, end))
    return found


def find_in_column(text: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
    """For every text the plain spans, and all spans with the disguised ones added; null counts as empty."""
    for _, part in text_slices(text):
        marked = pc.match_substring_regex(part, "[0-9@]").to_numpy(zero_copy_only=False)
        signs = pc.match_substring_regex(part, SIGNS).to_numpy(zero_copy_only=False)
        for k in range(len(part)):
            value = part[k].as_py() if marked[k] or signs[k] else ""
            plain = plain_spans(value) if marked[k] else []
            yield plain, sort_spans(list({*plain, *disguised_spans(value)})) if signs[k] else plain


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every text, one row per row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the plain spans and
    ``base_sha256`` is the digest of their list; ``spans`` lists all spans as
    ``kind:start:end``, disguised ones included.
    """
    ship_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_in_column(batch.column(1)))
            counts = [pa.array([sum(s.kind == kind for s in plain) for plain, _ in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(written(plain).encode()).hexdigest() for plain, _ in found], pa.string()),
                 pa.array([written(spans) for _, spans in found], pa.string())],
                ["id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, free = [], 0
    for span in spans:
        if span.start >= free:
            out += [text[free:span.start], f"<{span.kind.upper()}>"]
        free = max(free, span.end)
    return "".join(out) + text[free:]


def redact(spark: SparkSession, text: Column | str) -> Column:
    """A text column without personal data; null stays null."""
    ship_code(spark)

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        spans = [spans for _, spans in find_in_column(column)]
        changed = [k for k, found in enumerate(spans) if found]
        new = [redacted(column[k].as_py(), spans[k]) for k in changed]
        mask = pa.array([bool(found) for found in spans], pa.bool_())
        return pc.replace_with_mask(column, mask, pa.array(new, column.type))

    return run(text)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
