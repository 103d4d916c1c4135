"""Licence notices and identifier tags in whole texts.

One Aho-Corasick automaton finds all notice phrases and the identifier tag in a single reading. The
expression after a tag, such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``, is evaluated
with an operator stack: WITH binds closest, then AND, then OR.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabforge.llm.words import NOT_ALPHANUMERIC

# Phrases that are always reported, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices, as they stand in licence texts and headers.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely each licence lets text be reused, from 0 (not at all) to 1.
FREEDOM = {
    "all-rights-reserved": 0.0, "cc-by-nc": 0.2, "agpl": 0.3, "gpl": 0.4, "lgpl": 0.6, "cc-by-sa": 0.6,
    "mpl": 0.7, "epl": 0.7, "cc-by": 0.9, "apache-2": 1.0, "bsd": 1.0, "mit": 1.0, "cc0": 1.0, "public-domain": 1.0,
}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_BONUS = 0.2

_TAGGED = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDING = {"OR": 1, "AND": 2, "WITH": 3}


@dataclass(frozen=True)
class Terms:
    labels: frozenset[str]
    freedom: float


def family(identifier: str) -> str:
    """Label of a licence identifier: versions and suffixes are left out where the label has none."""
    name = identifier.lower()
    known = [label for label in FREEDOM if name == label or name.startswith(label + "-") or name.startswith(label + ".")]
    return max(known, key=len) if known else name


def _combine(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "WITH":
        return Terms(left.labels, min(1.0, left.freedom + EXCEPTION_BONUS))
    choose = min if operator == "AND" else max
    return Terms(left.labels | right.labels, choose(left.freedom, right.freedom))


def evaluate(expression: str) -> Terms | None:
    """Terms of a licence expression: AND binds to the stricter side, OR leaves the freer one, WITH
    eases a licence by an exception. None if it is not well formed; text after it, such as the end
    of a comment, is ignored."""
    values: list[Terms] = []
    waiting: list[str] = []

    def settle(binding: int) -> None:
        while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= binding:
            right = values.pop()
            values.append(_combine(waiting.pop(), values.pop(), right))

    operand = True
    for token in _TOKEN.findall(expression):
        name = token.upper()
        if operand:
            if name == "(":
                waiting.append(name)
            elif name == ")" or name in _BINDING:
                return None
            else:
                label = family(token)
                values.append(Terms(frozenset([label]), FREEDOM.get(label, UNKNOWN_FREEDOM)))
                operand = False
        elif name == ")":
            settle(0)
            if not waiting:
                break
            waiting.pop()
        elif name in _BINDING:
            settle(_BINDING[name])
            waiting.append(name)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return None
    settle(0)
    return values[0]


class LicenseFinder:
    def __init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()
        upper = bytes(range(0x41, 0x5B))
        table = bytearray(b if b not in NOT_ALPHANUMERIC else 0x20 for b in range(256))
        for b in upper:
            table[b] = b + 0x20
        self.table = bytes(table)

    def find(self, text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
        words = text.encode().translate(self.table).split(b" ")
        words = [w for w in words if w]
        line = f" {b' '.join(words).decode('latin-1')} "
        starts, base, labels, freedom, tagged = [], set(), set(), [], False
        seen = place = 0
        ends = sorted((end - len(phrase) - 1, phrase) for end, phrase in self.automaton.iter(line))
        for at, phrase in ends:
            place += line.count(" ", seen, at)
            seen = at
            if phrase == TAG:
                tagged = True
                continue
            if phrase in BASE_PHRASES:
                starts.append(place)
                base.add(BASE_PHRASES[phrase])
            labels.add(BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase])
        freedom = [FREEDOM[label] for label in labels]
        for expression in _TAGGED.findall(text) if tagged else ():
            terms = evaluate(expression)
            if terms:
                labels |= terms.labels
                freedom.append(terms.freedom)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0))


def license_scan(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without their text, with the licences that the whole text names.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. Added columns:
    n_words; n_base places of base phrases with first_word and last_word, the smallest and largest
    word they start at (from 0, NULL without any); base_labels and labels, distinct, sorted and
    comma-joined; score, how freely the strictest licence found lets the text be reused (0 to 1, 0
    if none was found). A NULL text is empty. Rows and other columns stay.
    """
    added = [("n_words", T.LongType()), ("n_base", T.LongType()), ("first_word", T.LongType()), ("last_word", T.LongType()),
             ("base_labels", T.StringType()), ("labels", T.StringType()), ("score", T.DoubleType())]
    docs = docs.drop(*(name for name, _ in added))
    at = docs.columns.index(text_column)
    others = [i for i in range(len(docs.columns)) if i != at]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder()
        kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)
        for batch in batches:
            found = [finder.find(text.as_py() or "") for text in batch.column(at)]
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), *map(pa.array, columns, kinds)],
                                             [*(batch.schema.names[i] for i in others), *(name for name, _ in added)])

    schema = T.StructType([docs.schema.fields[i] for i in others] + [T.StructField(*a) for a in added])
    return docs.mapInArrow(scan, schema)
