"""License notices and identifier tags in documents.

An Aho-Corasick automaton finds all notice phrases and the SPDX identifier tag in one pass
over a text's words. The expression behind a tag (``MIT OR GPL-2.0-only WITH
Classpath-exception-2.0``) is put in postfix order by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.llm.sketches import Batches
from caseline.llm.word_arrays import NOT_ALPHANUMERIC

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

TAG = "spdx license identifier"
_TAGGED = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*((?:(?!SPDX-License-Identifier)[^\r\n])*)", re.IGNORECASE | re.ASCII)
_NEXT = re.compile(r"""[ \t"'`*]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)""")

FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.1,
}
"""How freely texts under a license may be reused, from 0 to 1."""
UNKNOWN = 0.1
_FOLD = bytes(0x20 if b in NOT_ALPHANUMERIC else b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANK = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str]:
    """The license expression in postfix order, or an empty list if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``; parentheses group. Operators may be in
    either case.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+", text):
        word = token.lower()
        if word in _RANK:
            if operand_next:
                return []
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == ")":
            if operand_next:
                return []
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return []
            waiting.pop()
        elif not operand_next:
            return []
        elif token == "(":
            waiting.append(token)
        else:
            out.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        return []
    return out + waiting[::-1]


def leading_expression(text: str) -> str:
    """The longest valid license expression at the start of ``text``, whatever follows it.

    Comment closers, punctuation and prose end it; quotes around identifiers do not.
    """
    start, at, end, depth, operand_next = None, 0, 0, 0, True
    while found := _NEXT.match(text, at):
        word = found[1].lower()
        if operand_next != (word != ")" and word not in _RANK) or (word == ")" and not depth):
            break
        depth += (word == "(") - (word == ")")
        operand_next = word == "(" or word in _RANK
        start, at = found.start(1) if start is None else start, found.end()
        if not operand_next and not depth:
            end = at
    return text[start:end] if end else ""


def license_family(identifier: str) -> str:
    """``Apache-2.0`` is apache, ``GPL-3.0-or-later`` gpl; an unknown identifier stays itself, in lower case."""
    name = identifier.lower()
    known = [x for x in FREEDOM if name == x or name.startswith((f"{x}-", f"{x}+"))]
    return max(known, key=len) if known else name


def evaluate(postfix: list[str]) -> tuple[frozenset[str], float]:
    """Licenses that a user of the text has to keep to, and how free that leaves the user.

    ``or`` leaves the choice, so the freer side counts; ``and`` binds to both; an exception
    after ``with`` loosens its license a little.
    """
    stack: list[tuple[frozenset[str], float]] = []
    for token in postfix:
        if token not in _RANK:
            family = license_family(token)
            stack.append((frozenset([family]), FREEDOM.get(family, UNKNOWN)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(max(left, right, key=lambda side: side[1]))
        elif token == "and":
            stack.append((left[0] | right[0], min(left[1], right[1])))
        else:
            stack.append((left[0], min(1.0, left[1] + 0.1)))
    return stack[0] if stack else (frozenset(), 0.0)


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in dict.fromkeys([*BASE_PHRASES, *NOTICE_PHRASES, TAG]):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License notices of each document.

    Columns: id_column, n_words, notices (phrase, label and first word of every place, words
    counted from 0), expressions (as written behind identifier tags, without what follows them on
    the line), labels (distinct and
    sorted) and score: how freely the text may be reused when all its notices hold together,
    0 if it has none. Words are runs of ASCII letters and digits and of non-ASCII characters,
    A-Z lower-cased.

    Null texts count as empty and have no notices. A malformed expression adds no label.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).alias("text")).mapInArrow(
        _scan,
        f"`{id_column}` {kind}, n_words long, notices array<struct<phrase: string, label: string, word: long>>, "
        "expressions array<string>, labels array<string>, score double",
    )


def _scan(batches: Batches) -> Batches:
    automaton = phrase_automaton()
    labels_of = NOTICE_PHRASES | BASE_PHRASES
    struct = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
    for batch in batches:
        out: list[list] = [[], [], [], [], []]
        for text in batch.column(1):
            raw = text.as_py() or ""
            words = raw.encode().translate(_FOLD).split(b" ")
            words = [w for w in words if w]
            line = f" {b' '.join(words).decode()} "
            notices, expressions, granted = [], [], []
            at, word = 0, -1
            for end, phrase in automaton.iter(line):
                start = end - len(phrase) - 1
                if phrase == TAG:
                    expressions = expressions or [leading_expression(m[1]) or m[1].strip() for m in _TAGGED.finditer(raw)]
                    continue
                if start >= at:
                    word, at = word + line.count(" ", at, start + 1), start + 1
                    index = word
                else:  # a longer phrase that began earlier
                    index = word - line.count(" ", start + 1, at)
                notices.append((phrase, labels_of[phrase], index))
                family = labels_of[phrase]
                granted.append((frozenset([family]), FREEDOM[family]))
            granted += [x for x in (evaluate(parse_expression(e)) for e in expressions) if x[0]]
            out[0].append(len(words))
            out[1].append([dict(zip(("phrase", "label", "word"), n, strict=True)) for n in notices])
            out[2].append(expressions)
            out[3].append(sorted(frozenset().union(*(g[0] for g in granted))))
            out[4].append(min((g[1] for g in granted), default=0.0))
        kinds = (pa.int64(), pa.list_(struct), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
        yield pa.record_batch(
            [batch.column(0), *(pa.array(x, k) for x, k in zip(out, kinds, strict=True))],
            [batch.schema.names[0], "n_words", "notices", "expressions", "labels", "score"],
        )
