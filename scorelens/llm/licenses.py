"""Find licence notices in documents, also misspelt ones."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, as consecutive words.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices of common licences, as words in lower case, their labels, and the word that tells
#: the licence from others with the same wording, if there is one.
NOTICES = {
    "licensed under the mit license": ("mit", "mit"),
    "licensed under the bsd license": ("bsd", "bsd"),
    "licensed under the isc license": ("isc", "isc"),
    "licensed under the gpl license": ("gpl", "gpl"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", ""),
    "licensed under the apache license version 2 0": ("apache", "apache"),
    "licensed under the gnu general public license": ("gpl", "general"),
    "redistribution and use in source and binary forms": ("bsd", ""),
    "subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "licensed under a creative commons attribution": ("cc-by", "attribution"),
}
#: Names that stand for a licence wherever they occur whole, as words in lower case.
NAMES = {
    "mit licensed": "mit",
    "apache licensed": "apache",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "2 clause bsd": "bsd",
    "3 clause bsd": "bsd",
    "cc0 1 0": "cc0",
    "cc0 license": "cc0",
    "the unlicense": "unlicense",
    "unlicense org": "unlicense",
}
#: First words of the identifiers that may follow "SPDX-License-Identifier:".
IDENTIFIER = b" spdx license identifier "
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "epl": "epl",
    "bsd": "bsd", "0bsd": "bsd", "isc": "isc", "cc0": "cc0", "unlicense": "unlicense",
}
#: Short names of Creative Commons licences, before their terms.
SHORT_FORMS = (b" cc by ", b" creative commons by ")
#: Terms that may follow a Creative Commons licence's name, in the order in which labels give them.
TERMS = {
    "nc": regex.compile(b" (?:nc|(?:noncommercial){e<=2})(?= )"),
    "sa": regex.compile(b" (?:sa|(?:sharealike){e<=2})(?= )"),
    "nd": regex.compile(b" (?:nd|no ?deriv[a-z]*(?: works?)?)(?= )"),
}
#: What shows that "cc by" without terms is a licence: its version after it, or words of licensing around it.
VERSION = regex.compile(b" (?:1 0|2 0|2 5|3 0|4 0)(?= )")
LICENSING = regex.compile(b"(?:licen[cs]e){e<=1}| under (?:a |the )?(?:cc|creative commons) by ")
#: What lies between two licences of an SPDX expression: the rest of the first one and a word that joins them.
JOINED = regex.compile(rb"[a-z0-9]+(?: (?!or |and |with )[a-z0-9.]+){0,5} (?:or|and) ")
#: Word bytes in lower case, everything else as a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
PLACES = "array<struct<label:string,word:bigint,errors:int,similarity:double,exact:boolean>>"


def seeds(notice: bytes, errors: int) -> list[tuple[int, bytes]]:
    """The notice cut into errors + 1 parts with their offsets: with so few errors, one part is intact."""
    cuts = np.linspace(0, len(notice), errors + 2).astype(int).tolist()
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


def name_pattern(name: str) -> regex.Pattern:
    """A licence's name as a whole word: as it is if short, since GPL and MPL differ by a letter, or else with one edit."""
    return regex.compile(b"(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (name.encode(), len(name) > 3) if name else b"")


@cache
def patterns(errors: int) -> list[tuple[str, int, list[tuple[int, bytes]], regex.Pattern, regex.Pattern]]:
    """Label, length, seeds, bounded-error pattern and name pattern of each notice."""
    return [
        (
            label, len(notice),
            [(notice.index(f" {name} "), b" %s " % name.encode())] if 0 < len(name) <= 3 else seeds(notice.encode(), errors),
            regex.compile(b"(?b)(?:%s){e<=%d}" % (notice.encode(), errors)), name_pattern(name),
        )
        for notice, (label, name) in NOTICES.items()
    ]


def occurrences(part: bytes, text: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def creative_commons_terms(text: bytes, at: int) -> tuple[str, int]:
    """Label of a Creative Commons licence whose name ends before the space at `at`, and where its terms end."""
    terms = set()
    while found := next(((t, m.end()) for t, pattern in TERMS.items() if (m := pattern.match(text, at))), None):
        terms.add(found[0])
        at = found[1]
    return "-".join(["cc-by", *(t for t in TERMS if t in terms)]), at


def short_forms(text: bytes) -> Iterator[tuple[str, int]]:
    """Labels and places of Creative Commons licences given by their short names, such as CC BY-NC 4.0."""
    for name in SHORT_FORMS:
        for at in occurrences(name, text):
            label, end = creative_commons_terms(text, at + len(name) - 1)
            if label != "cc-by" or VERSION.match(text, end) or LICENSING.search(text, max(0, at - 25), end + 10):
                yield label, at


def identifiers(text: bytes) -> Iterator[tuple[str, int]]:
    """Labels and places of SPDX tags, with each licence of an expression such as MIT OR Apache-2.0."""
    for at in occurrences(IDENTIFIER, text):
        start = at + len(IDENTIFIER)
        while True:
            name = text[start : text.find(b" ", start)].decode()
            if name in IDENTIFIERS:
                yield IDENTIFIERS[name], at
            elif text.startswith(b"cc by ", start):
                yield creative_commons_terms(text, start + 5)[0], at
            # The rest of an identifier is its version and variant, up to the next licence of the expression.
            if not (more := JOINED.match(text, start)):
                break
            start = more.end()


def find_notices(text: str, errors: int = 4) -> tuple[int, list[tuple]]:
    """Number of words, and the places of phrases (exact) and of notices with at most `errors` edits."""
    words = text.encode().translate(WORDS).split()
    joined = b" %s " % b" ".join(words)
    begins: list[np.ndarray] = []

    def word_at(position: int) -> int:
        if not begins:
            begins.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32))
        return int(np.searchsorted(begins[0], position, "right")) - 1

    found = [
        (label, word_at(at), 0, 1.0, True)
        for phrase, label in PHRASES.items() for at in occurrences(b" %s " % phrase.encode(), joined)
    ]
    found += [(label, word_at(at), 0, 1.0, False) for label, at in chain(short_forms(joined), identifiers(joined))]
    found += [(label, word_at(at), 0, 1.0, False) for name, label in NAMES.items() for at in occurrences(b" %s " % name.encode(), joined)]
    for label, length, parts, pattern, name in patterns(errors):
        starts = sorted({at - offset for offset, part in parts for at in occurrences(part, joined)})
        done = 0
        for start in starts:
            match = pattern.search(joined, max(done, start - errors), start + length + errors) if start + length > done else None
            end = joined.find(b" ", match.end() - 1) if match else 0
            if match and name.search(joined, match.start(), end):
                edits, done = sum(match.fuzzy_counts), match.end()
                full = creative_commons_terms(joined, end)[0] if label == "cc-by" else label
                found.append((full, max(0, word_at(match.start())), edits, 1 - edits / length, False))
    return len(words), sorted(found, key=lambda f: (f[1], f[0], not f[4]))


def find_licenses(docs: DataFrame, errors: int = 4) -> DataFrame:
    """Licence phrases and notices in every whole text (doc_id, text).

    Returns doc_id, n_words and places: label, first word (from 0), edits, similarity (1 for an exact
    phrase) and whether it is an exact phrase. Words are compared in lower case; null and empty texts
    have no places. Edits may fall on the common wording of a notice; the word that names the licence
    must be there, with one edit at most. Licences are also found by their full names and SPDX tags, and
    Creative Commons ones by their short names; their labels hold their terms, as in cc-by-nc-sa. A notice with few edits keeps one of its parts intact; exact
    search for the parts gives the spots where the bounded-error pattern is tried.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("label", "word", "errors", "similarity", "exact")
        kind = pa.list_(pa.struct([*zip(names, (pa.string(), pa.int64(), pa.int32(), pa.float64(), pa.bool_()), strict=True)]))
        for rows in batches:
            found = [find_notices(t.as_py() or "", errors) for t in rows["text"]]
            places = [[dict(zip(names, p, strict=True)) for p in ps] for _, ps in found]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, n_words bigint, places {PLACES}")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: words, exact phrases with their first and last place, labels, and the best similarity."""
    exact = F.filter("places", lambda p: p["exact"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(exact, lambda p: p["word"])
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["similarity"])), F.lit(0.0)).alias("score"),
    )
