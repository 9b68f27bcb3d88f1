"""Find personal data in documents: patterns first, then a skip-chain model for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The first four have patterns of their own; secrets (passwords, keys, tokens) are left to the model.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Characters of an address before and after its @.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SUSPECT = re.compile(r"[0-9@]")
#: Words that name a secret in English, German, French and Spanish.
NAME = re.compile(
    r"passw(?:or[dt]|d)|passphrase|passcode|kennwort|mot de passe|contraseña|token|secret|credential|(?:api|access|private)[ _-]?key", re.I
)
#: What lies between such a name and a value assigned to it.
ASSIGNED = re.compile(r"[\w-]{0,9}[\"'\])]?\s{0,3}(?:=>|:=|[:=])\s{0,3}[\"'(<]?")
#: Features of a word that come from the text before it; they are the last ones.
CONTEXT = 4
FEATURES = 17
SPANS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_byte(digits: str) -> bool:
    """Whether a number, however many zeros lead it, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards, so that long texts without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind's number and end of each match that passes its check, in order."""
    found = [(s, 0, e) for s, e in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(is_byte(p) for p in m[0].split("."))]
    for kind, pattern, least, most, check in ((2, CARD, 12, 19, luhn), (3, PHONE, 9, 15, bool)):
        for m in pattern.finditer(text):
            digits = digits_of(m[0])
            if least <= len(digits) <= most and check(digits):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def suspects(text: str) -> list[tuple[int, int]]:
    """Spans of the words that hold a digit or an @, without punctuation around them or a name assigned to."""
    found, end = [], 0
    while match := SUSPECT.search(text, end):
        start, end = match.start(), match.end()
        while start > 0 and not text[start - 1].isspace() and text[start - 1] not in "=:\"'" and (not found or start > found[-1][1]):
            start -= 1
        while end < len(text) and not text[end].isspace() and text[end] not in "\"'":
            end += 1
        word = text[start:end]
        left, right = len(word) - len(word.lstrip("\"'(<[*#,;:.")), len(word.rstrip("\"')>]*#%&$!?,;:."))
        found.append((start + left, start + max(left + 1, right)))
    return found


def is_code(word: str) -> bool:
    """Whether a word looks like a password or key: long, of letters and digits, and no address."""
    return len(word) >= 8 and "@" not in word and "//" not in word and any(map(str.isalpha, word)) and any(map(str.isdigit, word))


def naming(text: str, words: list[tuple[int, int]], k: int) -> tuple[bool, bool]:
    """Whether a secret is named shortly before a word, and whether the word is assigned to that name."""
    before = text[max(words[k - 1][1] if k else 0, words[k][0] - 40) : words[k][0]]
    names = [*NAME.finditer(before)]
    return bool(names), bool(names and ASSIGNED.fullmatch(before, names[-1].end()))


def unary(text: str, words: list[tuple[int, int]]) -> np.ndarray:
    """Features of each suspect word by itself and, last, by what precedes it."""
    rows = []
    for k, (start, end) in enumerate(words):
        word, before = text[start:end], text[max(0, start - 8) : start]
        digits, n, code = digits_of(word), end - start, is_code(text[start:end])
        bare, named = len(digits) == n, code and naming(text, words, k)[0]
        rows.append([
            1, "@" in word, "@" in word and "." in word[word.find("@") :], word.count(".") == 3 and len(digits) + 3 == n,
            bare and 12 <= n <= 19, bare and 12 <= n <= 19 and luhn(digits), bare and n == 4, bare and n <= 3,
            word[0] == "+", "-" in word and len(digits) >= 6, len(digits) < 0.6 * n, n > 19, code,
            "+" in before, ")" in before or "(" in before, named, named and n > 19,
        ])
    return np.array(rows, float).reshape(len(rows), FEATURES)


def links(text: str, words: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring suspects, and skip pairs: each long word with the last one of equal digits or text."""
    chain = [(k - 1, k) for k in range(1, len(words)) if words[k][0] - words[k - 1][1] <= 2]
    last: dict[str, int] = {}
    skip = []
    for k, (start, end) in enumerate(words):
        word = text[start:end]
        digits = digits_of(word)
        if len(word) < 7:  # short numbers recur by chance
            continue
        key = digits if len(digits) >= 7 and not is_code(word) else word.lower()
        if key in last:
            skip.append((last[key], k))
        last[key] = k
    return np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2)


def chances(log: np.ndarray) -> np.ndarray:
    """Probabilities from log potentials, row by row."""
    p = np.exp(log - log.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def exchange(
    local: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], rounds: int, message: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loopy message passing, from given messages on: chances of labels, chances of linked labels, and the messages.

    `local` are log potentials, words by labels; `pairs` give links and the log potentials of their
    two labels. The work of a round is linear in the number of links.
    """
    ends, labels = np.concatenate([e for e, _ in pairs]), local.shape[1]
    if not len(ends):
        return chances(local), np.zeros((0, labels, labels)), np.zeros((0, labels))
    table = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for e, p in pairs])
    source, target = np.r_[ends[:, 0], ends[:, 1]], np.r_[ends[:, 1], ends[:, 0]]
    both = np.concatenate([table, table.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    message = np.zeros((len(source), labels)) if message is None else message

    def belief() -> np.ndarray:
        total = local.copy()
        np.add.at(total, target, message)
        return total

    for _ in range(rounds):
        sent = (belief()[source] - message[back])[:, :, None] + both
        top = sent.max(1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(1))
        message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
    total = belief()
    without = total[source] - message[back]
    linked = without[: len(ends), :, None] + table + without[len(ends) :, None, :]
    return chances(total), chances(linked.reshape(len(ends), -1)).reshape(linked.shape), message


def propagate(local: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], rounds: int = 10) -> np.ndarray:
    """Label probabilities of linked words by loopy message passing."""
    return exchange(local, pairs, rounds)[0]


def silver_labels(words: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> np.ndarray:
    """For each word the number, from 1, of the pattern match that it lies in, or 0."""
    labels, k = np.zeros(len(words), int), 0
    for n, (start, end) in enumerate(words):
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        if k < len(spans) and spans[k][0] < end:
            labels[n] = spans[k][1] + 1
    return labels


def taught_labels(text: str, words: list[tuple[int, int]], skip: np.ndarray) -> np.ndarray:
    """Labels to learn from: pattern matches, codes assigned to the name of a secret, and repeats of either.

    Patterns also see each word by itself, since a number that touches another makes no valid match in the text.
    """
    labels = silver_labels(words, base_spans(text))
    for k, (start, end) in enumerate(words):
        if not labels[k]:
            alone = [kind + 1 for s, kind, e in base_spans(text[start:end]) if e - s == end - start]
            secret = is_code(text[start:end]) and naming(text, words, k)[1]
            labels[k] = alone[0] if alone else len(KINDS) * secret
    for a, b in [*skip.tolist(), *skip[::-1].tolist()]:
        labels[[a, b]] = labels[a] or labels[b], labels[b] or labels[a]
    return labels


def with_bare_repeats(x: np.ndarray, y: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add examples of what context means: long words that were told by what precedes them, without it.

    Repeated in the same document such a word keeps its label; alone in another it is nothing.
    """
    told = np.flatnonzero((y > 0) & x[:, -CONTEXT:].any(1) & x[:, [9, 12]].any(1))
    bare = x[told].copy()
    bare[:, -CONTEXT:] = 0
    repeats = np.column_stack([told, len(x) + np.arange(len(told))])
    return np.concatenate([x, bare, bare]), np.r_[y, y[told], 0 * told], np.concatenate([skip, repeats])


def fit(x: np.ndarray, y: np.ndarray, chain: np.ndarray, skip: np.ndarray, steps: int = 250) -> dict[str, np.ndarray]:
    """All weights of the model, unary and linked, raised together towards the likeliest labels.

    The slope is what the labels show less what message passing expects; messages are kept between steps.
    """
    labels, message = len(KINDS) + 1, None
    model = {"unary": np.zeros((x.shape[1], labels)), "chain": np.zeros((labels, labels)), "skip": np.zeros((labels, labels))}
    seen = {name: np.full(w.shape, 1e-12) for name, w in model.items()}
    truth = np.eye(labels)[y]
    for _ in range(steps):
        one, two, message = exchange(x @ model["unary"], [(chain, model["chain"]), (skip, model["skip"])], 2, message)
        slopes = {"unary": x.T @ (truth - one)}
        for name, pairs, expected in (("chain", chain, two[: len(chain)]), ("skip", skip, two[len(chain) :])):
            slopes[name] = truth[pairs[:, 0]].T @ truth[pairs[:, 1]] - expected.sum(0)
        for name, slope in slopes.items():
            slope = slope / max(1, len(x)) - 1e-5 * model[name]
            seen[name] += slope**2
            model[name] += 0.5 * slope / np.sqrt(seen[name])
    return model


def train(docs: DataFrame, sample: int = 2000, most_words: int = 200) -> dict[str, np.ndarray]:
    """Weights of the skip-chain model, learned from what patterns and names of secrets tell.

    Reads at most `sample` documents that hold a digit or an @, chosen by the hash of their id. Those with
    over `most_words` suspect words teach nothing, which bounds what the driver gets; they are searched
    like all others.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = {name: [] for name in ("x", "y", "chain", "skip")}
            for text in rows["text"].to_pylist():
                words = suspects(text)
                if len(words) <= most_words:
                    chain, skip = links(text, words)
                    values = unary(text, words), taught_labels(text, words, skip), chain, skip
                    for name, value in zip(out, values, strict=True):
                        out[name].append(value.astype(np.int16).tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([(n, pa.binary()) for n in out]))

    ids = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")  # texts are read again, not shuffled
    rows = chosen.where(F.col("text").isNotNull()).mapInArrow(read, "x binary, y binary, chain binary, skip binary").toArrow()
    parts = {name: [np.frombuffer(v.as_py(), np.int16).astype(int) for v in rows[name]] for name in rows.column_names}
    first = np.cumsum([0, *map(len, parts["y"])])  # number of each document's first word
    none = np.zeros(0, int)
    x, y = np.concatenate([none, *parts["x"]]).reshape(-1, FEATURES).astype(float), np.concatenate([none, *parts["y"]])
    chain, skip = (
        np.concatenate([none, *(p + n for p, n in zip(parts[name], first, strict=False))]).reshape(-1, 2) for name in ("chain", "skip")
    )
    x, y, skip = with_bare_repeats(x, y, skip)
    return fit(x, y, chain, skip)


def personal_spans(text: str, model: dict[str, np.ndarray], least: float = 0.9) -> list[tuple[int, int, int, bool]]:
    """Start, kind's number, end and whether a pattern found it, of all spans in order.

    The model adds words outside the patterns' matches that it labels with a chance of at least `least`.
    """
    if not SUSPECT.search(text):
        return []
    base, words = base_spans(text), suspects(text)
    chain, skip = links(text, words)
    chance = propagate(unary(text, words) @ model["unary"], [(chain, model["chain"]), (skip, model["skip"])])
    taken, label = silver_labels(words, sorted(base)), chance.argmax(1)
    more = [
        (*words[k][:1], int(label[k]) - 1, words[k][1], False)
        for k in np.flatnonzero((label > 0) & (taken == 0) & (chance.max(1) >= least))
    ]
    return sorted([(*b, True) for b in base] + more)


def find_personal_data(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Personal data in every whole text (doc_id, text).

    Returns doc_id and spans: kind, start and end (characters, end exclusive) and base (found by a
    pattern, not by the model), ordered by start and then kind. Null and empty texts have none. A secret is
    a word of letters and digits that the text names as one, wherever it stands in that document.
    """
    model = train(docs, sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
        for rows in batches:
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in personal_spans(t.as_py() or "", model)]
                for t in rows["text"]
            ]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, spans {SPANS}")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: pattern matches by kind, a digest of their spans, all spans as text, and the number of secrets."""
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["kind"] == "secret")).cast("long").alias("n_secret"),
    )
