"""Personal data and credentials in texts, found by weakly supervised labelers.

E-mail and IP addresses, payment cards and phone numbers follow fixed patterns
and are always reported.  Other candidates, such as access tokens, values named as
passwords, account numbers of eight digits or more and IBANs, are voted on by
several unreliable labelers: a pattern, a word list, the words before the span
and the shape of its characters.  Expectation-maximisation estimates how
reliable each labeler is, and a classifier trained on the resulting
probabilities decides which candidates to report.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "account")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{8,}+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_KNOWN_FORM = re.compile(rf"[0-9a-f]{{32,}}|AKIA[0-9A-Z]{{16}}|gh[pousr]_[A-Za-z0-9]{{36}}|sk-[A-Za-z0-9_-]{{20,}}|{_IBAN.pattern}")
#: Credentials told by how they begin, also inside a longer run.
_TOKEN = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,})(?![A-Za-z0-9])")
_GROUPED_IBAN = re.compile(r"[A-Z]{2}(?<![A-Za-z0-9]..)[0-9]{2}(?:[ \xa0][A-Z0-9]{4}){2,7}(?:[ \xa0][A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SEPARATOR = re.compile(r"[:=]")
_NAMED = re.compile(r"(token|secret|passw(or)?d|passphrase|pwd|api[_ -]?key|credentials?)[\"']?\s?$", re.I)
_PASSWORD = re.compile(r"(passw(or)?d|passphrase|pwd)\W{0,5}$", re.I)
_VALUE = re.compile(r"""\s{0,2}(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"'&<>]{4,}))""")
_CUE = re.compile(r"(token|secret|passw(or)?d|pwd|api[_ -]?key|key|credential|account|iban|ssn|passport)\W{0,4}$", re.I)
_ASSIGNED = re.compile(r"[=:]\s{0,2}[\"']?$")
#: Parts of long identifiers that are public by nature.
_HARMLESS = ("http", "www", "example", "version", "isbn", "doi", "sha256", "md5", "commit", "uuid")
LABELERS = 4


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of pattern matches, leftmost and non-overlapping per kind.

    Takes time in proportion to the text, however long its runs of letters or
    digits are.
    """
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            spans.append((start, free, 0))
        at = text.find("@", free)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
                spans.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), 2))
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _named_values(text: str) -> list[tuple[int, int]]:
    """Values that follow the name of a credential, as in ``password: ...``."""
    out, free = [], 0
    for m in _SEPARATOR.finditer(text):
        at = m.end()
        if at > free and _NAMED.search(text[max(0, at - 17) : at - 1]) and (value := _VALUE.match(text, at)):
            start, free = value.span(value.lastindex)
            end = free if value.lastindex < 3 else start + len(value[3].rstrip(".,;:)]}"))
            if end - start >= 4:
                out.append((start, end))
    return out


def _grouped_ibans(text: str) -> list[tuple[int, int]]:
    """IBANs printed in groups, without a word after them that only looks like a group."""
    out = []
    for m in _GROUPED_IBAN.finditer(text):
        own = m[0]
        for size in (len(own), *(k for k in range(len(own) - 1, 13, -1) if own[k].isspace())):
            plain = "".join(own[:size].split())
            if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                own = own[:size]
                break
        out.append((m.start(), m.start() + len(own)))
    return out


def _apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that overlap none of those taken, which are in order of their start."""
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    return [(a, b) for a, b in spans if reach[bisect_left(starts, b)] <= a]


def candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, tuple[int, ...]]]:
    """Other spans that may be private, each with its kind and the labelers' votes.

    These are values that follow the name of a credential, IBANs in groups, and
    unbroken runs that hold a known form or at least four digits.  ``taken``
    holds spans that are reported anyway, by start.  Votes are 1 for private, -1
    for harmless and 0 for no opinion.
    """
    runs = [
        m.span() for m in _CANDIDATE.finditer(text) if sum(map(str.isdigit, m[0])) >= 4 or _KNOWN_FORM.fullmatch(m[0]) or _TOKEN.search(m[0])
    ]
    spans: list[tuple[int, int]] = []
    for proposed in (_named_values(text), _grouped_ibans(text), runs):
        if proposed:
            spans += _apart(proposed, sorted([*((a, b) for a, b, _ in taken), *spans]))
    out = []
    for start, end in sorted(spans):
        own, before = "".join(text[start:end].split()), text[max(0, start - 24) : start]
        digits, cue, plain = sum(map(str.isdigit, own)), _CUE.search(before), own.lower()
        known = _KNOWN_FORM.fullmatch(own) or _TOKEN.search(own) or _PASSWORD.search(before)
        switches = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:]))
        out.append(
            (
                start,
                end,
                (
                    KINDS.index("account" if digits == len(own) or _IBAN.fullmatch(own) else "secret"),
                    1 if known else 0,
                    -1 if any(word in plain or word in before.lower() for word in _HARMLESS) else 0,
                    1 if cue else 0 if _ASSIGNED.search(before) else -1,
                    1 if len(own) >= 16 and switches >= 4 else -1 if switches <= 1 and not known else 0,
                ),
            )
        )
    return out


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights over the kind and the votes of a candidate."""

    weights: np.ndarray

    @staticmethod
    def features(patterns: np.ndarray) -> np.ndarray:
        votes = patterns[:, 1:, None] == np.array([-1, 1])
        kind = patterns[:, :1] == len(BASE_KINDS)
        return np.hstack([np.ones((len(patterns), 1)), kind, votes.reshape(len(patterns), -1)]).astype(float)

    def private(self, patterns: list[tuple[int, ...]]) -> np.ndarray:
        return self.features(np.array(patterns)) @ self.weights > 0


def labeler_posteriors(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern means private data, by expectation-maximisation.

    Each labeler has its own chance of each vote for private and for harmless
    spans.  The start is the majority of the votes; ``n`` counts the spans of
    each pattern.
    """
    private = 1 / (1 + np.exp(-2.0 * votes.sum(1)))
    for _ in range(rounds):
        share = np.clip((private @ n + 1) / (n.sum() + 2), 1e-6, 1 - 1e-6)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for k in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                own = votes[:, k] == vote
                chance = [(side @ (n * own) + 1) / (side @ n + 3) for side in (private, 1 - private)]
                odds += own * np.log(chance[0] / chance[1])
        private = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return private


def train_span_classifier(patterns: list[tuple[int, ...]], n: list[int]) -> SpanClassifier:
    """Fit the classifier to the posteriors of all vote patterns by Newton's method."""
    if not patterns:
        return SpanClassifier(np.array([-1.0, *np.zeros(1 + 2 * LABELERS)]))
    votes, weight = np.array(patterns), np.array(n, float)
    target = labeler_posteriors(votes[:, 1:], weight)
    x, weight = SpanClassifier.features(votes), weight / weight.sum()
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - target)) + 1e-3 * w
        w = w - np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), slope)
    return SpanClassifier(w)


def fit_span_classifier(documents: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Count the vote patterns of all candidates and train the classifier on them.

    At most two kinds times three votes to the power of the number of labelers
    distinct patterns exist, so the counts that reach the driver are bounded.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    total.update(votes for _, _, votes in candidates(text, base_spans(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(list, total), pa.list_(pa.int32())), pa.array(total.values(), pa.int64())], ["votes", "n"]
        )

    found = documents.select(F.col(text_column).cast("string").alias("text")).mapInArrow(counted, "votes array<int>, n long")
    rows = found.groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    return train_span_classifier([tuple(r.votes) for r in rows], [r.n for r in rows])


def private_spans(text: str, classifier: SpanClassifier) -> list[tuple[int, int, int]]:
    """All spans to report, by start and then kind."""
    spans = base_spans(text)
    if more := candidates(text, spans):
        chosen = classifier.private([votes for _, _, votes in more])
        spans += [(a, b, votes[0]) for (a, b, votes), yes in zip(more, chosen, strict=True) if yes]
        spans.sort(key=lambda s: (s[0], s[2]))
    return spans


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_private_data(documents: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """Replace each span that ``find_private_data`` reports by its kind, as in ``[EMAIL]``.

    All rows and all other columns are returned as they are.  Null and empty
    texts stay so, long ones are searched whole, and repeated rows are treated alike.
    """
    place = documents.columns.index(text_column)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redacted(t, private_spans(t, classifier)) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, text_column, pa.array(texts, batch.column(place).type))

    return documents.mapInArrow(cleaned, documents.schema)


def find_private_data(documents: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """Add ``spans`` to each row.

    ``spans`` lists ``(start, end, kind)`` in code points, end exclusive, by
    start and then kind.  Whole texts are searched; a null or empty text has no
    spans.  Other columns are passed on, but an existing
    ``spans`` column is replaced.  Repeated rows are treated alike.
    """
    rows = documents.select(*(c for c in documents.columns if c.lower() != "spans"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, spans array<struct<start:int,end:int,kind:string>>"
    names = [*rows.columns, "spans"]
    place = [c.lower() for c in names].index(text_column.lower())
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [private_spans(text or "", classifier) for text in batch.column(place).to_pylist()]
            named = [[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in own] for own in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, span_type)], names)

    return rows.mapInArrow(searched, schema)
