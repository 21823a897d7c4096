"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

Addresses, IP addresses, card and phone numbers in their plain formats are
always reported. Beyond them, generators with high recall propose any span that
could identify someone or give access (long numbers, keys, odd addresses), and
boosted trees decide from a span's format and the words before it. The trees
learn from spans written for training; the threshold is set on spans that were
held out, so that few harmless ones pass.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans in the fixed formats, in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone")
#: Kinds that the trees add.
ADDED = ("secret", "number", "contact")
#: Share of harmless candidates that may pass the threshold.
FALSE_ALARMS = 0.002

# Possessive repeats take a run of characters whole, so long runs are read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    turned = [int(d) for d in reversed(digits)]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(turned)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Spans in the fixed formats, by start and then kind: (start, kind, end)."""
    out: list[Span] = []
    if "@" in text:
        out += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                out.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


# Candidates beyond the fixed formats: keys and tokens, long numbers, odd addresses.
_KEY = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+=*+")
_NUMBER = re.compile(r"[0-9](?:[\x20().-]?[0-9]){6,}+")
_CONTACT = re.compile(r"[\w.%+-]++((?:@|\x20?[\[(]at[\])]\x20?)[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)*+)?")

#: Words before a span that speak for a secret, for a person, or for something harmless.
CUES = (
    ("token", "key", "secret", "passw", "auth", "bearer", "credential", "login"),
    ("card", "account", "iban", "ssn", "passport", "phone", "tel", "mobile", "call", "fax", "mail", "contact", "patient"),
    ("version", "page", "isbn", "price", "total", "section", "chapter", "year", "date", "time", "build", "commit",
     "checksum", "hash", "digest", "measured", "value", "row", "size", "population"),
)
#: Characters before a span that are searched for cues.
BEFORE = 32


def candidates(text: str) -> list[Span]:
    """Spans that could be personal data, overlaps included: (start, kind, end)."""
    out: list[Span] = []
    if _DIGIT.search(text):
        for m in _KEY.finditer(text):
            if _DIGIT.search(m[0]) and not m[0].isdigit():
                out.append((m.start(), 0, m.end()))
        out += [(m.start(), 1, m.end()) for m in _NUMBER.finditer(text)]
    if "@" in text or "at)" in text or "at]" in text:
        out += [(m.start(), 2, m.end()) for m in _CONTACT.finditer(text) if m[1]]
    return out


def describe(text: str, span: Span) -> list[float]:
    """What the trees see of a candidate: its format and the words before it."""
    start, kind, end = span
    own, before = text[start:end], text[max(0, start - BEFORE) : start].lower()
    digits = _digits(own)
    groups = re.findall(r"[0-9]+", own)
    letters = sum(c.isalpha() for c in own)
    return [
        kind,
        min(end - start, 200),
        min(len(digits), 100),
        letters / len(own),
        sum(c.isupper() for c in own) / len(own),
        len(set(own)) / min(len(own), 64),
        sum(c in "0123456789abcdefABCDEF" for c in own) / len(own),
        min(len(groups), 50),
        max(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        own.count(".") + own.count("/"),
        own.count("-") + own.count(" "),
        float(before.rstrip().endswith(('"', "'", "=", ":"))),
        float(12 <= len(digits) <= 19 and luhn(digits)),
        *(max((before.rfind(cue) + 1 for cue in cues), default=0) for cues in CUES),
    ]


@dataclass(frozen=True)
class Trees:
    """Boosted trees that ask the same question everywhere on a level, and the threshold of their sum."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    threshold: float = 0.0

    def total(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            out += value[((rows[:, feature] > limit) << np.arange(len(feature))).sum(axis=1)]
        return out


def boost(rows: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3) -> Trees:
    """Fit trees to the gradient of the log loss, one after the other."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)], axis=1)
    total, trees = np.zeros(len(rows)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        leaf, chosen = np.zeros(len(rows), dtype=np.int64), []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for feature in range(rows.shape[1]):
                place = leaf * 34 + bins[:, feature]
                up, down = (
                    np.bincount(place, x, minlength=34 << level).reshape(-1, 34).cumsum(axis=1) for x in (slope, weight)
                )
                gain = (up**2 / (down + 1) + (up[:, -1:] - up) ** 2 / (down[:, -1:] - down + 1)).sum(axis=0)
                at = int(gain[: len(cuts[feature])].argmax())
                best = max(best, (float(gain[at]), feature, at))
            _, feature, at = best
            chosen.append((feature, cuts[feature][at]))
            leaf |= (bins[:, feature] > at).astype(np.int64) << level
        value = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, weight, 1 << depth) + 1)
        total += value[leaf]
        trees.append((*zip(*chosen), value))
    features, limits, values = zip(*trees)
    return Trees(np.array(features), np.array(limits), np.array(values))


def _examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates with labels. All texts, numbers and keys here are made up for training."""
    draw = np.random.default_rng(seed)
    pick = lambda *options: options[draw.integers(len(options))]
    chars = lambda letters, n: "".join(draw.choice(list(letters), n))
    digits = lambda n: chars("0123456789", n)
    word = lambda: chars("abcdefghilmnoprstu", draw.integers(2, 9))
    words = lambda: " ".join(word() for _ in range(draw.integers(1, 6)))

    def personal() -> str:
        key = pick(
            lambda: chars("0123456789abcdef", pick(32, 40, 64)),
            lambda: chars("0123456789ABCDEF", pick(32, 40, 64)),
            lambda: chars("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", draw.integers(20, 60)),
        )()
        return pick(
            lambda: f'{words()} {pick("token", "api_key", "secret", "TOKEN", "password", "auth")} {pick("=", ":")} "{key}',
            lambda: f"{words()} {pick('password', 'passwd', 'key', 'secret')}={chars('0123456789abcdef', draw.integers(12, 24))}",
            lambda: f"{words()} {pick('AKIA', 'ASIA')}{chars('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 16)}",
            lambda: f"{words()} {digits(16)}",
            lambda: f"{words()} {' '.join(digits(4) for _ in range(4))}",
            lambda: f"{words()} {pick('phone', 'tel', 'call', 'mobile', 'fax')} {pick(digits(3) + '-' + digits(3) + '-' + digits(4), '(' + digits(3) + ') ' + digits(3) + '-' + digits(4), '0' + digits(10))}",
            lambda: f"{words()} {pick('ssn', 'passport', 'account', 'patient')} {pick(digits(3) + '-' + digits(2) + '-' + digits(4), digits(9), digits(12))}",
            lambda: f"{words()} {word()}.{word()}{pick(' [at] ', ' (at) ', '[at]')}{word()}{pick(' [dot] ', ' (dot) ', '.')}{pick('com', 'org', 'net')}",
        )()

    def harmless() -> str:
        year = str(draw.integers(1900, 2040))
        return pick(
            lambda: f"{words()} {year}-{digits(2)}-{digits(2)}",
            lambda: f"{words()} {digits(2)}.{digits(2)}.{year}",
            lambda: f"{words()} {pick('version', 'build', 'section')} {'.'.join(digits(pick(1, 2, 3)) for _ in range(5))}",
            lambda: f"{words()} {pick('total', 'price', 'population', 'size', 'measured', 'value', '')} {digits(draw.integers(7, 11))}",
            lambda: f"{words()} {pick('total', 'price', 'row', '')} {digits(3)}.{digits(3)}.{digits(3)}",
            lambda: f"{words()} isbn 978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
            lambda: f"{words()} {' '.join(digits(pick(1, 2)) for _ in range(draw.integers(6, 12)))}",
            lambda: f"{words()} {pick('commit', 'checksum', 'hash', 'digest')} {chars('0123456789abcdef', pick(32, 40, 64))}",
            lambda: f"{words()} {word()}-{word()}-{word()}-{digits(pick(1, 2, 4))}-{word()}",
            lambda: f"{words()} @{word()} {word()}@{digits(2)}",
            lambda: f"{words()} {word()}/{word()}/{word()}/{word()}{digits(2)}",
        )()

    rows, labels = [], []
    for _ in range(count):
        label = int(draw.random() < 0.5)
        text = (personal if label else harmless)()
        for span in candidates(text + pick("", " ", '" ', ". ") + words()):
            rows.append(describe(text + " ", (span[0], span[1], min(span[2], len(text)))) if span[0] < len(text) else None)
            labels.append(label)
    kept = [k for k, row in enumerate(rows) if row]
    return np.array([rows[k] for k in kept], dtype=float), np.array([labels[k] for k in kept], dtype=float)


def train_detector(examples: int = 6000) -> Trees:
    """Fit the trees, and set their threshold on candidates they have not seen."""
    trees = boost(*_examples(examples, 1))
    rows, labels = _examples(examples, 2)
    harmless = trees.total(rows[labels == 0])
    return Trees(trees.feature, trees.limit, trees.value, max(0.0, float(np.quantile(harmless, 1 - FALSE_ALARMS))))


class _Taken:
    """Stretches of a text that spans cover, apart from each other and in order."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in spans:
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def add(self, start: int, end: int) -> bool:
        """Cover a stretch if all of it is free; only the last one that begins before its end can be in the way."""
        at = bisect_left(self.starts, end)
        if at and self.ends[at - 1] > start:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


def find_spans(texts: list[str], trees: Trees) -> list[list[tuple[int, int, str]]]:
    """Personal data in each text: (start, end, kind), by start and kind.

    A candidate is added if it passes and overlaps neither a fixed format nor a better candidate.
    A text may hold any number of spans; the work grows about as their number does.
    """
    plain = [plain_spans(text) for text in texts]
    found = [(k, span) for k, text in enumerate(texts) for span in candidates(text)]
    added: dict[int, list[Span]] = {}
    taken: dict[int, _Taken] = {}
    if found:
        total = trees.total(np.array([describe(texts[k], span) for k, span in found], dtype=float))
        for at in np.argsort(-total, kind="stable"):
            if total[at] <= trees.threshold:
                break
            k, (start, kind, end) = found[at]
            if k not in taken:
                taken[k] = _Taken(plain[k])
            if taken[k].add(start, end):
                added.setdefault(k, []).append((start, kind + len(KINDS), end))
    names = KINDS + ADDED
    return [[(s, e, names[kind]) for s, kind, e in sorted(own + added.get(k, []))] for k, own in enumerate(plain)]


def personal_data(text: Column, trees: Trees) -> Column:
    """The personal data in a text column: an array of (start, end, kind), in characters, end exclusive.

    Kinds are those of KINDS for the fixed formats and of ADDED for the rest. A null text has none.
    """

    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(column: pa.Array) -> pa.Array:
        names = ("start", "end", "kind")
        rows = [[dict(zip(names, span)) for span in own] for own in find_spans([t or "" for t in column.to_pylist()], trees)]
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        return pa.array(rows, pa.list_(kind))

    return spans(text)


def redacted(text: Column, trees: Trees) -> Column:
    """A text column with each piece of personal data replaced by its kind, as in [EMAIL]. A null stays null."""

    @F.arrow_udf("string")
    def cover(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        return pa.array([_cover(t, own) for t, own in zip(texts, find_spans([t or "" for t in texts], trees))], pa.string())

    return cover(text)


def _cover(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
