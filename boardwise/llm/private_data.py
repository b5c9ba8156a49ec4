"""Personal data and secrets in texts: exact formats, plus candidates chosen by boosted trees.

Four formats are always reported: e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. So are plain credential forms, such as a value assigned to
``password``, where no exact format overlaps them. Other writings, such as a phone number without its
country code, come from generators that propose generous, overlapping spans. Boosted
trees score each by its format and context. They learn from the corpus itself: each
confirmed span is an example, as it stands and rewritten the way people write it otherwise
(without country code, with "(at)", with points). A lookalike in its place, such as a date,
a price, an order number or a checksum, is a counterexample. A span is taken where its
score passes the threshold that kept the wanted precision on examples the trees had not seen.

The time for a text grows in proportion to its length and the spans in it, also where one
text is a list of contacts of many megabytes. Repeated texts get equal spans.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from boardwise.llm import boosted_trees
from boardwise.llm.stored import stored

KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Plain credential forms: an access key id, and a value assigned to a telling name.
_CREDENTIAL = re.compile(
    r"AKIA[A-Z0-9]{16}|(?:password|passwd|secret|token|api_key)\s?[=:]\s?[\"']?[^\s\"']{7,}[^\s\"'.,;:)\]}>]", re.I)

_DATE = r"(?:[0-9]{4}[-./][0-9]{1,2}[-./][0-9]{1,2}|[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{4})(?![0-9])"

#: High-recall generators by kind.
_PROPOSALS = (
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]+(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]+)+")),
    ("phone", re.compile(r"(?<![\w.+])(?!" + _DATE + r")[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![\w])")),
    ("card", re.compile(r"(?<![\w.+])[0-9](?:[ .-]?[0-9]){12,18}(?!\w)")),
    ("secret", re.compile(r"(?:(?<!\w)\w{3,20}\s?[=:]\s?[\"']?)?(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}")),
    ("secret", _CREDENTIAL),
)
_SEED = re.compile(r"[0-9@=:]|[(\[]at[)\]]|[Aa][Kk][Ii][Aa]")
_CUES = re.compile(r"mail|tel|phone|call|fax|mobile|card|visa|pass|pwd|auth|cred|token|key|secret|login|user", re.I)


@dataclass
class Selector:
    """The trees, and for each kind the score from which a candidate is taken."""

    trees: boosted_trees.Trees
    thresholds: dict[str, float]


def _lines(text: str) -> Iterator[tuple[int, str]]:
    """The lines that can hold private data, with their places; no format spans lines."""
    at = 0
    for line in text.split("\n"):
        if _SEED.search(line):
            yield at, line
        at += len(line) + 1


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each exact format: leftmost matches that do not overlap within a kind."""
    found = []
    for at, line in _lines(text):
        found += [(at + s, k, at + e) for s, k, e in _exact_in_line(line)]
    return sorted(found)


def _exact_in_line(text: str) -> list[tuple[int, int, int]]:
    found = []
    at = text.find("@")
    done = 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = [int(c) for c in m.group() if c.isdigit()]
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def luhn(digits: list[int]) -> bool:
    """Whether the check digit of a card number is right."""
    return (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0


def _proposed(text: str) -> list[tuple[int, int, int]]:
    return [(at + m.start(), KINDS.index(kind), at + m.end())
            for at, line in _lines(text) for kind, form in _PROPOSALS for m in form.finditer(line)]


def _features(text: str, start: int, kind: int, end: int) -> list[float]:
    span, before = text[start:end], text[max(0, start - 24):start]
    digits = [int(c) for c in span if c.isdigit() and c.isascii()]
    groups = re.findall(r"[0-9]+", span)
    letters = sum(c.isalpha() for c in span)
    return [
        float(kind), float(len(span)), float(len(digits)), letters / len(span), sum(c.isupper() for c in span) / len(span),
        float(len(groups)), float(max(map(len, groups), default=0)), float(min(map(len, groups), default=0)),
        float(span[0] == "+"), float("(" in span), float(span.count(" ")), float(span.count("-")), float(span.count(".")),
        float("@" in span), float("=" in span or ":" in span), float(len(set(span)) / len(span)),
        float(bool(_CUES.search(before))), float(bool(_CUES.search(span))), float(before[-1:].isspace() or not before),
        float(len(digits) > 12 and luhn(digits)),
    ]


def fit_selector(docs: DataFrame, text_col: str = "text", precision: float = 0.98) -> Selector:
    """Learn which candidates to take, from all examples of the corpus.

    Candidates with equal features are one example that counts as often as they occur. Thresholds
    come from all examples too: these are dealt into folds, and each is judged by trees that haven't seen its fold.
    Only kinds of very few examples are judged by the final trees. A kind without confirmed examples gets no threshold, so none of its candidates is taken.
    """
    @arrow_udf("array<array<double>>")
    def examples(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([_examples(t or "") for t in batch.to_pylist()], pa.list_(pa.list_(pa.float64())))

    width = len(_features("0", 0, 0, 1))
    found = stored(docs.select(F.explode(examples(F.col(text_col))).alias("row")).groupBy("row").agg(F.count("*").alias("n")), "examples")
    rows = found.select((F.col("row")[0] == 1).alias("label"), F.slice("row", 2, width).alias("features"), "n")
    if rows.isEmpty():
        return Selector(boosted_trees.Trees(0.0, []), {})
    table = boosted_trees.binned(rows, width)
    judges, trees = boosted_trees.fit(table)
    scores = boosted_trees.unseen_scores(table, judges, trees).toPandas()
    thresholds = {}
    for number, kind in enumerate(KINDS):
        own = scores[scores["kind"] == number].sort_values("score", ascending=False)
        right = own["right"].cumsum().to_numpy() / own["n"].cumsum().to_numpy()
        falling = np.append(own["score"].to_numpy(), 0.0)
        if good := np.flatnonzero(right >= precision).tolist():
            thresholds[kind] = max(0.5, float(falling[good[-1]] + falling[good[-1] + 1]) / 2)  # half way to the first that is left out
    return Selector(boosted_trees.with_values(trees, table.cuts), thresholds)


def _rewritten(kind: str, span: str) -> list[str]:
    """Other ways to write a confirmed span, none of which the exact formats take."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        name, domain = span.rsplit("@", 1)
        return [f"{name} (at) {domain}", f"{name}[at]{domain}", f"{name} @ {domain}", f"{name} (at) {domain.replace('.', ' (dot) ')}"]
    if kind == "phone":
        own = digits[-10:]
        return [f"({own[:3]}) {own[3:6]}-{own[6:]}", f"{own[:3]}-{own[3:6]}-{own[6:]}", f"{own[:3]}.{own[3:6]}.{own[6:]}",
                f"0{own[:3]} {own[3:]}", f"00{digits[:-10]} {own[:3]} {own[3:6]} {own[6:]}"]
    if kind == "card":
        return [".".join(re.findall("[0-9]{1,4}", digits))]
    if kind == "secret":
        value = re.split("[=:]", span)[-1].strip(" \"'")
        return [f"pwd={value}", f"auth: {value}", f"credential = {value}"]
    return []


def _lookalikes(kind: str, span: str) -> list[str]:
    """What isn't private but could be taken for the span, made from its own characters."""
    d = re.sub("[^0-9]", "", span).ljust(12, "7")
    if kind == "email":
        return [f"{d[0]} @ {d[1]}.{d[2:4]}", f"{d[:2]} @ {d[2:4]}.{d[4:6]}"]
    if kind == "phone":
        return [f"{d[0]} {d[1:4]} {d[4:7]}.{d[7:9]}", f"{d[:8]}", f"978-{d[0]}-{d[1:3]}-{d[3:9]}-{d[9]}", f"19{d[:2]}-20{d[2:4]}",
                f"20{d[:2]}0{d[2]}1{d[3]}", f"{d[:2]}.{d[2]}.{d[3:7]}.{d[7]}", f"1{d[0]}:{d[1:3]} 20{d[3:5]}-0{d[5]}-1{d[6]}"]
    if kind == "card":
        wrong = d[:-1] + str((int(d[-1]) + 5) % 10)
        return [wrong, ".".join(re.findall("[0-9]{1,4}", wrong))]
    if kind == "secret":
        value = re.split("[=:]", span)[-1].strip(" \"'")
        return [f"commit: {value}", f"sha256={value}", value]
    return []


def _examples(text: str) -> list[list[float]]:
    """Feature vectors of the examples in a text, each after its label.

    Each confirmed span gives one rewriting and one lookalike, which a checksum of the span
    chooses. Candidates for a phone number or address that nothing confirms may be either, so they
    are left out; a card number with a wrong check digit and a string without a telling name are counterexamples.
    """
    sure: list[list[tuple[int, int]]] = [[] for _ in KINDS]
    for s, k, e in exact_spans(text):
        sure[k].append((s, e))
    secret = KINDS.index("secret")
    sure[secret] = [(at + m.start(), at + m.end()) for at, line in _lines(text) for m in _CREDENTIAL.finditer(line)]
    others = _Cover([span for k, spans in enumerate(sure) if KINDS[k] != "phone" for span in spans])
    rows = []
    for s, k, e in _proposed(text):
        near = bisect_right(sure[k], (s + 1, len(text)))
        right = any(a <= s + 1 and e <= b + 1 and 2 * (e - s) > b - a for a, b in sure[k][max(0, near - 2):near])
        if right or KINDS[k] in ("card", "secret") or others.meets(s, e):
            rows.append([float(right), *_features(text, s, k, e)])
    for k, spans in enumerate(sure):
        for s, e in spans:
            before, after, choice = text[max(0, s - 24):s], text[e:e + 1], zlib.crc32(text[s:e].encode("utf-8", "replace"))
            for label, forms in ((1.0, _rewritten(KINDS[k], text[s:e])), (0.0, _lookalikes(KINDS[k], text[s:e]))):
                if forms:
                    form = forms[choice % len(forms)]
                    made, a, b = before + form + after, len(before), len(before) + len(form)
                    rows += [[label, *_features(made, *c)] for c in _proposed(made)
                             if c[1] == k and a <= c[0] and c[2] <= b and (not label or 2 * (c[2] - c[0]) > b - a)]
    return rows


class _Cover:
    """Stretches of a text, joined where they overlap, to look up whether a span meets one."""

    def __init__(self, spans: list[tuple[int, int]]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        first = bisect_right(self.ends, start)
        return first < len(self.starts) and self.starts[first] < end

    def add(self, start: int, end: int) -> None:
        """Add a stretch that meets no other."""
        place = bisect_left(self.starts, start)
        self.starts.insert(place, start)
        self.ends.insert(place, end)


def _spans(text: str, selector: Selector) -> list[tuple[int, int, int, bool]]:
    """All spans as (start, kind number, end, exact), by start and kind; added ones overlap no others."""
    taken = [(s, k, e, True) for s, k, e in exact_spans(text)]
    cover = _Cover([(s, e) for s, _, e, _ in taken])
    candidates = [c for c in _proposed(text) if not cover.meets(c[0], c[2])]
    if candidates:
        scores = selector.trees.probability(np.array([_features(text, *c) for c in candidates]))
        scores[[KINDS[k] == "secret" and bool(_CREDENTIAL.fullmatch(text, s, e)) for s, k, e in candidates]] = 2.0
        for score, (s, k, e) in sorted(zip(scores.tolist(), candidates), key=lambda x: (-x[0], x[1][0], -x[1][2])):
            if score >= selector.thresholds.get(KINDS[k], 2.0) and not cover.meets(s, e):
                cover.add(s, e)
                taken.append((s, k, e, False))
    return sorted(taken)


def private_spans(selector: Selector, text: Column) -> Column:
    """Every span of private data: ``array<struct<kind string, start int, end int, exact boolean>>``.

    Positions count characters (code points), the end is exclusive, and spans are in
    order of start and kind. A null text has none.
    """
    kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "exact": pa.bool_()})

    @arrow_udf("array<struct<kind: string, start: int, end: int, exact: boolean>>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e, "exact": x} for s, k, e, x in _spans(t or "", selector)]
                            for t in batch.to_pylist()], pa.list_(kind))

    return find(text)


def redact_text(selector: Selector, text: Column) -> Column:
    """The text with each span of private data replaced by its kind in brackets. A null text stays null."""
    @arrow_udf("string")
    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([t and _redacted(t, selector) for t in batch.to_pylist()], pa.string())

    return redact(text)


def _redacted(text: str, selector: Selector) -> str:
    parts, at = [], 0
    for start, kind, end, _ in _spans(text, selector):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
