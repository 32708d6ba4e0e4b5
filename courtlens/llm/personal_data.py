"""Personal data in texts: fixed patterns, and learned judgement of what they miss.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers that are written
as they should be.  People also write `ann at example dot org`, a number without its plus sign or
`192[.]168[.]7[.]20`, so loose generators propose further, overlapping spans.  Boosted decision trees judge
each by its format and the words around it; only scores above a threshold, set for each kind for few false
alarms on rows held back from training, add a span.  The trees learn from made-up phrases, as no labelled text is at hand.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# The strict patterns.  A match can only start where a run of digits does, which spares long runs.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost spans of each kind that do not overlap; matches that fail a check are dropped."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found["email"].append((start, free))
        at = text.find("@", max(at + 1, free))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found["ip"].append(match.span())
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found["card"].append(match.span())
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_digits(match[0])) <= 15:
                found["phone"].append(match.span())
    return found


# Loose generators, which may overlap one another and the strict spans.
_GENERATORS = {
    "email": re.compile(r"(?<!\w)[\w.+-]{1,64}\s?(?:\(at\)|\[at\]|\{at\}|\sat\s|@)\s?[\w-]{1,63}(?:\s?(?:\(dot\)|\[dot\]|\{dot\}|\sdot\s|\.)\s?[\w-]{2,24}){1,4}(?!\w)", re.I),
    "ip": re.compile(r"(?<![\w.:])(?:[0-9]{1,3}(?:\s?(?:[\[({](?:\.|dot)[\])}]|\sdot\s|\.)\s?[0-9]{1,3}){3}|[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:]|\.[0-9])", re.I),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./_-]{0,3}[0-9]{4}){3}(?![\w.]?[0-9])"),
    "phone": re.compile(r"(?<![\w.+])(?:\(?[0-9]{2,5}\)?)(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?!\w)"),
}
_HINTS = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|kontakt|correo|courriel|escriba)\b", re.I),
    "ip": re.compile(r"\b(?:ip|ipv[46]|host|server|ping|client|login|logged|address|adresse)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|ring|whatsapp|telefon|anruf|t[ée]l[ée]phone|tel[ée]fono|llame|appelez)\b", re.I),
}
_OTHER = re.compile(r"\b(?:order|invoice|version|isbn|page|pages|score|date|article|section|total|price|id|no|nr|ref|part|lot|room|year|years)\b", re.I)
_CONTEXT = 40  # characters before and after a span
_GROUPED = re.compile(r"[0-9]{2}[ )._/-]")
_AT = re.compile(r"@|[\s(\[{]at[\s)\]}]", re.I)  # in every e-mail address that its generator can find
_SPACED_IP = re.compile(r"[0-9]\s?(?:[\[({](?:\.|dot)|\sdot\s|\.\s?[0-9]|\s\.)|:[0-9a-f]{0,4}:", re.I)  # in every IP address that its generator can find
_ENDING = re.compile(r"(?:\.|dot[\s)\]}]\s?)(?:com|org|net|edu|gov|info|biz|io|dev|app|co|eu|uk|us|ca|au|nz|de|at|ch|fr|es|it|nl|be|pt|pl|se|no|dk|fi|ie|in|jp|cn|br|mx|ar|ru)$", re.I)
_SENTENCE = re.compile(r"\.\s")
# Words that come before "at" and a web site or place rather than name a mailbox, and articles after it.
_PROSE = re.compile(r"""(?:look(?:s|ed|ing)?|see|seen|read|more|visit|find|found|us|me|him|her|them|it|is|are|was|were|be|been|am|meet|met|here|there|online|live
    |available|hosted|published|posted|shop|buy|sold|works?|worked|working|and|or|out|up|now|not|only|also|site|page|website|blog|news|details|information)
    \s+at\s|\S+\s+at\s+(?:the|an?|this|that|my|our|your)\s""", re.X | re.I)


def propose(text: str) -> Iterator[tuple[str, Span]]:
    # Cheap tests first: most texts have neither grouped digits nor anything like an address.
    hints = {"email": _AT, "ip": _SPACED_IP, "card": _GROUPED, "phone": _GROUPED}
    found = {hint: hint.search(text) for hint in set(hints.values())}
    for kind, pattern in _GENERATORS.items():
        if found[hints[kind]]:
            for match in pattern.finditer(text):
                # The next sentence can look like more of the address.
                end = _SENTENCE.search(match[0]) if kind == "email" else None
                if end and pattern.fullmatch(text, match.start(), match.start() + end.start()):
                    yield kind, (match.start(), match.start() + end.start())
                yield kind, match.span()


def _is_address(own: str) -> bool:
    """Whether a span, without spaces, brackets and spelt-out dots, is an IP address."""
    plain = own if ":" in own else ".".join(str(int(part)) for part in re.findall(r"[0-9]+", own))
    try:
        ipaddress.ip_address(plain)
    except ValueError:
        return False
    return True


def describe(text: str, kind: str, span: Span) -> list[float]:
    """Format and context of a proposed span, as numbers."""
    own, before, after = text[span[0]:span[1]], text[max(0, span[0] - _CONTEXT):span[0]], text[span[1]:span[1] + _CONTEXT // 2]
    digits = _digits(own)
    groups = re.findall(r"[0-9]+", own)
    return [KINDS.index(kind), len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            len(set(own) & set("./-( _")), own.count("."), own.count("/"), own.count("("), float(digits[:1] == "0"),
            float(len(digits) >= 12 and luhn(digits)), len(re.findall(r"[\[({](?:at|dot)[\])}]", own, re.I)), len(re.findall(r"\sdot\s", own, re.I)),
            float(bool(_HINTS[kind].search(before))), float(bool(_HINTS[kind].search(after))), float(bool(_OTHER.search(before))),
            float(bool(re.search(r"[$€£#%=]\s?$", before))), float(bool(re.match(r"\s?[$€£%]", after))),
            float("@" in own), float(bool(_ENDING.search(own)) and own[-2:] != own[-2:].capitalize()), float(bool(_SENTENCE.search(own))), float(bool(_PROSE.match(own))),
            float(kind == "ip" and _is_address(own)), own.count(":"), len(re.findall(r"[\[({]\.[\])}]", own))]


class BoostedTrees:
    """Shallow trees fitted one after another to what the sum of those before gets wrong (log loss)."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3):
        self.trees, self.depth, self.rate, self.start = trees, depth, rate, 0.0
        self.grown: list[list[tuple[int, float]]] = []
        self.leaves: list[np.ndarray] = []

    def _leaf_of(self, x: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
        leaf = np.zeros(len(x), np.int64)
        for feature, cut in splits:  # all nodes of a level share one split
            leaf = 2 * leaf + (x[:, feature] > cut)
        return leaf

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1]))]
        sides = np.array([x[:, f] > c for f, c in cuts])
        share = y.mean()
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(y), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            slope, curve = y - chance, chance * (1 - chance)
            leaf, splits = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                gains = []
                for side in sides:
                    own = 2 * leaf + side
                    gains.append((np.bincount(own, slope, 2 ** (level + 1)) ** 2 / (np.bincount(own, curve, 2 ** (level + 1)) + 1)).sum())
                best = int(np.argmax(gains))
                splits.append(cuts[best])
                leaf = 2 * leaf + sides[best]
            values = self.rate * np.bincount(leaf, slope, 2 ** self.depth) / (np.bincount(leaf, curve, 2 ** self.depth) + 1)
            self.grown.append(splits)
            self.leaves.append(values)
            total += values[leaf]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        total = self.start + sum(leaves[self._leaf_of(x, splits)] for splits, leaves in zip(self.grown, self.leaves))
        return 1 / (1 + np.exp(-total))


def example_phrases(count: int, seed: int) -> list[tuple[str, str, Span, int]]:
    """Made-up phrases, each with a proposed span and whether it is personal data."""
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]
    number = lambda size: "".join(map(str, random.integers(0, 10, size)))
    word = lambda: "".join(pick("abdeghiklmnoprstuvwz") for _ in range(random.integers(3, 9)))

    def card() -> str:
        digits = pick("3456") + number(14)
        return digits + next(d for d in "0123456789" if luhn(digits + d))

    def fours(digits: str, mark: str) -> str:
        return mark.join(digits[i:i + 4] for i in range(0, 16, 4))

    ending = lambda: pick(["com", "org", "net", "de", "fr", "es", "co.uk", "info"])
    prose = lambda: pick(["look", "see us", "read more", "it is", "available", "we met", "found", "online"])
    addresses = [lambda: f"{word()}{pick([' at ', '(at)', ' (at) ', '[at]'])}{word()}{pick([' dot ', '(dot)', '[dot]'])}{ending()}",
                 lambda: f"{word()}{pick([' at ', ' @ ', '@ ', ' @', '(at)', ' [at] '])}{word()}.{ending()}"]
    no_addresses = [lambda: f"{word()} at {word()}.{pick([' ', ' ', ''])}{pick([word().capitalize(), 'It', 'In', 'At', 'No', 'Be'])}",
                    lambda: f"{prose()} at {word()}{pick(['.', ' dot '])}{ending()}",
                    lambda: f"{word()} at {pick(['the', 'a', 'this', 'my'])} dot {ending()}",
                    lambda: f"{pick([word(), number(2)])} {pick(['@', 'at'])} {number(pick([1, 2]))}.{number(2)}"]
    part = lambda: str(random.integers(0, 256))
    hexes = lambda count: ":".join(f"{random.integers(4096, 65536):x}" for _ in range(count))
    split = lambda parts, mark: mark.join(parts)
    addresses_v4 = lambda: split([pick(["10", "172", "192", "81", "203"]), part(), part(), part()], pick(["[.]", "(.)", " dot ", "[dot]", "(dot)", " . "]))
    addresses_v6 = lambda: pick([hexes(8), f"{hexes(4)}::{number(1)}", f"2001:db8:{hexes(2)}::{hexes(1)}", f"fe80::{hexes(4)}"])
    no_ips = [lambda: f"{number(2)}:{number(2)}:{number(2)}", lambda: ":".join(f"{random.integers(16, 256):x}" for _ in range(6)), lambda: "::",
              lambda: f"{pick(['abc', 'add', 'bad', 'cafe', 'dead'])}::{pick(['abc', 'add', 'fade', 'beef'])}", lambda: f"{number(1)}:{number(1)}:{number(1)}",
              lambda: split([number(1), number(1), number(2), number(1)], pick([". ", " . "])), lambda: split(["9" + number(2) for _ in range(4)], pick(["[.]", " dot "]))]
    cases = {
        1: [lambda: (pick(["mail ", "contact ", "write to ", ""]), pick(addresses)()),
            lambda: (pick(["card ", "visa ", "credit card ", "pay with ", ""]), fours(card(), pick([".", "/", " - ", "  ", "_"]))),
            lambda: (pick(["call ", "phone: ", "tel. ", "mobile ", "fax "]), f"({number(3)}) {number(3)}-{number(4)}"),
            lambda: (pick(["call ", "phone ", "tel ", "Telefon ", "cell: "]), f"0{number(pick([2, 3]))}{pick([' ', '/', '-'])}{number(3)} {number(4)}"),
            lambda: (pick(["ip ", "host ", "server ", "from ", "ping ", ""]), pick([addresses_v4, addresses_v6])())],
        0: [lambda: (pick(["look ", "we met ", "it was ", "mail ", ""]), pick(no_addresses)()),
            lambda: (pick(["order ", "id ", "ref ", "total ", ""]), fours(number(16), pick([" ", "-", "", ".", "/"]))),
            lambda: (pick(["on ", "date ", "since ", ""]), f"{number(2)}{(mark := pick('./-'))}{number(2)}{mark}{number(4)}"),
            lambda: (pick(["pages ", "years ", "from ", "version ", "score ", ""]), f"{number(pick([2, 3, 4]))}{pick([' ', '-', '.', '/'])}{number(pick([2, 3, 4]))}"),
            lambda: (pick(["isbn ", "no ", "part ", "lot ", "# ", "$ ", ""]), f"{number(3)}-{number(pick([2, 3]))}-{number(4)}"),
            lambda: (pick(["at ", "version ", "score ", "section ", "mac ", ""]), pick(no_ips)())],
    }
    rows = []
    while len(rows) < count:
        label = len(rows) % 2
        lead, own = pick(cases[label])()
        text = f"{' '.join(word() for _ in range(random.integers(1, 6)))} {lead}{own} {' '.join(word() for _ in range(random.integers(0, 4)))}"
        start = text.index(own)
        spans = [(kind, span) for kind, span in propose(text) if span[0] < start + len(own) and span[1] > start]
        rows += [(text, kind, span, label) for kind, span in spans[:1]]
        if not spans and not label:
            rows.append((text, "phone", (start, start + len(own)), 0))
    return rows


Judge = tuple[BoostedTrees, dict[str, float]]  # with a threshold for each kind


@cache
def trained_judge(examples: int = 8000, false_alarms: float = 0.002) -> Judge:
    """Trees, and for each kind the score above which at most ``false_alarms`` of its held-back wrong spans lie."""
    phrases = example_phrases(examples, 3)
    described = [(describe(text, kind, span), label) for text, kind, span, label in phrases]
    x, y = np.array([d for d, _ in described], float), np.array([label for _, label in described], float)
    train = np.arange(len(y)) % 4 > 0
    trees = BoostedTrees().fit(x[train], y[train])
    scores, kinds = trees.score(x), np.array([kind for _, kind, _, _ in phrases])
    wrong = {kind: scores[~train & (y == 0) & (kinds == kind)] for kind in KINDS}
    return trees, {kind: max(0.9, float(np.quantile(own, 1 - false_alarms))) for kind, own in wrong.items()}


def find_spans(text: str, judge: Judge) -> dict[str, tuple[list[Span], list[Span]]]:
    """Per kind the strict spans, and all spans: added ones overlap neither those nor one another."""
    strict = strict_spans(text)
    added: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    proposed = list(propose(text))
    if proposed:
        trees, thresholds = judge
        taken = sorted(span for spans in strict.values() for span in spans)
        scores = trees.score(np.array([describe(text, kind, span) for kind, span in proposed], float))
        good = sorted((-s, span, kind) for s, (kind, span) in zip(scores.tolist(), proposed) if s > thresholds[kind])
        for _, span, kind in good:
            if all(span[1] <= start or span[0] >= end for start, end in taken):
                taken.append(span)
                added[kind].append(span)
    return {kind: (strict[kind], sorted(strict[kind] + added[kind])) for kind in KINDS}


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``strict`` and ``spans`` for every text: arrays of (kind, start, end) in code points, by
    kind and then by start.  NULL texts count as empty."""
    ship_package(docs.sparkSession)
    trained_judge.cache_clear()
    judge = trained_judge()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, spans = [], []
            for own in batch.column(1).to_pylist():
                found = find_spans(own or "", judge)
                strict.append([{"kind": k, "start": s, "end": e} for k, (base, _) in found.items() for s, e in base])
                spans.append([{"kind": k, "start": s, "end": e} for k, (_, every) in found.items() for s, e in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, _SPANS), pa.array(spans, _SPANS)], [key, "strict", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(key, text).mapInArrow(find, f"`{key}` {docs.schema[key].dataType.simpleString()}, strict {kind}, spans {kind}")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; columns stay as they are."""
    ship_package(docs.sparkSession)
    judge = trained_judge()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = [None if own is None else redacted(own, judge) for own in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def redacted(text: str, judge: Judge) -> str:
    spans = sorted((start, end, kind) for kind, (_, every) in find_spans(text, judge).items() for start, end in every)
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def span_list(spans: str):
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
