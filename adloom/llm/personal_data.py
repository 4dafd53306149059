"""Personal data in texts, by weak supervision.

Plain patterns find e-mail and IP addresses, card numbers and international
phone numbers; those always count. Looser patterns find further candidates,
such as national phone numbers and addresses spelled with "(at)". Labelers
(form, gazetteer, context, layout) vote on every candidate or abstain.
Expectation-maximisation estimates from the votes alone how reliable each
labeler is, and its estimates train the classifier that decides on candidates.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm import textblocks as tb
from adloom.session import send_package

KINDS = ("email", "ip", "card", "phone")
MAX_IP_PART, CARD_DIGITS, PHONE_DIGITS = 255, (13, 19), (9, 15)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits: what fails at its start fails further on too.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"(?<![\w+.-])(\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])")
# A whole run of 9 to 15 digits, as in 06 12 34 56 78 or (030) 123-4567; counts only near a word for phones.
_NATIONAL_PHONE = re.compile(r"(?<![\w+./-])(?<![0-9)]\x20)\(?[0-9](\)?[\x20./-]?\(?[0-9]){8,14}"
                             r"(?![\w-]|[:)\x20./]{1,2}[0-9])")
_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+"
                          r"(\x20?(\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}+)+", re.IGNORECASE)
_SPELLED_AT = re.compile(r"[(\[]at[)\]]", re.IGNORECASE)

#: Gazetteers: common top-level domains, and first digits of card issuers.
TOP_DOMAINS = frozenset("com org net edu gov io de fr es uk eu it nl ch at be pl se us ca au jp cn in br ru info biz".split())
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
#: Words shortly before a span that speak for it, by kind, and words that speak against any.
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|mail|contact|write|correo|courriel|kontakt)\b", re.IGNORECASE),
    "ip": re.compile(r"\b(ip|host|server|address|from|login)\b", re.IGNORECASE),
    "card": re.compile(r"\b(card|visa|credit|karte|carte|tarjeta|pay)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(phone|tel|telefon|t[ée]l[ée]phone|tel[ée]fono|call|mobile|fax|contact|telefonnummer|"
                        r"rufnummer|handy|mobil|anrufen|portable|appele[rz]|m[óo]vil|llam[ae]r?)\b", re.IGNORECASE),
}
AGAINST = re.compile(r"\b(isbn|issn|version|section|order|invoice|serial|part|model|page)\b|[v#§$€]\s*\Z", re.IGNORECASE)
CONTEXT_CHARACTERS = 40


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        doubled = digit * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all plain matches, by kind and start."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[end:at]
        start, domain = end + len(local.rstrip(_LOCAL)), _DOMAIN.match(text, at + 1)
        end = at + 1
        if start < at and domain:
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", end)
    spans += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= MAX_IP_PART for p in m[0].split("."))]
    for kind, pattern, (low, high) in ((2, _CARD, CARD_DIGITS), (3, _PHONE, PHONE_DIGITS)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _loose_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates that touch no plain match."""
    found = [(3, *m.span()) for m in _LOOSE_PHONE.finditer(text)]
    found += [(3, *m.span()) for m in _NATIONAL_PHONE.finditer(text)
              if CONTEXT["phone"].search(text, max(0, m.start() - CONTEXT_CHARACTERS), m.start())
              and not any(m.start() < end and start < m.end() for _, start, end in found)]
    if _SPELLED_AT.search(text):
        found += [(0, *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    return [s for s in found if not any(s[1] < end and start < s[2] for _, start, end in base)]


def _form(kind: int, value: str, before: str, after: str) -> int:
    """Does the whole value have the kind's usual form?"""
    if kind == 0:
        return 1 if re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*\.[A-Za-z]{2,}", value) else 0
    if kind == 3:
        return 1 if value[0] in "+(" else 0
    return 1 if kind == 1 or len(_digits(value)) in (15, 16) else -1


def _gazetteer(kind: int, value: str, before: str, after: str) -> int:
    """Is its ending, prefix or range a known one?"""
    if kind == 0:
        return 1 if re.split(r"[^A-Za-z]+", value.rstrip(")] "))[-1].lower() in TOP_DOMAINS else -1
    digits = _digits(value)
    if kind == 1:
        return -1 if digits[0] == "0" or value.startswith(("127.", "255.")) else 1
    if kind == 2:
        return 1 if digits.startswith(CARD_PREFIXES) else -1
    if len(set(digits)) < 3:
        return -1
    if value[0] == "+" or digits[0] not in "01":
        return 1
    # Area codes of the 3-3-4 form never start with 0 or 1; elsewhere 0 leads national numbers.
    return 1 if digits[0] == "0" and not _LOOSE_PHONE.fullmatch(value) else -1


def _context(kind: int, value: str, before: str, after: str) -> int:
    """Do the words before it announce such data, or something else?"""
    return -1 if AGAINST.search(before) else 1 if CONTEXT[KINDS[kind]].search(before) else 0


def _layout(kind: int, value: str, before: str, after: str) -> int:
    """Does it stand by itself, rather than within a longer code or a column of figures?"""
    if re.search(r"[\w./=-]\Z", before) or re.match(r"[\w/=]|[.-]\w", after):
        return -1
    return 0 if re.search(r"[0-9]\s*\Z", before) or re.match(r"\s*[0-9]", after) else 1


LABELERS = (_form, _gazetteer, _context, _layout)


def _pattern(text: str, span: tuple[int, int, int]) -> tuple[int, ...]:
    """Kind, votes, and two features that no labeler sees: start of a line, and length class."""
    kind, start, end = span
    before, after = text[max(0, start - CONTEXT_CHARACTERS): start], text[end: end + 3]
    value = text[start:end]
    votes = [labeler(kind, value[:400], before, after) for labeler in LABELERS]
    return (kind, *votes, int(not before or before[-1] == "\n"), min(len(value) // 8, 3))


@dataclass
class SpanClassifier:
    """Reliabilities of the labelers by kind, and the weights of the final classifier."""

    reliability: np.ndarray
    weights: np.ndarray

    @staticmethod
    def features(patterns: np.ndarray) -> np.ndarray:
        votes = patterns[:, 1:1 + len(LABELERS)]
        kind = patterns[:, :1] == np.arange(len(KINDS))
        size = patterns[:, -1:] == np.arange(4)
        return np.concatenate([votes > 0, votes < 0, kind, patterns[:, -2:-1], size], axis=1).astype(float)

    def accepts(self, pattern: tuple[int, ...]) -> bool:
        return float((self.features(np.array([pattern])) @ self.weights)[0]) > 0


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern is personal data, and (kind, labeler, right on true and on false ones).

    Starts from labelers that are right four times in five, and keeps that
    belief with the weight of 20 votes, so that few candidates can't turn it.
    """
    votes = patterns[:, 1:1 + len(LABELERS)]
    right = np.full((len(KINDS), len(LABELERS), 2), 0.8)
    prior, belief = np.full(len(KINDS), 0.5), np.zeros(len(patterns))
    for _ in range(rounds):
        for kind in range(len(KINDS)):
            of = patterns[:, 0] == kind
            v, n = votes[of], counts[of]
            true = np.log(np.where(v > 0, right[kind, :, 0], 1 - right[kind, :, 0])) * (v != 0)
            false = np.log(np.where(v < 0, right[kind, :, 1], 1 - right[kind, :, 1])) * (v != 0)
            odds = np.log(prior[kind] / (1 - prior[kind])) + true.sum(axis=1) - false.sum(axis=1)
            p = belief[of] = 1 / (1 + np.exp(-odds))
            prior[kind] = (n @ p + 10) / (n.sum() + 20)
            for side, weight in enumerate((n * p, n * (1 - p))):
                agrees = (v > 0) if side == 0 else (v < 0)
                right[kind, :, side] = (weight @ agrees + 16) / (weight @ (v != 0) + 20)
    return belief, right


def fit_classifier(patterns: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    """Logistic regression on the estimated probabilities, weighted by how often each pattern occurs."""
    belief, right = estimate(patterns, counts)
    x = SpanClassifier.features(patterns)
    weights, n = np.zeros(x.shape[1]), counts / max(counts.mean(), 1) if len(counts) else counts
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (belief - p)) - 0.1 * weights
        weights += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return SpanClassifier(right, weights)


def _worth_reading(block: tb.Block) -> np.ndarray:
    """Texts with a digit, an @ or a bracket before "at"; no others hold a candidate."""
    data = block.data
    telling = ((data >= 0x30) & (data <= 0x39)) | (data == 0x40)
    follows = np.zeros(len(data), dtype=bool)
    follows[:-1] = ((data[:-1] == 0x28) | (data[:-1] == 0x5B)) & ((data[1:] | 0x20) == 0x61)
    return np.flatnonzero(block.per_text(telling | follows))


def train(docs: DataFrame) -> SpanClassifier:
    """Learn from the candidates of all rows of ``docs``; the driver gets one count per pattern of votes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for block in tb.text_blocks(batch.column(1)):
                for i in _worth_reading(block):
                    text = batch.column(1)[block.first_row + int(i)].as_py()
                    base = base_spans(text)
                    seen.update(_pattern(text, s) for s in base)
                    seen.update(_pattern(text, s) for s in _loose_spans(text, base))
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(list(map(list, seen)), pa.list_(pa.int32())),
                                          "n": pa.array(list(seen.values()), pa.int64())})

    rows = tb.texts_of(docs).mapInArrow(count, "pattern array<int>, n long").groupBy("pattern") \
        .agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    width = len(LABELERS) + 3
    return fit_classifier(np.array([r.pattern for r in rows], int).reshape(-1, width),
                          np.array([r.n for r in rows], float))


def find_spans(text: str, model: SpanClassifier) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The plain spans of a text, and all of its spans, by kind and start."""
    base = base_spans(text)
    added = [s for s in _loose_spans(text, base) if model.accepts(_pattern(text, s))]
    return base, sorted(base + added)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_spans(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id``, ``text``), read whole.

    ``n_email`` to ``n_phone`` and ``base_sha256`` describe the plain matches,
    ``spans`` all of them as ``kind:start:end`` in characters. A null or empty
    text has none; repeated rows are treated alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [nothing] * batch.num_rows
            for block in tb.text_blocks(batch.column(1)):
                for i in _worth_reading(block) + block.first_row:
                    base, spans = find_spans(batch.column(1)[int(i)].as_py(), sent.value)
                    counts = np.bincount([kind for kind, _, _ in base], minlength=4).tolist() if base else [0] * 4
                    rows[i] = (*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *map(pa.array, columns[4:])],
                    names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return tb.texts_of(docs).mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                              "base_sha256 string, spans string")


def redact(text: str, model: SpanClassifier) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, end = [], 0
    for start, stop, kind in sorted((s, -e, k) for k, s, e in find_spans(text, model)[1]):
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, -stop)
    return "".join(out) + text[end:]


def redacted_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with personal data in ``text`` replaced; ``n_chars`` follows if present."""
    spark, at = docs.sparkSession, docs.columns.index("text")
    send_package(spark)
    sent = spark.sparkContext.broadcast(train(docs))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for block in tb.text_blocks(batch.column(at)):
                for i in _worth_reading(block) + block.first_row:
                    texts[i] = redact(texts[i], sent.value)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(replace, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(kind))
    return out
