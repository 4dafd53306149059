"""Text expressions: durations, hashtags, term matching, ordered replacement,
key-value answers and URL titles. All are native Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_duration_seconds(c, count_days: bool = False) -> Column:
    """Seconds of an ISO-8601 duration such as ``PT1H2M3S``.

    Takes the first run of digits before ``H``, ``M`` and ``S``; a missing
    part is 0. Days are ignored unless ``count_days`` (so ``P1DT2H`` is 7,200
    by default). A NULL duration gives NULL.
    """
    d = _col(c)

    def part(letter: str) -> Column:
        return F.coalesce(F.regexp_extract(d, rf"(\d+){letter}", 1).try_cast("long"), F.lit(0))

    total = part("H") * 3600 + part("M") * 60 + part("S")
    if count_days:
        total = total + part("D") * 86400
    return F.when(d.isNotNull(), total)


def seconds_to_hms(c) -> Column:
    """``h:m:s`` without padding; hours may exceed 24 (3,723 gives ``1:2:3``)."""
    s = _col(c).cast("long")
    return F.concat_ws(":", (s / 3600).cast("long").cast("string"),
                       ((s % 3600) / 60).cast("long").cast("string"),
                       (s % 60).cast("string"))


def extract_hashtags(c) -> Column:
    """White-space tokens starting with ``#``, with ``#`` stripped from both ends.

    Order, case and duplicates are kept; a lone ``#`` gives ``''``. Splits on
    Unicode white space, so ``\\r\\n`` and no-break spaces separate tokens.
    NULL text gives an empty list.
    """
    tokens = F.split(F.coalesce(_col(c), F.lit("")), r"(?U)\s+")
    tags = F.filter(tokens, lambda t: t.startswith("#"))
    return F.transform(tags, lambda t: F.btrim(t, F.lit("#")))


def contains_any(c, terms: Iterable[str], ignore_case: bool = False) -> Column:
    """True if any term is a substring of the text (NULL text gives false)."""
    text = _col(c)
    if ignore_case:
        text = F.lower(text)
        terms = [t.lower() for t in terms]
    conds = [F.coalesce(text.contains(F.lit(t)), F.lit(False)) for t in terms if t]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def replace_pairs_literal(pairs: Sequence[tuple[str, str]]) -> Column:
    """An ordered ``array<struct<old,new>>`` literal of replacement pairs."""
    return F.array(*[F.struct(F.lit(o).alias("old"), F.lit(n).alias("new")) for o, n in pairs]) \
        if pairs else F.array().cast("array<struct<old:string,new:string>>")


def replace_keywords(c, pairs) -> Column:
    """Apply literal, case-sensitive replacements in order, so they cascade.

    ``pairs`` is a list of ``(old, new)`` or an ``array<struct<old,new>>``
    Column. Empty ``old`` strings are skipped; NULL text stays NULL.
    """
    arr = pairs if isinstance(pairs, Column) else replace_pairs_literal(list(pairs))
    return F.aggregate(
        arr, _col(c),
        lambda acc, p: F.when((p["old"].isNull()) | (p["old"] == ""), acc)
        .otherwise(F.replace(acc, p["old"], F.coalesce(p["new"], F.lit("")))))


def answer_field(x: Column) -> Column:
    """One side of an answer line, cleaned: list bullets, surrounding white
    space and quotes, and a trailing comma removed."""
    x = F.regexp_replace(x, r"(?U)^[\s\-\*•]+", "")
    x = F.regexp_replace(x, r"(?U)[\s,]+$", "")
    return F.trim(F.regexp_replace(x, r"^[\"'\s]+|[\"'\s]+$", ""))


def parse_key_value_lines(c) -> Column:
    """Parse ``old: new`` answer lines into ordered ``array<struct<key,value>>``.

    Each line with a colon is split at its first colon; both sides are
    trimmed of white space, quotes and a trailing comma; empty keys are
    skipped. A repeated key keeps its first position and its last value.
    """
    lines = F.split(F.coalesce(_col(c), F.lit("")), r"\r?\n")
    with_colon = F.filter(lines, lambda ln: ln.contains(":"))

    entries = F.transform(with_colon, lambda ln: F.struct(
        answer_field(F.substring_index(ln, ":", 1)).alias("key"),
        answer_field(F.regexp_extract(ln, r"^[^:]*:(.*)$", 1)).alias("value")))
    entries = F.filter(entries, lambda e: e["key"] != "")
    # Position of first occurrence, value of last occurrence.
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias("value")))


def url_page_title(c) -> Column:
    """The last ``/``-separated path segment of a URL, ``_`` turned into a space.

    No percent-decoding. Text that does not parse as a URL is used as it is;
    a trailing ``/`` gives ``''``; NULL gives NULL.
    """
    u = _col(c)
    path = F.coalesce(F.try_parse_url(u, F.lit("PATH")), u)
    return F.translate(F.substring_index(path, "/", -1), "_", " ")
