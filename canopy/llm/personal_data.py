"""Personal data in texts: fixed forms first, then identifiers that the corpus itself shows to be alike.

Emails, IP addresses, card and phone numbers that stand clear are found by their form.
They are the seeds of a bootstrap. Each seed induces lexical patterns: how it is written
(``+9 (999) 999-9999``), the two words before it, and the word after it. Whatever else in
the corpus could be an identifier of one of these kinds, such as numbers of the right
length that run into their neighbours or lack a prefix, has patterns as well. Spark keeps
patterns and values as a graph and scores it in rounds: a pattern is trusted when nearly
all values seen with it are known, and the values of a trusted pattern become known.

Texts are read once and whole. A value is judged by all its occurrences, and copies of a
text add nothing to a pattern's score. Found identifiers never overlap those found by form.

Null texts are empty. Every row gets a result of its own, repeated ones too. Positions are
in code points, their end excluded. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.texts import column, slices, written
from canopy.plans.session import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
# A pattern is trusted when this share of its values, with one more unknown value added, is known.
TRUST = 0.8
MAX_ROUNDS = 5
# Numbers written in groups have at most this many.
MAX_GROUPS = 5
_CONTEXT_CHARS = 40
_MAX_EMAIL = 254

# Quantifiers that give nothing back (++, *+) keep long runs from being searched again from every place in them.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"[0-9@]")
_NUMBERS = re.compile(r"[+(]?[0-9][0-9().\-/]*+(?: [+(]?[0-9][0-9().\-/]*+)*+")
_QUAD = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """The check that the last digit of a card number makes possible."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def fits_kind(kind: str, value: str) -> bool:
    """Whether a value written in the right form has the kind's number of digits and its other properties."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in value.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = _digits(value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        lo = at
        while lo > free and text[lo - 1].isascii() and (text[lo - 1].isalnum() or text[lo - 1] in "._%+-"):
            lo -= 1
        domain = _DOMAIN.match(text, at + 1) if lo < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield lo, free
        at = text.find("@", free)


def by_form(text: str) -> dict[str, list[Span]]:
    """The identifiers of each kind that their form gives away, leftmost first and without overlaps."""
    found = {"email": list(_emails(text))}
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found[kind] = [m.span() for m in pattern.finditer(text) if fits_kind(kind, m.group())]
    return found


def _kind_of(value: str) -> str | None:
    """The kind that a value could belong to, by its characters alone."""
    if "@" in value:
        return "email"
    if _QUAD.fullmatch(value):
        return "ip" if fits_kind("ip", value) else None
    n = sum("0" <= c <= "9" for c in value)
    if n < 8 or n > 19:
        return None
    kind = "phone" if n < 16 else "card"
    return kind if fits_kind(kind, value) else None


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Everything that could be an identifier: words around an @, and neighbouring groups of digits, alone and together."""
    at = text.find("@")
    while at >= 0:
        lo, hi = at, at + 1
        while lo > 0 and not text[lo - 1].isspace():
            lo -= 1
        while hi < len(text) and not text[hi].isspace():
            hi += 1
        at = text.find("@", hi)
        while lo < hi and not text[lo].isalnum():
            lo += 1
        while lo < hi and not text[hi - 1].isalnum():
            hi -= 1
        if hi - lo <= _MAX_EMAIL and "@" in text[lo:hi]:
            yield "email", lo, hi
    for run in _NUMBERS.finditer(text):
        starts, ends = [], []
        for group in re.finditer(r"[^ ]+", run.group()):
            starts.append(run.start() + group.start())
            ends.append(run.start() + group.start() + len(group.group().rstrip("().-/")))
        for i, lo in enumerate(starts):
            if lo and (text[lo - 1].isalnum() or text[lo - 1] in "@_"):
                continue
            for hi in ends[i : i + MAX_GROUPS]:
                if hi - lo > 2 * _CONTEXT_CHARS:
                    break
                if hi == len(text) or not (text[hi].isalnum() or text[hi] in "@_"):
                    kind = _kind_of(text[lo:hi])
                    if kind:
                        yield kind, lo, hi


def patterns(text: str, kind: str, lo: int, hi: int) -> list[str]:
    """The lexical patterns of an identifier: its own shape, the two words before it and the word after it."""

    def shape(part: str) -> str:
        return re.sub("[0-9]", "9", part.lower())

    found = [] if kind == "email" else [f"is {shape(text[lo:hi])}"]
    before = text[max(0, lo - _CONTEXT_CHARS) : lo].split()[-2:]
    after = text[hi : hi + _CONTEXT_CHARS].split()[:1]
    if len(before) == 2:
        found.append(f"after {shape(' '.join(before))}")
    if after:
        found.append(f"before {shape(after[0])}")
    return found


_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_MENTIONS = (
    f"row bigint, doc_id bigint, seeds {_SPANS}, "
    "kind string, start bigint, end bigint, value string, known boolean, patterns array<string>"
)


def _mentions(docs: DataFrame) -> DataFrame:
    """One row per document with its seeds, and one per seed and candidate with the digest of its value and its patterns."""
    arrow = docs.sparkSession.createDataFrame([], _MENTIONS).toArrow().schema

    def mentions(row: int, text: str, found: dict[str, list[Span]]) -> Iterator[dict]:
        taken = sorted({span for spans in found.values() for span in spans})
        seeds = {(kind, *span) for kind, spans in found.items() for span in spans}
        others, next_ = [], 0
        for kind, lo, hi in sorted(set(candidates(text)) - seeds, key=lambda c: c[1]):
            while next_ < len(taken) and taken[next_][1] <= lo:
                next_ += 1
            near = takewhile(lambda span: span[0] < hi, islice(taken, next_, None))
            if not any(b > lo for _, b in near):
                others.append((kind, lo, hi))
        for known, spans in ((True, seeds), (False, others)):
            for kind, lo, hi in spans:
                value = hashlib.blake2b(f"{kind} {text[lo:hi].lower()}".encode(), digest_size=16).hexdigest()
                yield {"row": row, "kind": kind, "start": lo, "end": hi, "value": value, "known": known, "patterns": patterns(text, kind, lo, hi)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = column(batch, "doc_id"), pc.fill_null(column(batch, "text"), "")
            for lo, hi in slices(texts):
                part = texts.slice(lo, hi - lo)
                some = pc.match_substring_regex(part, _IDENTIFIER.pattern).to_pylist()
                out = []
                for k, doc_id in enumerate(ids.slice(lo, hi - lo).to_pylist()):
                    row += 1
                    text = part[k].as_py() if some[k] else ""
                    found = by_form(text) if text else {}
                    seeds = [{"kind": kind, "start": a, "end": b} for kind, spans in found.items() for a, b in spans]
                    out.append({"row": row, "doc_id": doc_id, "seeds": seeds})
                    for mention in mentions(row, text, found) if text else ():
                        out.append(mention)
                        if len(out) >= 10_000:
                            yield pa.RecordBatch.from_pylist(out, arrow)
                            out = []
                yield pa.RecordBatch.from_pylist(out, arrow)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _MENTIONS)


def discover(mentions: DataFrame, trust: float = TRUST, rounds: int = MAX_ROUNDS) -> DataFrame:
    """The values (kind, value) that trusted patterns add to the known ones, from (kind, value, known, patterns)."""
    links = mentions.select("kind", "value", "known", F.explode("patterns").alias("pattern"))
    links = written(links.groupBy("kind", "pattern", "value").agg(F.max("known").alias("known")), "pattern-links")
    # A value found by form anywhere is known everywhere.
    unknown = links.where(~F.col("known")).select("kind", "value").distinct()
    unknown = unknown.join(links.where("known").select("kind", "value").distinct(), ["kind", "value"], "left_anti")
    unknown = written(unknown, "unknown-values")
    found: list[DataFrame] = []
    for _ in range(rounds):
        still = unknown
        for earlier in found:
            still = still.join(broadcast_if_small(earlier), ["kind", "value"], "left_anti")
        open_links = links.where(~F.col("known")).join(still, ["kind", "value"], "left_semi")
        doubts = open_links.groupBy("kind", "pattern").agg(F.count("*").alias("n_unknown"))
        sizes = links.groupBy("kind", "pattern").agg(F.count("*").alias("n"))
        scored = sizes.join(doubts, ["kind", "pattern"])
        trusted = scored.where(F.col("n") - F.col("n_unknown") >= trust * (F.col("n") + 1)).select("kind", "pattern")
        new = open_links.join(broadcast_if_small(trusted), ["kind", "pattern"], "left_semi").select("kind", "value").distinct()
        new = written(new, "found-values")
        if new.isEmpty():
            break
        found.append(new)
    out = unknown.limit(0)
    for new in found:
        out = out.unionByName(new)
    return out


def _without_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of overlapping places the leftmost stays, and the longest of those that start together."""
    for batch in batches:
        found = []
        for places in column(batch, "places").to_pylist():
            kept, clear = [], 0
            for place in places:
                if place["start"] >= clear:
                    clear = -place["until"]
                    kept.append({"kind": place["kind"], "start": place["start"], "end": clear})
            found.append(kept)
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([column(batch, "row"), pa.array(found, spans)], ["row", "found"])


def find_personal_data(docs: DataFrame, trust: float = TRUST) -> DataFrame:
    """doc_id, seeds and spans of every document: identifiers found by form, and those with the discovered ones (kind, start, end)."""
    mentions = written(_mentions(docs), "identifier-mentions")
    occurrences = mentions.where(F.col("kind").isNotNull())
    values = discover(occurrences, trust)
    places = occurrences.where(~F.col("known")).join(values, ["kind", "value"], "left_semi")
    place = F.struct("start", (-F.col("end")).alias("until"), "kind")
    by_row = places.groupBy("row").agg(F.array_sort(F.collect_list(place)).alias("places"))
    by_row = by_row.mapInArrow(_without_overlaps, f"row bigint, found {_SPANS}")
    rows = mentions.where(F.col("kind").isNull()).select("row", "doc_id", "seeds").join(by_row, "row", "left")
    ranked = F.transform(
        F.concat("seeds", F.coalesce("found", F.array().cast(_SPANS))),
        lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", "seeds", spans.alias("spans"))
