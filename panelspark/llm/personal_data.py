"""Personal data in text: fixed forms, and what stands where such data usually stands.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
They are also the seeds of a bootstrap: the two words before a seed are a lexical pattern,
and other tokens with digits after the same words are instances of it. Scores run over the
graph of patterns and instances: a pattern is as good as the instances it is seen with, an
instance as good as its patterns. Patterns that end up good enough report their other
instances too, such as an account or passport number of unknown form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize, ship_package

ROUNDS = 3
#: Distinct instances that a pattern needs, and the score from which it reports them.
LEAST_INSTANCES, LEAST_SCORE = 4, 0.6

KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never begins inside a run of digits, and trying there would take the square of the run's length.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SPACE = re.compile(r"[\x20\x09-\x0D]")
_BEFORE = re.compile(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$")
_MARKS = ".,;:!?\"'()[]{}<>"
#: Code points before a token in which its two words are looked for.
_REACH = 80

_SPANS = pa.list_(pa.struct([("place", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
_SEEN = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()),
                            ("instance", pa.string()), ("seed", pa.bool_())]))
_SPAN_TYPE = "array<struct<place:int,start:int,end:int,kind:string>>"
_FOUND = (f"doc_id long, row_key long, spans {_SPAN_TYPE}, "
          "seen array<struct<start:int,end:int,pattern:string,instance:string,seed:boolean>>")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, looked for only around each @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Spans (place of the kind, start, end, kind) of the four fixed forms."""
    out = [(0, start, end, "email") for start, end in _emails(text)]
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append((1, m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m[0])) <= 15:
            out.append((3, m.start(), m.end(), "phone"))
    return out


def _pattern(text: str, start: int) -> str | None:
    words = _BEFORE.search(text[max(0, start - _REACH):start])
    return " ".join(w.strip(_MARKS).lower() for w in words.groups()) if words else None


def instances(text: str, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str, str, bool]]:
    """Seeds and other tokens with digits, each with the two words before it."""
    out, busy = [], sorted((start, end) for _, start, end, _ in spans)
    for start, end in busy:
        if pattern := _pattern(text, start):
            out.append((start, end, pattern, text[start:end].lower(), True))
    at, place = 0, 0
    while found := _DIGIT.search(text, at):
        start = found.start()
        while start > at and not _SPACE.match(text[start - 1]):
            start -= 1
        after = _SPACE.search(text, found.end())
        at = after.start() if after else len(text)
        while place < len(busy) and busy[place][1] <= start:
            place += 1
        token = text[start:at].strip(_MARKS)
        if (place < len(busy) and busy[place][0] < at) or len(token) < 4:
            continue
        if pattern := _pattern(text, start):
            start = text.index(token, start)
            out.append((start, start + len(token), pattern, token.lower(), False))
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [base_spans(text) for text in batch.column(2).to_pylist()]
        seen = [instances(text.as_py(), s) if s or _DIGIT.search(text.as_py()) else []
                for text, s in zip(batch.column(2), spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1),
             pa.array([[dict(zip(("place", "start", "end", "kind"), x)) for x in row] for row in spans], _SPANS),
             pa.array([[dict(zip(("start", "end", "pattern", "instance", "seed"), x)) for x in row] for row in seen], _SEEN)],
            ["doc_id", "row_key", "spans", "seen"])


def pattern_scores(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score patterns over the graph of distinct (pattern, instance, seed) rows.

    Seeds score 1 and other instances 0 at first. Each round sets a pattern to the mean
    score of its instances, and an instance that is no seed to the chance that at least
    one of its patterns is right, discounted as all of them may share one mistake.
    Returns (pattern, score, instances).
    """
    score = F.when(F.col("seed"), 1.0).otherwise(0.0)
    graph = edges.select("pattern", "instance", "seed", score.alias("score"))
    patterns = None
    for turn in range(rounds):
        patterns = materialize(graph.groupBy("pattern").agg(
            F.avg("score").alias("score"), F.count(F.lit(1)).alias("instances")), "patterns")
        if turn + 1 < rounds:
            good = patterns.where(F.col("instances") >= LEAST_INSTANCES).select("pattern", F.col("score").alias("p"))
            missed = F.sum(F.log(F.greatest(1 - 0.9 * F.col("p"), F.lit(1e-6))))
            likely = edges.join(good, "pattern").groupBy("instance").agg((1 - F.exp(missed)).alias("likely"))
            graph = (edges.join(likely, "instance", "left")
                     .select("pattern", "instance", "seed",
                             F.when(F.col("seed"), 1.0).otherwise(F.coalesce("likely", F.lit(0.0))).alias("score")))
    return patterns


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Personal data in the texts of ``docs`` (doc_id, text).

    Returns a row for each row of ``docs``: doc_id and spans, an array of (place, start,
    end, kind) ordered by kind, then start, in code points with the end exclusive. Kinds
    are those of ``KINDS`` and ``context`` for what patterns discover. A null text is an
    empty one and has no spans; rows that repeat are found alike.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = materialize(docs.select("doc_id", F.xxhash64("doc_id", text).alias("row_key"), text.alias("text"))
                        .mapInArrow(_extract, _FOUND), "personal")
    seen = found.select("row_key", F.explode("seen").alias("s")).select("row_key", "s.*")
    edges = materialize(seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "edges")
    good = pattern_scores(edges).where((F.col("score") >= least_score) & (F.col("instances") >= LEAST_INSTANCES))
    span = F.struct(F.lit(len(KINDS)).alias("place"), "start", "end", F.lit(CONTEXT).alias("kind"))
    added = (seen.where("not seed").join(good.select("pattern"), "pattern")
             .groupBy("row_key").agg(F.collect_set(span).alias("added")))
    return found.join(added, "row_key", "left").select(
        "doc_id", F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast(_SPAN_TYPE)))).alias("spans"))
