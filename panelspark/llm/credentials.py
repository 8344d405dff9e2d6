"""Secrets in text, found with Spark SQL functions alone.

Strong forms (an assignment to a secret's name, an access key, a long hexadecimal string)
are reported wherever they stand. A weak candidate, a mixed token or the value of a password
or key, is reported only where the other parts of a credential stand near it: something that names an account and
something that names an endpoint. Parts are linked by an interval join: positions fall in
cells as wide as the scope, each cell keeps only the first start and last end of each kind,
and a candidate meets the cells it covers and the two beside them. So no text gives all pairs of parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize

#: Most code points between the parts of one credential.
SCOPE = 300

_SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SpanKind:
    """A regular expression, and the least length that its ``group`` must have."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


STRONG = (
    SpanKind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SpanKind("access", r"AKIA[A-Z0-9]{16,}"),
    SpanKind("hex", r"[0-9a-f]{24,}"),
)
CANDIDATE = SpanKind("linked", r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{32,}")
ACCOUNT = SpanKind("account", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""")
ENDPOINT = SpanKind("endpoint", r"""(?:https?://|(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9][A-Za-z0-9_.:/-]{3,}""")
_VALUE = r"""(?i:pass(?:word|wd|phrase)?|pwd|key)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}"""
#: Letters and digits, but no date.
_MIXED = (r"(?<![A-Za-z0-9+/_-])(?!\d{4}-\d\d-\d\d)(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])"
          r"[A-Za-z0-9+/_-]{8,31}(?![A-Za-z0-9+/_-])")
#: Accounts and endpoints are matched too, but outside the group, so that their own text is no candidate.
SHORT = SpanKind("linked", f"{ACCOUNT.pattern}|{ENDPOINT.pattern}|{STRONG[1].pattern}|({_VALUE}|{_MIXED})", 1)


def spans_of(text: Column, kind: SpanKind, place: int) -> Column:
    """All leftmost non-overlapping matches in ``text``, in code points, end exclusive.

    Spark returns matches without their positions; these follow from the lengths of the
    matches and of the pieces between them.
    """
    gaps = F.split(text, kind.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind.name).alias("kind"))
        spans = F.when(x["long"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(_SPANS).alias("spans"))

    def measured(gap: Column, hit: Column) -> Column:
        part = F.regexp_extract(hit, kind.pattern, kind.group) if kind.group else hit
        return F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"),
                        F.coalesce(F.length(part) >= kind.least, F.lit(False)).alias("long"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    walk = F.aggregate(F.zip_with(gaps, hits, measured), start, step, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), walk).otherwise(F.array().cast(_SPANS))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Of the parts (row_key, start, place, end, kind), the candidates near both other kinds."""
    first_cell, last_cell = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    near = (parts.where(F.col("kind") != CANDIDATE.name).withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
            .groupBy("row_key", "kind", "cell").agg(F.min("start").alias("first"), F.max("end").alias("last")).withColumnRenamed("kind", "other"))
    wanted = (parts.where(F.col("kind") == CANDIDATE.name)
              .withColumn("cell", F.explode(F.sequence(first_cell - 1, last_cell + 1))))
    close = (F.col("first") - F.col("end") <= scope) & (F.col("start") - F.col("last") <= scope)
    span = F.struct("start", "place", "end", "kind")
    return (wanted.join(near, ["row_key", "cell"]).where(close).groupBy("row_key", span.alias("span"))
            .agg(F.max(F.col("other") == ACCOUNT.name).alias("a"), F.max(F.col("other") == ENDPOINT.name).alias("b"))
            .where("a and b").groupBy("row_key").agg(F.collect_list("span").alias("linked")))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Every secret in the texts of ``docs`` (doc_id, text).

    Returns a row for each row of ``docs``: doc_id, row_key (a hash of id and text, the
    same for repeated rows) and spans, an array of (start, place, end, kind) ordered by
    start, then kind. A null text is an empty one and has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.concat(*(spans_of(text, kind, place) for place, kind in enumerate(STRONG)))
    accounts = F.concat(spans_of(text, ACCOUNT, 0),
                        F.transform(spans_of(text, STRONG[1], 0), lambda s: s.withField("kind", F.lit(ACCOUNT.name))))
    parts = F.when(text.rlike(ENDPOINT.pattern) & text.rlike(f"{ACCOUNT.pattern}|{STRONG[1].pattern}"),
                   F.concat(spans_of(text, CANDIDATE, len(STRONG)), spans_of(text, SHORT, len(STRONG)), accounts, spans_of(text, ENDPOINT, 0)))
    found = materialize(docs.select("doc_id", F.xxhash64("doc_id", text).alias("row_key"), strong.alias("strong"),
                                    parts.alias("parts")), "secrets")
    linked = _linked(found.select("row_key", F.explode("parts").alias("part")).select("row_key", "part.*").distinct(), scope)
    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_SPANS))))
    return found.join(linked, "row_key", "left").select("doc_id", "row_key", spans.alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``spans`` (ordered by start) replaced by ``mask``."""

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        added = F.when(s["start"] >= state["at"], F.concat(kept, F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.concat(state["out"], added).alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.aggregate(spans, start, step,
                        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
