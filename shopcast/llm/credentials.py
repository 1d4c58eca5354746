"""Secret scanning with multipart credential linking."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.common import free_name, table

#: Kinds of finding in their order: three that count by themselves, then two weak ones.
KINDS = ("assign", "access", "hex", "key", "endpoint")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Looks like a secret key, but so do many other strings of this length.
WEAK_KEY = r"(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"(?:https?|s3|ftps?|jdbc:[a-z]{2,12})://[A-Za-z0-9.-]+(?::[0-9]{1,5})?"
#: Characters between two parts of one credential, at most.
SCOPE = 300


SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"
#: Items that are worked on together in ``running``.
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states after each of ``items``, where ``step(state, item)`` gives the next state.

    Each state is appended to an array, which copies it. So items go in blocks, whose
    arrays stay short, and the time grows with the number of items.
    """
    def block(items: Column, done: Column, number: Column) -> Column:
        before = F.element_at(F.element_at(done, -1), -1)
        states = F.aggregate(F.slice(items, number * BLOCK + 1, BLOCK), F.array(before), lambda states, item: F.concat(
            states, F.array(step(F.element_at(states, -1), item))))
        return F.concat(done, F.array(F.slice(states, 2, BLOCK)))

    def run(items: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
        done = F.aggregate(blocks, F.array(F.array(first)), lambda done, number: block(items, done, number))
        return F.flatten(F.slice(done, 2, F.size(blocks)))

    return bound(items, lambda items: F.when(F.size(items) > 0, run(items)).otherwise(F.slice(F.array(first), 1, 0)))


def matches(text: Column, pattern: str, kind: str, value_group: int = 0, shortest: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of SPAN, in code points. Matches whose
    ``value_group`` has fewer than ``shortest`` characters are dropped."""
    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, regex, F.lit(value_group)).alias("value"))

    def place(before: Column, part: Column) -> Column:
        start = before["end"] + F.char_length(part["gap"])
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
            (start + F.coalesce(F.char_length(part["found"]), F.lit(0))).alias("end"),
            F.when(F.char_length(part["value"]) >= shortest, part["found"]).alias("value")).cast(SPAN)

    first = F.struct(F.lit(0), F.lit(0), F.lit(kind), F.lit(0), F.lit(None)).cast(SPAN)
    found = F.filter(running(parts, first, place), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def near(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that one of ``others`` overlaps when widened by SCOPE on both sides.

    An interval join by sweeping: in order of position, a span meets the furthest end of all
    ``others`` that start before it ends.
    """
    state = f"struct<reach:int,span:{SPAN}>"
    event = f"struct<place:int,late:int,reach:int,span:{SPAN}>"
    events = F.array_sort(F.concat(
        F.transform(others, lambda o: F.struct(o["start"], F.lit(0), o["end"], F.lit(None)).cast(event)),
        F.transform(spans, lambda s: F.struct(s["end"] + SCOPE, F.lit(1), F.lit(None), s).cast(event))))
    met = running(events, F.struct(F.lit(None), F.lit(None)).cast(state), lambda before, e: F.struct(
        F.greatest(before["reach"], e["reach"]), e["span"]).cast(state))
    linked = F.filter(met, lambda m: m["span"].isNotNull() & (m["reach"] + SCOPE >= m["span"]["start"]))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), F.transform(linked, lambda m: m["span"])).otherwise(
        F.slice(spans, 1, 0))


def find_credentials(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, array<struct<start, rank, kind, end, value>>, to every row of ``docs``.

    Assignments to names like "password", access identifiers and long hexadecimal
    strings are reported wherever they stand. Two weak kinds are reported only next to
    what completes them: a 40-character key within SCOPE characters of an access
    identifier, and an endpoint near both an identifier and a key or assignment. Spans
    are in code points, the end exclusive, sorted by start and then as in KINDS.

    The parts are joined inside their document, so nothing is shuffled. Null and empty
    texts have no secrets. A column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    strong, keys, ends = (free_name(docs, f"found_{x}") for x in ("strong", "keys", "ends"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        *columns,
        F.concat(matches(text, ASSIGN, "assign", 2, 6), matches(text, ACCESS, "access"),
                 matches(text, HEX, "hex")).alias(strong),
        matches(text, WEAK_KEY, "key").alias(keys), matches(text, ENDPOINT, "endpoint").alias(ends))
    access = F.filter(strong, lambda s: s["kind"] == "access")
    linked = found.withColumn(keys, near(F.col(keys), access))
    secret = F.concat(F.filter(strong, lambda s: s["kind"] == "assign"), F.col(keys))
    linked = linked.withColumn(ends, near(near(F.col(ends), access), secret))
    return linked.select(*columns, F.array_sort(F.concat(strong, keys, ends)).alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_credentials(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < 3)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
