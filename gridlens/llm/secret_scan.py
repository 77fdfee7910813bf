"""Secret scan: known credential formats, and strings that look random.

Three patterns find assignments to secret-sounding names, cloud access keys and
long hexadecimal strings. Beyond those, a window slides over every long run of
key characters while symbol counts are kept up to date, one character in and
one out; a run is reported when the Shannon entropy of some window reaches the
limit of its character class and no allow-list pattern covers it. All of it is
SQL expressions; texts without a candidate cost three pattern searches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.sqltools import bind

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_STRING = r"(?<![0-9a-f])[0-9a-f]{24,}+"
MIN_VALUE = 6
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Kinds of finding, in the order used for findings that start together.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Least entropy in bits of some window, by character class; runs need a letter and a digit.
HEX_LIMIT, MIXED_LIMIT = 3.0, 3.7
#: Random-looking strings that are no secrets: UUIDs, integrity hashes, and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"^sha(?:256|384|512)-",
    r"(?i)example|placeholder|changeme|x{6}",
)


def _spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` from left to right, those whose group is shorter than ``least`` left out."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.arrays_zip(
        F.slice(F.transform(gaps, F.length), 1, F.size(whole)).alias("gap"), whole.alias("found"), values.alias("value")
    )

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), match["found"].alias("found"))
        fits = F.length(match["value"]) >= least
        return F.struct(
            end.alias("at"), F.concat(state["spans"], F.when(fits, F.array(span)).otherwise(none)).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(matches, start, step, lambda state: state["spans"])).otherwise(none)


def window_entropy(run: Column, width: int = WINDOW) -> Column:
    """Largest Shannon entropy in bits over all windows of ``width`` characters of an ASCII string."""
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 2)])

    def slide(codes: Column) -> Column:
        def step(state: Column, place: Column) -> Column:
            enters = codes[place]
            leaves = F.when(place >= width, F.get(codes, place - width)).otherwise(-1)
            counts = state["counts"]
            gain = bind(F.get(counts, enters), lambda n: F.get(weights, n + 1) - F.get(weights, n))
            loss = F.when(
                leaves >= 0, bind(F.get(counts, leaves), lambda n: F.get(weights, n) - F.get(weights, n - 1))
            ).otherwise(0.0)
            load = state["load"] + F.when(enters == leaves, 0.0).otherwise(gain - loss)
            return bind(
                load,
                lambda now: F.struct(
                    F.transform(
                        counts, lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int")
                    ).alias("counts"),
                    now.alias("load"),
                    F.when((place >= width - 1) & (now < state["least"]), now).otherwise(state["least"]).alias("least"),
                ),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"),
            F.lit(0.0).alias("load"),
            F.lit(width * math.log2(width)).alias("least"),
        )
        places = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(places, start, step, lambda state: math.log2(width) - state["least"] / width)

    return bind(F.transform(F.split(run, ""), F.ascii), slide)


def _random_spans(text: Column, known: Column) -> Column:
    """Candidate runs outside the known findings that are random enough and not allowed."""

    def random(span: Column) -> Column:
        run = span["found"]
        covered = F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        allowed = run.rlike("|".join(ALLOWED))
        mixed = run.rlike("[0-9]") & run.rlike("[A-Za-z]")
        limit = F.when(run.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), HEX_LIMIT).otherwise(MIXED_LIMIT)
        return F.when(~mixed | covered | allowed, False).otherwise(window_entropy(run) >= limit)

    return F.filter(_spans(text, CANDIDATE, "entropy"), random)


def find_secrets(docs: DataFrame, text: str = "text", out: str = "findings") -> DataFrame:
    """Add the secrets found in every whole text as an array of structs, sorted by start and kind.

    A finding has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (place in ``KINDS``) and ``found``, the string itself. NULL and empty texts
    have none. Rows keep their columns; one named like ``out`` is replaced.
    Repeated rows get the same findings.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.concat(
        _spans(value, ASSIGNMENT, "assign", group=2, least=MIN_VALUE),
        _spans(value, ACCESS_KEY, "access"),
        _spans(value, HEX_STRING, "hex"),
    )
    return docs.withColumn(out, bind(known, lambda k: F.array_sort(F.concat(k, _random_spans(value, k)))))


def describe(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            findings, lambda f: F.concat_ws(":", F.get(names, f["kind"]), f["start"].cast("string"), f["end"].cast("string"))
        ),
        ",",
    )
