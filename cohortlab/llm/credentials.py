"""Search for credentials, including those whose parts only count together.

Strong patterns report a match wherever it stands.  Weak parts (a login name,
a short or unlabelled secret, a service address) are common in harmless text.
They are reported only when their complement lies close by in the same scope
(the text between two blank lines).  The gap runs from the end of one part to
the start of the next; running windows in both directions find the nearest
complement, so that no pairs are produced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import let, whole_text

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
LOGIN = r"""(?i:\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9_.@-]{3,}+"""
ENDPOINT = r"""\b(?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x09-\x0D\x20"'<>]++"""
BLOB = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+"
BLANK_LINE = r"\n[\x20\t\r]*+\n"
#: User and password in front of an address's host.
USER_INFO = r"""(?<=://)[^\x09-\x0D\x20"'<>/?#@:]++:[^\x09-\x0D\x20"'<>/?#@]++@"""

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "login", "weak_secret", "weak_access", "endpoint")
STRONG = KINDS[:3]
IDENTIFIERS = ("access", "login", "weak_access")
SECRETS = ("assign", "hex", "weak_secret")
REACH = 300


def found(text: Column, pattern: str, kind) -> Column:
    """Matches of ``pattern`` as structs of kind, start and end in code points, end exclusive.

    ``kind`` names the kind of a match's text, or null to leave it out.
    """

    def spans(matches: Column) -> Column:
        # What lies before each match, and the match before that, add up to its start.
        steps = let(
            F.split(text, pattern),
            lambda gaps: F.transform(
                matches,
                lambda m, i: F.length(F.get(gaps, i))
                + F.when(i > 0, F.length(F.get(matches, F.greatest(i - 1, F.lit(0))))).otherwise(0),
            ),
        )
        return let(
            running_sums(steps),
            lambda starts: F.transform(
                matches,
                lambda m, i: F.struct(
                    kind(m).alias("kind"),
                    F.get(starts, i).alias("start"),
                    (F.get(starts, i) + F.length(m)).alias("end"),
                ),
            ),
        )

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, spans(m)).otherwise(none)
    )


def running_sums(numbers: Column) -> Column:
    """Sum of each number and all before it, by doubling the reach: n log n steps for n numbers."""
    return let(
        numbers,
        lambda a: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(a)))),
            a,
            lambda sums, bit: let(
                F.pow(F.lit(2), bit).cast("int"),
                lambda back: F.transform(
                    sums, lambda x, i: x + F.when(i >= back, F.get(sums, F.greatest(i - back, F.lit(0)))).otherwise(0)
                ),
            ),
        ),
    )


def _strong_spans(text: Column) -> list[Column]:
    value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2))
    access = found(text, ACCESS, lambda m: F.when(F.length(m) >= 18, "access").otherwise("weak_access"))
    return [
        found(text, ASSIGN, lambda m: F.when(value(m) >= 12, "assign").otherwise("weak_secret")),
        F.when(F.contains(text, F.lit("AKIA")), access).otherwise(
            F.array().cast("array<struct<kind:string,start:int,end:int>>")
        ),
        found(text, HEX, lambda m: F.lit("hex")),
    ]


def _weak_spans(text: Column) -> list[Column]:
    """Weak parts and blank lines, each searched on its own, as parts can lie inside others."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def user_and_password(info: Column) -> Column:
        # The kind holds the user's name here.
        colon = info["start"] + F.length(info["kind"])
        return F.array(
            F.struct(F.lit("login").alias("kind"), info["start"].alias("start"), colon.alias("end")),
            F.struct(F.lit("weak_secret").alias("kind"), (colon + 1).alias("start"), (info["end"] - 1).alias("end")),
        )

    mixed = lambda m: F.when(m.rlike("[0-9]") & m.rlike("[A-Za-z]"), "blob").otherwise("none")
    users = F.flatten(F.transform(found(text, USER_INFO, lambda m: F.substring_index(m, ":", 1)), user_and_password))
    address = F.contains(text, F.lit("://"))
    return [
        found(text, LOGIN, lambda m: F.lit("login")),
        F.when(address, found(text, ENDPOINT, lambda m: F.lit("endpoint"))).otherwise(none),
        F.when(address, users).otherwise(none),
        F.filter(found(text, BLOB, mixed), lambda s: s["kind"] == "blob"),
        found(text, BLANK_LINE, lambda m: F.lit("break")),
    ]


def find_credentials(
    documents: DataFrame, reach: int = REACH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``spans``, sorted by start, then kind.

    A span holds ``kind``, ``start`` and ``end`` (code points, end exclusive).
    Strong kinds are always reported.  Within ``reach`` characters and one
    scope, a weak secret needs an identifier, an identifier needs a secret, and
    an address needs both.  Documents without findings, with a null or an empty
    text have no spans.  Repeated rows are each reported.
    """
    text = whole_text(text_column)
    parts = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("digest"),
        F.concat(
            # One entry for the row itself, so that documents without parts stay.
            F.array(F.struct(F.lit("row").alias("kind"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))),
            *_strong_spans(text),
            *_weak_spans(text),
        ).alias("parts"),
    ).select("id", "digest", F.inline("parts"))
    kind = F.col("kind")
    whole = Window.partitionBy("id", "digest").orderBy("start")
    before = Window.partitionBy("id", "digest", "scope").orderBy("start")
    after = Window.partitionBy("id", "digest", "scope").orderBy(F.desc("start"))

    def close(*kinds: str) -> Column:
        one = kind.isin(*kinds)
        gaps = (
            F.col("start") - F.max(F.when(one, F.col("end"))).over(before),
            F.min(F.when(one, F.col("start"))).over(after) - F.col("end"),
        )
        return F.coalesce(F.least(*gaps) <= reach, F.lit(False))

    # A long value that is a login's or an access key's own text is no secret beside it.
    own = F.max(F.when(kind.isin(*IDENTIFIERS), F.col("end"))).over(whole) > F.col("start")
    judged = (
        parts.withColumn("scope", F.count(F.when(kind == "break", 1)).over(whole))
        .withColumn("own", F.coalesce(own, F.lit(False)))
        .withColumn("kind", F.when(kind != "blob", kind).when(F.col("own"), "none").otherwise("weak_secret"))
        .withColumn("identifier", close(*IDENTIFIERS))
        .withColumn("secret", close(*SECRETS))
    )
    reported = (
        kind.isin(*STRONG)
        | (kind.isin("weak_secret") & F.col("identifier"))
        | (kind.isin("login", "weak_access") & F.col("secret"))
        | ((kind == "endpoint") & F.col("identifier") & F.col("secret"))
    )
    rank = reduce(lambda c, k: c.when(kind == k, KINDS.index(k)), KINDS, F.when(F.lit(False), -1))
    return (
        judged.groupBy("id", "digest")
        .agg(
            F.count(F.when(kind == "row", 1)).alias("rows"),
            F.sort_array(
                F.collect_set(F.when(reported, F.struct(F.col("start"), rank.alias("rank"), F.col("end"), kind)))
            ).alias("found"),
        )
        .select(
            F.col("id").alias(id_column),
            F.transform("found", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"),
            F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )
