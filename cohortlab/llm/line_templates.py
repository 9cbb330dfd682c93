"""Removal of lines whose template recurs across documents.

Lines are parsed along a tree of fixed depth: the number of tokens, then the
leading tokens.  Fields that look variable (numbers, dates, identifiers,
addresses) are generalised to a wildcard first.  Within a node of the tree,
the commonest token of each place, if two distinct lines have it, is part of
the node's template; lines that agree with it in most places share it, so that
their other places are variable fields too.  Any other line is its own
template.  A template found in several documents stays in the first of them
and is dropped from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, with_key, written

WILDCARD = "<*>"
#: Rows of hashes up to which a table goes to every task.
BROADCAST_ROWS = 1_000_000
#: A token that holds a digit or an at sign; it is tried from a token's start only.
VARIABLE = r"(?<![^\x20\x09\x0D])[^\x20\x09\x0D]*?[0-9@][^\x20\x09\x0D]*+"


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def generalised(tokens: Column) -> Column:
    """Variable fields replaced by the wildcard."""
    return F.when(tokens.rlike("[0-9@]"), F.regexp_replace(tokens, VARIABLE, WILDCARD)).otherwise(tokens)


def token_count(line: Column) -> Column:
    """Tokens are what stands between single spaces of a trimmed line."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def node_of(line: Column, depth: int, similar_tokens: int) -> Column:
    """Hash of a trimmed line's path through the tree: number of tokens and leading tokens.

    Null for lines of under ``similar_tokens`` tokens, since a few common words
    don't make lines similar.
    """
    tokens = token_count(line)
    return F.when(tokens >= similar_tokens, F.xxhash64(tokens, generalised(F.substring_index(line, " ", depth))))


def template_of(line: Column, least_tokens: int) -> Column:
    """Hash of a trimmed line with its variable fields generalised; null under ``least_tokens`` tokens."""
    return F.when((token_count(line) >= least_tokens) & (line != ""), F.xxhash64(generalised(line)))


def small(df: DataFrame) -> DataFrame:
    """``df``, sent to every task if it has at most ``BROADCAST_ROWS`` rows; joins shuffle beyond."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def similar_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """``template`` and the ``node`` whose common template it follows.

    ``lines`` are distinct, with ``node``, ``tokens`` (their number), ``template`` and ``general``.  Tokens
    are counted per node and place, so no two lines are ever compared and a
    node of any size is spread over many tasks.
    """
    tokens = F.split("general", " ")
    common = (
        lines.select("node", "tokens", F.posexplode(tokens).alias("place", "token"))
        .groupBy("node", "tokens", "place", "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .groupBy("node", "tokens", "place")
        .agg(F.max(F.struct("n", "token")).alias("commonest"))
        .groupBy("node", "tokens")
        .agg(F.collect_list(F.struct("place", "commonest.token")).alias("common"))
        .where(F.size("common") >= similarity * F.col("tokens"))
    )
    agreeing = let(tokens, lambda own: F.size(F.filter("common", lambda c: F.get(own, c["place"]) == c["token"])))
    return lines.drop("tokens").join(common, "node").where(agreeing >= similarity * F.col("tokens")).select("template", "node")


def drop_recurring_lines(
    documents: DataFrame,
    least_documents: int = 2,
    least_tokens: int = 3,
    depth: int = 3,
    similar_tokens: int = 10,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``documents`` without the lines whose template other, earlier documents have.

    A template recurs if at least ``least_documents`` rows hold it.  It stays,
    as often as it occurs there, in the document with the smallest id (null
    first; equal ids by text digest) and is dropped from all others.  Rows that
    repeat id and text are treated alike.  Lines of ``similar_tokens`` tokens or
    more share a template if ``similarity`` of their tokens, the ``depth``
    leading ones included, are the commonest of their places in the node.  Short and
    blank lines stay.  Adds ``n_lines`` and ``n_dropped``; input columns of
    these names are replaced.  Null texts have no lines and become empty.  Very
    long texts and lines are parsed whole.
    """
    keyed = with_key(documents, id_column, text_column)
    at = lambda line: F.struct(
        node_of(line, depth, similar_tokens).alias("node"), template_of(line, least_tokens).alias("template")
    )
    templates = written(
        keyed.select("key", F.transform(F.split("text", "\n"), lambda line: let(trimmed(line), at)).alias("lines")),
        "line-templates",
    )
    shared_nodes = written(
        templates.select(F.inline("lines"))
        .where("node is not null and template is not null")
        .groupBy("node")
        .agg(F.min("template").alias("one"), F.max("template").alias("other"))
        .where("one != other")
        .select("node"),
        "shared-nodes",
    )
    line = F.col("line")
    varied = written(
        keyed.select(F.explode(F.transform(F.split("text", "\n"), trimmed)).alias("line"))
        .select("line", node_of(line, depth, similar_tokens).alias("node"))
        .join(small(shared_nodes), "node", "left_semi")
        .select("node", generalised(line).alias("general"))
        .distinct()
        .select("node", "general", F.xxhash64("general").alias("template"), token_count(F.col("general")).alias("tokens")),
        "varied-lines",
    )
    similar = written(similar_templates(varied, similarity), "similar-templates")
    few_similar = small(similar)
    recurs = F.col("n") >= least_documents
    of_nodes = (
        templates.select("key", F.inline("lines"))
        .select("key", "template")
        .join(few_similar, "template")
        .groupBy("node", "key")
        .agg(F.lit(1).alias("held"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
        .where(recurs)
    )
    of_lines = (
        templates.select("key", F.explode(F.array_distinct("lines.template")).alias("template"))
        .where("template is not null")
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
        .where(recurs)
    )
    recurring = written(
        of_lines.join(few_similar, "template", "left_anti")
        .select("template", "first")
        .unionByName(similar.join(of_nodes, "node").select("template", "first")),
        "recurring-templates",
    )
    dropped = (
        templates.select("key", F.posexplode("lines.template").alias("place", "template"))
        .join(recurring, "template")
        .where(F.col("key") != F.col("first"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    kept = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped", text_column.lower())]
    lines = F.split("text", "\n")
    return (
        keyed.join(dropped, "key", "left")
        .select("row", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
        .select(
            *[F.col(f"row.`{c}`") for c in kept],
            F.when(F.size("places") == 0, F.col("text")).otherwise(without(lines, F.col("places"))).alias(text_column),
            F.when(F.col("text") == "", 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
            F.size("places").cast("long").alias("n_dropped"),
        )
        .select(*[F.col(f"`{c}`") for c in [x for x in documents.columns if x in (*kept, text_column)]], "n_lines", "n_dropped")
    )


def without(lines: Column, places: Column) -> Column:
    """The lines joined again, but for those at ``places`` (ascending): the runs between them."""
    edges = F.concat(F.array(F.lit(-1)), places)

    def between(all_lines: Column) -> Column:
        return F.transform(
            edges,
            lambda place, i: F.slice(
                all_lines, place + 2, F.coalesce(F.get(places, i), F.size(all_lines)) - place - 1
            ),
        )

    return F.array_join(F.flatten(let(lines, between)), "\n")
