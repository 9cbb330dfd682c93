"""Search for benchmark items inside training documents.

An item counts as contained when a document holds at least ``threshold`` of its
distinct five-word shingles.  Items are partitioned by size.  An item's sketch
is its smallest shingle hashes (a bottom-k MinHash), as many as its partition
needs for this: an item that is contained can't lack all of them.  A document
that holds a sketched shingle is a candidate; the shingles themselves decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import split_words, with_key, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Item shingles up to which they go to every task; beyond, the joins shuffle.
BROADCAST_SHINGLES = 2_000_000
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def plain_words(text: Column) -> Column:
    """Lower-case words of letters, marks and digits; punctuation separates them."""
    return split_words(F.lower(text), BETWEEN_WORDS)


def _places(words: str) -> Column:
    """Starts of the shingles; a text shorter than a shingle is one, a text without words has none."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), last))


def _hash(words: str, place: str) -> Column:
    return F.xxhash64(*[F.get(F.col(words), F.col(place) + k) for k in range(SHINGLE_WORDS)])


def _shingle(words: str, place: str) -> Column:
    return F.array_join(F.slice(F.col(words), F.col(place) + 1, F.lit(SHINGLE_WORDS)), " ")


def item_shingles(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct shingles of every item with their hash and the item's number of them."""
    keyed = with_key(items, id_column, text_column).select(F.col("key").alias("item"), "text").distinct()
    single = (
        keyed.select("item", plain_words(F.col("text")).alias("words"))
        .select("item", "words", F.explode(_places("words")).alias("place"))
        .select("item", _shingle("words", "place").alias("shingle"), _hash("words", "place").alias("hash"))
        .distinct()
    )
    sizes = single.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    return single.join(sizes, "item")


def sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """The smallest hashes of every item: more than a contained item of its size class can lack.

    Size classes are powers of two.  Of an item with up to n shingles, a
    document may lack (1 - threshold) n, so one hash more is enough.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("size")))
    needed = F.floor(largest * (1 - threshold) + 1e-9).cast("int") + 1
    return (
        shingles.groupBy("item", needed.alias("needed"))
        .agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
        .select("item", F.explode(F.slice("hashes", F.lit(1), F.col("needed"))).alias("hash"))
    )


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and an item it contains.

    Returns the document's ``key`` (id and text digest), the item's id,
    ``item_shingles``, ``shared_shingles`` and ``containment``.  The
    sketches miss no pair at the threshold.  An item of fewer than five words is
    one shingle, which only a text of the same few words holds: a word or two
    occur in many harmless texts.  Null and empty
    texts contain nothing and are contained nowhere.  Repeated documents or
    items give one pair for each distinct id and text.
    """
    shingles = written(item_shingles(items, item_id_column, item_text_column), "item-shingles")
    sketch = written(sketches(shingles, threshold), "item-sketches")
    few = shingles.count() <= BROADCAST_SHINGLES
    keyed = with_key(documents, id_column, text_column).select("key", "text")
    candidates = written(
        keyed.select("key", plain_words(F.col("text")).alias("words"))
        .select("key", "words", F.explode(_places("words")).alias("place"))
        .select("key", _hash("words", "place").alias("hash"))
        .join(F.broadcast(sketch) if few else sketch, "hash")
        .groupBy("key")
        .agg(F.collect_set("item").alias("items")),
        "contamination-candidates",
    )
    shared = (
        keyed.join(candidates, "key")
        .select("key", "items", plain_words(F.col("text")).alias("words"))
        .select("key", "items", "words", F.explode(_places("words")).alias("place"))
        .select("key", "items", _shingle("words", "place").alias("shingle"))
        .join(F.broadcast(shingles) if few else shingles, "shingle")
        .where(F.array_contains("items", F.col("item")))
        .select("key", "item", "size", "shingle")
        .distinct()
        .groupBy("key", "item", "size")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    return shared.where(F.col("shared") >= threshold * F.col("size") - 1e-9).select(
        "key",
        F.col("item.id").alias(item_id_column),
        F.col("size").alias("item_shingles"),
        F.col("shared").alias("shared_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``documents`` without those that contain an item; see ``find_contained_items``."""
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    found = written(find_contained_items(documents, items, **options).select("key").distinct(), "contaminated")
    return with_key(documents, id_column, text_column).join(found, "key", "left_anti").select("row.*")
