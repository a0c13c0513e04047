"""Finding benchmark items in documents, with built-in functions only.

1. So many of an item's shingles are indexed, by the ordered SimHash of their windows, that no
   passage can match it without one of them. The documents are read in windows of the same size.
   However such a shingle is placed in a document, one window lies wholly inside it.
2. Fingerprints are cut into `radius + 1` blocks and joined on each. Two that differ in at most
   `radius` bits agree in a whole block, so none of these is missed.
3. Every window within the radius is a hit, whatever its words. The passage around it is compared
   with the item by exact weighted shingles.

Windows fit a shingle because no longer run is sure to survive in a copy: a few doubled words break
the item at the cost of no shingle at all. Only candidates are shuffled, never the texts.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import DOC_KEY, with_doc_key, index_array, select_doc_text
from shelfcast.llm.window_simhash import (
    FINGERPRINT_BITS,
    largest_fitting_shape,
    sliding_fingerprints_by_shape,
    sliding_fingerprints,
    window_words,
)
from shelfcast.operators.ordering import with_cumulative_offsets
from shelfcast.session import materialize_as_parquet

# The index of this much benchmark text takes under 150 MB and is broadcast. A larger benchmark is
# looked for in batches, with one pass over the documents each.
CHARACTERS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """When a passage counts as a copy of an item.

    Similarity is the share of the weight of the item's shingles that the passage has too. A shingle
    weighs the inverse of the number of items that hold it, so a shared prompt counts for little.
    """

    radius: int = 4
    shingle_words: int = 5
    min_similarity: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Tell for each document which items (`item_id`, `text`) of the benchmark it holds.

    Words are runs of letters and digits, in lower case. Returns `doc_id`, `contaminated`,
    `n_items`, and the `similarity` (0 if clean) and `item_id` of the closest item; on a tie that is
    the one with the smallest id.

    Null and empty documents are clean, and texts of any length are read whole. Items that are null
    or shorter than a shingle match nothing, nor does an empty benchmark. Items with the same words
    count once. Each row is judged by its own text, whether ids are missing or rows repeated. Other
    columns are ignored; no rows give no rows.
    """
    rows = with_doc_key(select_doc_text(docs))
    closest = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    found = (
        _find_verified_matches(rows, benchmark, matching)
        .groupBy(*DOC_KEY)
        .agg(
            F.size(F.collect_set("item")).cast("long").alias("n_items"),
            F.max("similarity").alias("similarity"),
            closest.alias("item_id"),
        )
    )
    return rows.join(found, DOC_KEY, "left").select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The documents that `find_contamination` finds clean."""
    rows = with_doc_key(docs)
    # Once stored their size is known, and if it is small the documents need no shuffle.
    found = materialize_as_parquet(
        _find_verified_matches(rows, benchmark, matching).select(*DOC_KEY).distinct()
    )
    return rows.join(found, DOC_KEY, "left_anti").select("row.*")


def _find_verified_matches(
    rows: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The `item`, `item_id` and `similarity` of each passage that passes the exact check."""
    distinct = (
        benchmark.groupBy(_tokenize("text").alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("words") >= matching.shingle_words)
        .withColumn("item", F.xxhash64("words"))
    )
    items, characters = with_cumulative_offsets(
        distinct, "item", F.length(F.array_join("words", " "))
    )
    items = items.withColumn("batch", F.floor(F.col("offset") / CHARACTERS_PER_BATCH))
    weights = _shingle_weights(items, matching.shingle_words)
    words = rows.select(*DOC_KEY, _tokenize("row.text").alias("words"))

    def matches_in(batch: int) -> DataFrame:
        in_batch = weights.filter(F.col("batch") == batch)
        return _verified(
            _find_candidate_passages(words, in_batch, matching), in_batch, matching
        )

    batches = range(characters // CHARACTERS_PER_BATCH + 1)
    return reduce(lambda a, b: a.union(b), map(matches_in, batches))


def _tokenize(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(words: Column, size: int) -> Column:
    starts = index_array(F.size(words) - size + 1)
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start + 1, size), " ")
        )
    )


def _shingle_weights(items: DataFrame, size: int) -> DataFrame:
    """Each item's shingles with their `weight` and its `total`, as integers that add up exactly."""
    numbered = F.posexplode(_shingles(F.col("words"), size)).alias("offset", "shingle")
    shingles = items.select(
        "batch", "item", "item_id", F.size("words").alias("length"), numbered
    )
    weights = shingles.groupBy("shingle").agg(
        F.ceil(1_000_000 / F.count("*")).alias("weight")
    )
    total = F.sum("weight").over(Window.partitionBy("item"))
    return shingles.join(weights, "shingle").withColumn("total", total)


def _max_missing_shingles(length: Column, matching: MatchConfig) -> Column:
    """How many equally heavy shingles an item of `length` words can lose and still match."""
    spare = (length - matching.shingle_words + 1) * (1 - matching.min_similarity)
    return F.round(spare, 6).cast("int")


def _prefix_filter_shingles(weights: DataFrame, matching: MatchConfig) -> DataFrame:
    """The heaviest shingles of each item, so many that all its others together fail to match."""
    # Among equally heavy shingles, the longer ones turn up less often by chance.
    order = [F.desc("weight"), F.desc(F.length("shingle")), "shingle"]
    before = F.sum("weight").over(Window.partitionBy("item").orderBy(*order)) - F.col(
        "weight"
    )
    shares = weights.withColumn(
        "share_left", (F.col("total") - before) / F.col("total")
    )
    return shares.filter(F.col("share_left") >= matching.min_similarity)


def _item_windows(weights: DataFrame, matching: MatchConfig) -> DataFrame:
    """The `words` and `shape` of every window that is indexed, and its `offset` in the item."""
    run = F.lit(matching.shingle_words)
    size = window_words(F.col("shape"))
    return (
        _prefix_filter_shingles(weights, matching)
        .withColumn("shape", largest_fitting_shape(run))
        .withColumn("shift", F.explode(index_array(run - size + 1)))
        .withColumn("offset", F.col("offset") + F.col("shift"))
        .withColumn("words", F.slice(F.split("shingle", " "), F.col("shift") + 1, size))
        .select("item", "length", "offset", "shape", "words")
    )


def _block_keys(radius: int) -> Column:
    """The join keys of `fingerprint`: each of its `radius + 1` blocks, tied to its `shape`."""
    borders = [FINGERPRINT_BITS * block // (radius + 1) for block in range(radius + 2)]
    masks = [2**end - 2**start for start, end in zip(borders, borders[1:])]
    size = window_words(F.col("shape"))
    return F.array(
        *[F.xxhash64(size, F.col("fingerprint").bitwiseOR(~mask)) for mask in masks]
    )


def _find_candidate_passages(
    words: DataFrame, weights: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The `passage` around each window within the radius of one that is indexed for an item."""
    item_windows = _item_windows(weights, matching)
    shape = largest_fitting_shape(F.lit(matching.shingle_words))
    shapes = [tuple(words.sparkSession.range(1).select(shape).first()[0])]
    key = F.explode(_block_keys(matching.radius)).alias("key")
    index = sliding_fingerprints_by_shape(item_windows, shapes, ordered=True).select(
        key, F.col("fingerprint").alias("wanted"), "item", "length", "offset"
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted")))
    # Inserted words push both ends of a copy outwards, and the hit may have moved anywhere in it.
    margin = F.col("length") + 2 * _max_missing_shingles(F.col("length"), matching)
    start = F.col("at") - F.col("offset")
    first = F.greatest(start - margin, F.lit(0))
    passage = F.slice("words", first + 1, start + F.col("length") + margin - first)
    return (
        sliding_fingerprints(words, shapes, ordered=True)
        .select("*", key)
        .join(F.broadcast(index), "key")
        .filter(distance <= matching.radius)
        .select(*DOC_KEY, "item", start.alias("start"), passage.alias("passage"))
        .distinct()
    )


def _verified(
    passages: DataFrame, weights: DataFrame, matching: MatchConfig
) -> DataFrame:
    shingle = F.explode(_shingles(F.col("passage"), matching.shingle_words))
    return (
        passages.select(*DOC_KEY, "item", "start", shingle.alias("shingle"))
        .join(F.broadcast(weights), ["item", "shingle"])
        .groupBy(*DOC_KEY, "item", "item_id", "start")
        .agg((F.sum("weight") / F.max("total")).alias("similarity"))
        .filter(F.col("similarity") >= matching.min_similarity)
    )
