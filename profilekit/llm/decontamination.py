"""Finding short benchmark items inside long documents by size-partitioned MinHash, with DataFrame operations only.

An item is contained in a document if the document has at least ``threshold`` of the item's distinct shingles.
Their Jaccard similarity says little, since a document may be a thousand times longer. But each of an item's
minimum hashes lies in the document with a probability equal to the containment, whatever the document's size.

So items are partitioned by size, and each partition has its own length of bottom-k signature and its own number
of minima that a document must have. Both follow from the partition's upper size: the signature is longer than
the number of shingles that a contained item can lack, so the search misses nothing. Documents too short for a
partition are ruled out. Candidates are then verified on the shingles themselves.

Benchmarks often repeat an instruction in every item. Such stock phrases rank after all other shingles, or every
document that quotes one would be paired with all those items. The search misses nothing under any ranking.

An item with fewer words than a shingle is one short shingle. Documents are also cut into shingles of every such
length that the benchmark has, so the item is found wherever its words stand in a row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from profilekit.llm.frames import (
    select_keyed_texts,
    row_key,
    materialise_step,
    text_or_empty,
)
from profilekit.operators.distribution import (
    broadcast_if_small,
    salted_left_join,
    hint_sort_merge_join,
)
from profilekit.sources.outputs import collect_at_most, scratch_tables

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
# One common phrase among an item's minima must not make a candidate of every document that has it.
MIN_SIGNATURE_MATCHES = 3
# A shingle that more items than this have is a stock phrase.
COMMON_SHINGLE_ITEM_THRESHOLD = 8
ITEMS_PER_BLOCK = 1_000
ROUNDING_TOLERANCE = 1e-9
FILTER_BLOCK_BITS = 20


def _tokenize(text: str) -> Column:
    """Lower-cased runs of letters and digits, so that case, punctuation and line breaks hide nothing."""
    return regexp_extract_all(
        lower(text_or_empty(text)), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """As the output of a generator, a text is split once, and not again for every expression that uses it."""
    return texts.withColumn("words", explode(array(_tokenize("text")))).drop("text")


def _shingle_starts(words: Column, width: int) -> Column:
    """Fewer words than ``width`` are one shingle."""
    return when(
        size(words) > 0, sequence(lit(0), greatest(size(words) - width, lit(0)))
    )


def _shingle_words(words: Column, start: Column, width: int) -> list[Column]:
    return [get(words, start + step) for step in range(width)]


def _build_shingles(words: Column, width: int) -> Column:
    return transform(
        _shingle_starts(words, width),
        lambda at: concat_ws(" ", *_shingle_words(words, at, width)),
    )


def _collect_shingle_widths(items: DataFrame, width: int) -> list[int]:
    """In ascending order, how many words the shingles of the items have."""
    widths = items.select(least(size("words"), lit(width))).distinct()
    return sorted(row[0] for row in collect_at_most(widths, width)) or [width]


def _rank_shingle_hashes(items: DataFrame, width: int) -> DataFrame:
    """The distinct ``hashes`` of every item in ascending order, but stock phrases last, the rarer ones first."""
    words = col("words")
    hashes = transform(
        _shingle_starts(words, width),
        lambda at: xxhash64(*_shingle_words(words, at, width)),
    )
    each = items.select("item", explode(array_distinct(hashes)).alias("hash"))
    stock = (
        each.groupBy("hash")
        .count()
        .filter(col("count") > COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    marked = salted_left_join(each, stock, "hash", salt_by="item").fillna(0, "count")
    return marked.groupBy("item").agg(
        sort_array(collect_list(struct("count", "hash")))["hash"].alias("hashes")
    )


def item_signatures(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Every minimum ``hash`` of the ``words`` of every ``item``, with what its size partition asks of a document."""
    largest = F.pow(2, ceil(log2(size("hashes")) - ROUNDING_TOLERANCE))
    may_lack = floor((1 - threshold) * largest + ROUNDING_TOLERANCE).cast("int")
    signature = F.slice("hashes", 1, may_lack + MIN_SIGNATURE_MATCHES)
    return _rank_shingle_hashes(items, width).select(
        "item",
        explode(signature).alias("hash"),
        (size(signature) - may_lack).alias("min_agreeing"),
        floor(threshold * largest / 2).alias("min_words"),
    )


def _apply_bloom_filter(hashed: DataFrame, signatures: DataFrame) -> DataFrame:
    """The rows whose ``hash`` passes a Bloom filter of the signatures, so that few are left to join.

    The filter is a table of at most 2^20 blocks of 64 bits, however large the benchmark is.
    """
    block = (
        shiftright("hash", 18).bitwiseAND((1 << FILTER_BLOCK_BITS) - 1).alias("block")
    )
    bits = expr(
        " | ".join(f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (0, 6, 12))
    )
    blocks = broadcast(signatures.groupBy(block).agg(bit_or(bits).alias("set_bits")))
    return (
        hashed.select("*", block)
        .join(blocks, "block")
        .filter(col("set_bits").bitwiseAND(bits) == bits)
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, widths: list[int]
) -> DataFrame:
    """The pairs of ``row_key`` and ``item`` in which the document has enough of the item's minima."""
    words = col("words")
    placed = _with_words(texts).withColumn(
        "start", explode_outer(_shingle_starts(words, widths[0]))
    )
    hashes = [xxhash64(*_shingle_words(words, col("start"), width)) for width in widths]
    shingle_hash = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    hashed = placed.select(
        "row_key", size(words).alias("n_words"), shingle_hash.alias("hash")
    )
    likely = materialise_step(
        _apply_bloom_filter(hashed, signatures).select(*hashed.columns).distinct(),
        "likely-minima",
    )
    hits = salted_left_join(likely, signatures, "hash", salt_by="row_key")
    agreeing = (
        hits.filter(col("n_words") >= col("min_words"))
        .groupBy("row_key", "item", "min_agreeing")
        .count()
    )
    return agreeing.filter(col("count") >= col("min_agreeing")).select(
        "row_key", "item"
    )


def _compute_containment(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """The exact containment of every candidate. Only texts that have candidates are cut into shingles again.

    A text meets its candidates in blocks, so one that quotes a whole benchmark does not gather it in one row.
    """
    by_width = [_build_shingles(col("words"), width) for width in widths]
    shingles = concat(*by_width)
    wanted = items.select(
        "item", "item_id", array_distinct(by_width[-1]).alias("shingles")
    )
    block = ceil(
        row_number().over(Window.partitionBy("row_key").orderBy("item"))
        / ITEMS_PER_BLOCK
    )
    pairs = salted_left_join(
        candidates.withColumn("block", block), wanted, "item", salt_by="row_key"
    )
    blocks = pairs.groupBy("row_key", "block").agg(
        collect_list(struct("item_id", "shingles")).alias("items")
    )
    suspects = texts.join(
        broadcast_if_small(candidates.select("row_key")), "row_key", "left_semi"
    )
    checked = _with_words(
        suspects.dropDuplicates(["row_key"]).join(
            hint_sort_merge_join(blocks), "row_key"
        )
    )
    lacking = checked.select(
        "row_key",
        "items",
        array_except(flatten("items.shingles"), shingles).alias("lacking"),
    )
    share = size(array_except("shingles", "lacking")) / size("shingles")
    return lacking.select("*", inline("items")).select(
        "row_key", "item_id", share.alias("containment")
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """``row_key``, ``item_id`` and ``containment`` of every contained item. Items with the same words are one."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = select_keyed_texts(docs)
    worded = _with_words(benchmark.select("item_id", "text"))
    distinct = (
        worded.filter(size("words") > 0)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    with scratch_tables() as keep:
        items = materialise_step(
            distinct.withColumn("item", unhex(md5(concat_ws(" ", "words")))),
            "benchmark-items",
        )
        signatures = materialise_step(
            item_signatures(items, width, threshold), "item-signatures"
        )
        widths = _collect_shingle_widths(items, width)
        candidates = materialise_step(
            _find_candidate_pairs(texts, signatures, widths), "leak-candidates"
        )
        measured = keep(
            materialise_step(
                _compute_containment(texts, items, candidates, widths),
                "leak-containments",
            )
        )
    return measured.filter(col("containment") >= threshold)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated``, ``n_items`` contained, and the best contained one.

    ``benchmark`` has ``item_id`` and ``text``. The best item has the highest ``containment``, then the lowest
    ``item_id``; both are null for a clean document. Items with the same words count once, under their lowest id.

    Items without words match nothing. One shorter than a shingle matches every document that has its words in
    a row, so an item that is just a common word marks many documents.
    A null or empty text is clean, and a long one is searched whole. Null and repeated ids and repeated rows
    keep their rows. Other columns are ignored. Without items all is clean; no rows give no rows.
    """
    best = F.min(struct((-col("containment")).alias("rank"), "item_id", "containment"))
    matches = _matches(docs, benchmark, shingle_words, threshold)
    leaks = matches.groupBy("row_key").agg(
        count("*").alias("n_items"), best.alias("best")
    )
    return (
        docs.select(row_key(docs).alias("row_key"))
        .join(leaks, "row_key", "left")
        .select(
            "row_key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.containment",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """The rows that ``find_contamination`` finds clean, with all their columns."""
    leaks = _matches(docs, benchmark, shingle_words, threshold).select("row_key")
    return docs.join(
        broadcast_if_small(leaks), row_key(docs) == leaks["row_key"], "left_anti"
    )
