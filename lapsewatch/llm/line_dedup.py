"""Corpus-wide line deduplication, by exact match or within an edit distance budget.

Implemented entirely with the DataFrame API:

1. Deduplicate identical lines, keeping the first occurrence.
2. Index each distinct line by its segments in every length class it could match, and probe the
   index with its substrings. Excerpts are shuffled instead of their many keys, unless a zone's
   index is too large for one task. Buckets containing the same lines are deduplicated.
3. For small edit budgets, split oversized buckets (e.g. from a common prefix) by projections of the
   whole line; any two near-duplicates share at least one projection. Other oversized buckets are
   merged with those they largely overlap. Lines that still share several oversized buckets are
   compared only in their common home bucket, if they have one.
4. Compare each line with the earlier lines in its buckets, first by a compact sketch and then by
   banded edit distance. Candidate pairs are materialized only within tiles of a few lines.
5. Search multi-tile buckets over growing ranges, block by block, without materializing pairs. The
   search for a line stops at its first match, which avoids an all-pairs comparison of large
   near-duplicate clusters. A line is kept only after all of its buckets have been searched.

None of these steps introduces false negatives.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lapsewatch.llm.edit_join import (
    SKETCH_WORDS,
    EditBudget,
    is_within_edit_budget,
    trigram_sketch_distance,
    parity_sketches,
    projection_keys,
    segment_keys,
    segments_per_zone,
    passes_sketch_filter,
    with_excerpts,
    with_length_classes,
    zone_edits,
)
from lapsewatch.llm.frames import (
    document_key,
    session_setting,
    settle,
    materialize_in_isolated_session,
    get_shuffle_partitions,
)
from lapsewatch.operators.skew import find_hot_keys, salted_join

_MAX_EDITS = 15
_MAX_ERROR_RATE = 0.25
# Above this many edits, a projection has too few characters to be selective.
_PROJECTED_EDITS = 4
_PASS_CHARS = 20_000_000
_MAX_KEY_PASSES = 12
_MAX_ZONE_PASSES = 3
# Average number of segments indexed per task, and the maximum for a zone to fit in one task.
_TASK_SEGMENTS = 200_000
_ZONE_SEGMENTS = 3_000_000
_JOIN_NEEDS_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
# Offsets within a line cannot overflow, and ANSI overflow checks slow down per-character work.
_UNCHECKED_SUMS = {"spark.sql.ansi.enabled": "false"}
_SEARCH_GROWTH = 16
_SIDES = "seeker", "other"
_VISIBLE_CHARACTER = r"[^\x20\x09-\x0D]"


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    bucket_lines: int = 16,
    error_rate: float = 0.0,
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``docs``.

    Returns ``doc_id``, ``n_lines``, ``n_removed``, ``removed`` and ``text`` for each input row.
    ``removed`` lists the removed line numbers, and ``text`` contains the remaining lines.

    Lines are split on ``\\n`` and numbered from 0. A line is removed if it matches an input line in
    a document with a smaller id, or earlier in the same document. Two lines match if their edit
    distance is at most ``max_edits`` or ``error_rate`` times the longer line's length, whichever is
    greater. Lines shorter than ``min_chars`` must match exactly. Buckets with more than
    ``bucket_lines`` lines are split further, which does not affect the result.

    Blank lines are always kept. A null text stays null and has no lines. Fully duplicate rows count
    as one document and get the same result; other rows that share an id are ordered by a hash of
    their text. Rows with a null id are left unchanged and never cause removals elsewhere.
    """
    if not 0 <= max_edits <= _MAX_EDITS or min_chars <= max_edits:
        raise ValueError(
            f"expected 0 <= max_edits <= {_MAX_EDITS} and min_chars > max_edits"
        )
    if not 0 <= error_rate <= _MAX_ERROR_RATE:
        raise ValueError(f"expected 0 <= error_rate <= {_MAX_ERROR_RATE}")
    docs = docs.select(document_key(), "text")
    # Data staged from here on stays on disk until the job ends, so stronger compression pays off.
    with session_setting(docs.sparkSession, _PARQUET_CODEC, "zstd"):
        unique_lines = materialize_in_isolated_session(
            _distinct_lines(docs), _UNCHECKED_SUMS
        )
    near_dups = _near_repeats(
        unique_lines, EditBudget(max_edits, error_rate), min_chars, bucket_lines
    )

    retained = unique_lines.join(near_dups, "line_id", "left_anti").select("place.*")
    retained = settle(
        retained.groupBy("doc").agg(F.collect_list("line_no").alias("staying"))
    )
    return _rebuild_documents(docs.join(retained.hint("shuffle_hash"), "doc", "left"))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return distinct non-blank lines with ``place`` (first occurrence), ``length`` and an id."""
    return (
        docs.filter("doc.doc_id IS NOT NULL")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(_is_non_blank(F.col("line")))
        .groupBy("line")
        .agg(F.min(F.struct("doc", "line_no")).alias("place"))
        .withColumns(
            {"length": F.length("line"), "line_id": F.monotonically_increasing_id()}
        )
    )


def _is_non_blank(line: Column) -> Column:
    """Check whether a line is non-blank. Testing the first character usually avoids the regex."""
    return (F.ascii(line) > ord(" ")) | line.rlike(_VISIBLE_CHARACTER)


def _near_repeats(
    unique_lines: DataFrame, budget: EditBudget, min_chars: int, bucket_lines: int
) -> DataFrame:
    """Return the ``line_id`` of each distinct line that is a near-duplicate of an earlier one."""
    entries = _segment_buckets(
        unique_lines.filter(F.col("length") >= min_chars), budget, min_chars
    )
    texts = settle(
        unique_lines.join(entries.select("line_id").distinct(), "line_id", "left_semi")
    )

    is_oversized = F.col("lines") > bucket_lines
    can_project = F.col("edits") <= _PROJECTED_EDITS
    to_split = entries.filter(is_oversized & can_project)
    projections = F.explode(projection_keys(F.col("line"), F.col("edits"))).alias(
        "projection"
    )
    projected = texts.join(to_split.select("line_id", "edits").distinct(), "line_id")
    split = to_split.join(
        projected.select("line_id", "edits", projections), ["line_id", "edits"]
    )
    split = split.selectExpr(
        "line_id", "xxhash64(key, projection) AS key", "indexed", "edits"
    )
    # Variants of one long line fill hundreds of buckets, which would all generate the same pairs.
    to_merge = entries.filter(is_oversized & ~can_project).groupBy(
        "line_id", F.col("likeness").alias("key")
    )
    merged = to_merge.agg(
        F.max("indexed").alias("indexed"), F.max("edits").alias("edits")
    )
    regrouped = _with_home_buckets(
        _filter_shared_buckets(settle(split.unionByName(merged)))
    )
    buckets = (
        entries.filter(~is_oversized)
        .withColumn("home", F.col("key"))
        .unionByName(regrouped)
    )

    # Tiles are ranges of one hash, so the same lines share a tile across similar buckets.
    num_tiles = F.ceil(F.col("lines") / bucket_lines)
    tile = F.floor(F.pmod(F.xxhash64("line_id"), 2**32) / 2**32 * num_tiles)
    tile_cols = num_tiles.alias("tiles"), tile.alias("tile")
    buckets = buckets.select("line_id", "key", "indexed", "home", *tile_cols)
    features = texts.select("line_id", "place", "length").join(
        parity_sketches(texts), "line_id"
    )
    return _search_buckets(buckets.join(settle(features), "line_id"), texts, budget)


def _segment_buckets(lines: DataFrame, budget: EditBudget, min_chars: int) -> DataFrame:
    """Return the bucket entries of lines that share a segment.

    Excerpts and keys are larger than the text, so a large corpus is processed in several passes
    over its length classes. Each pass frees its shuffle files before the next one starts.
    """
    length_class = F.col("length_class")
    classified = with_length_classes(lines, budget)
    aggregations = (
        F.sum("length").alias("chars"),
        F.sum(budget.of(F.col("length")) + 1).alias("segments"),
        (F.sum(segments_per_zone(length_class, budget)) <= _ZONE_SEGMENTS).alias(
            "fits"
        ),
    )
    sizes = classified.groupBy(length_class).agg(*aggregations).collect()

    def build_excerpts(classes: list[Row]) -> DataFrame:
        selected = classified.filter(
            length_class.isin([size.length_class for size in classes])
        )
        return with_excerpts(selected, budget, min_chars)

    matches = [
        _join_by_zone(build_excerpts(classes), sum(size.segments for size in classes))
        for classes in (_plan_passes(sizes, fitting=True) if sizes else [[]])
    ]
    matches += [
        _join_by_key(build_excerpts(classes))
        for classes in _plan_passes(sizes, fitting=False)
    ]
    entries = reduce(DataFrame.union, matches).withColumn(
        "edits", zone_edits(F.col("zone"), budget)
    )
    return settle(_filter_shared_buckets(entries.drop("zone")))


def _plan_passes(sizes: list[Row], fitting: bool) -> list[list[Row]]:
    """Distribute length classes across passes of similar size.

    ``fitting`` selects the classes whose zones fit in one task (True) or the rest (False).
    """
    selected = sorted(
        (size for size in sizes if size.fits == fitting), key=lambda size: -size.chars
    )
    max_passes = _MAX_ZONE_PASSES if fitting else _MAX_KEY_PASSES
    pass_chars = max(_PASS_CHARS, math.ceil(_total_chars(sizes) / max_passes))
    passes = [
        []
        for _ in range(
            min(math.ceil(_total_chars(selected) / pass_chars), len(selected))
        )
    ]
    for size in selected:
        min(passes, key=_total_chars).append(size)
    return passes


def _total_chars(sizes: list[Row]) -> int:
    return sum(size.chars for size in sizes)


def _join_by_zone(excerpts: DataFrame, num_segments: int) -> DataFrame:
    """Partition excerpts by zone so that their keys can be joined without being shuffled."""
    num_partitions = max(
        get_shuffle_partitions(excerpts), math.ceil(num_segments / _TASK_SEGMENTS)
    )
    index, probes = segment_keys(
        excerpts.repartition(num_partitions, "zone"), thinned=False
    )
    # Spark looks up join keys faster if they fit in 8 bytes, so compare the full key afterwards.
    key_prefix = F.shiftright("key", 32).cast("int")
    lookup = (
        _min_line_id_per_key(index)
        .withColumn("half", key_prefix)
        .withColumnRenamed("key", "held")
    )
    joined = probes.withColumn("half", key_prefix).join(
        lookup.hint("shuffle_hash"), ["zone", "half"]
    )
    joined = joined.filter("key ^ held = 0")
    with session_setting(excerpts.sparkSession, _JOIN_NEEDS_ALL_KEYS, "false"):
        return settle(_matched_entries(joined).distinct())


def _join_by_key(excerpts: DataFrame) -> DataFrame:
    """Shuffle and join by key, for zones too large for one task. Hot keys bypass the join."""
    index, probes = segment_keys(excerpts, thinned=True)
    hot_keys = find_hot_keys(
        excerpts, "key", lambda sample: segment_keys(sample, thinned=True)[1]
    )
    lookup = _min_line_id_per_key(index).drop("zone").hint("merge")
    joined = probes.filter(~hot_keys.holds("key")).join(lookup, "key")
    return settle(
        _matched_entries(joined)
        .unionByName(probes.filter(hot_keys.holds("key")))
        .distinct()
    )


def _min_line_id_per_key(index: DataFrame) -> DataFrame:
    return index.groupBy("zone", "key").agg(F.min("line_id").alias("holder"))


def _matched_entries(probes: DataFrame) -> DataFrame:
    """Return entries for each probe and its matching indexed line, excluding self-matches.

    One indexed line (``holder``) per key is enough, since the others also probe with that key.
    """
    index_entry = F.struct(
        F.col("holder").alias("line_id"), F.lit(True).alias("indexed")
    )
    both_entries = F.inline(F.array(F.struct("line_id", "indexed"), index_entry))
    # A plain <> would filter nulls on one side only, preventing shuffle reuse between the sides.
    return probes.filter("NOT line_id <=> holder").select("zone", "key", both_entries)


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with multiple lines, at least one indexed, and add their size as ``lines``.

    Near-duplicates share many keys, so keys with identical entries are deduplicated. Keys whose
    lines mostly overlap tend to have the same ``likeness`` hash.
    """
    bucket_stats = entries.groupBy("key").agg(
        F.count("*").alias("lines"),
        F.max("indexed").alias("used"),
        F.min("line_id").alias("lowest"),
        F.max("line_id").alias("highest"),
        F.sum(F.shiftright(F.xxhash64("line_id", "indexed"), 32)).alias("checksum"),
        F.bit_xor(F.xxhash64("line_id", "indexed").bitwiseAND(2**32 - 1)).alias(
            "parity"
        ),
    )
    grouped = bucket_stats.filter("lowest < highest AND used").groupBy(
        bucket_stats.drop("key").columns
    )
    overlap_hash = F.xxhash64("lowest", "highest").alias("likeness")
    shared_keys = settle(
        grouped.agg(F.min("key").alias("key")).select("key", "lines", overlap_hash)
    )
    return salted_join(
        entries, shared_keys.hint("shuffle_hash"), "key", spread_by="line_id"
    )


def _with_home_buckets(entries: DataFrame) -> DataFrame:
    """Add ``home``: the largest bucket that indexes the line within each bucket size tier.

    Lines with the same home are compared there, so any other bucket is kept only if its lines have
    different homes. Size tiers let a match in a small bucket skip the search of a large one.
    """
    size_tier = F.ceil(F.log(float(_SEARCH_GROWTH), "lines"))
    tier_window = Window.partitionBy("line_id", "edits", size_tier)
    largest = F.max(F.when(F.col("indexed"), F.struct("lines", "key"))).over(
        tier_window
    )
    entries = settle(entries.withColumn("home", F.coalesce(largest["key"], "key")))
    home_bounds = entries.groupBy("key").agg(
        F.min("home").alias("low"), F.max("home").alias("high")
    )
    required_keys = settle(home_bounds.filter("low < high OR low = key").select("key"))
    return salted_join(entries, required_keys, "key", "left_semi", spread_by="line_id")


def _search_buckets(
    entries: DataFrame, texts: DataFrame, budget: EditBudget
) -> DataFrame:
    """Search each line's own tile, then widen the range of tiles until a match is found."""
    # One match is enough, and it is usually the candidate with the smallest sketch distance.
    distance_window = Window.partitionBy("seeker_id").orderBy("flipped", "other_id")
    is_nearest = F.row_number().over(distance_window) == 1
    pairs = settle(_candidate_pairs(entries, budget).withColumn("nearest", is_nearest))
    queries = entries = settle(entries.filter("tiles > 1"))
    texts = _filter_candidate_lines(texts, pairs, entries)
    nearest_matches = settle(_verified_seekers(pairs.filter("nearest"), texts, budget))
    remaining = pairs.filter("NOT nearest").join(
        nearest_matches.toDF("seeker_id"), "seeker_id", "left_anti"
    )
    matched, tiles_searched = [
        nearest_matches.union(settle(_verified_seekers(remaining, texts, budget)))
    ], 1

    texts = settle(_with_search_lists(texts, entries, pairs))
    while not (
        queries := settle(queries.join(matched[-1], "line_id", "left_anti"))
    ).isEmpty():
        matched.append(
            settle(_search_blocks(queries, entries, texts, tiles_searched, budget))
        )
        tiles_searched *= _SEARCH_GROWTH
        queries, entries = (
            df.filter(F.col("tiles") > tiles_searched) for df in (queries, entries)
        )
    return reduce(DataFrame.union, matched)


def _filter_candidate_lines(
    texts: DataFrame, pairs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Keep only lines referenced by ``pairs`` or ``entries``, to avoid shuffling the rest later."""
    paired_ids = pairs.select(
        F.explode(F.array("seeker_id", "other_id")).alias("line_id")
    )
    required_ids = (
        paired_ids.union(entries.select("line_id")).distinct().hint("shuffle_hash")
    )
    return settle(
        texts.select("line_id", "line").join(required_ids, "line_id", "left_semi")
    )


def _candidate_pairs(entries: DataFrame, budget: EditBudget) -> DataFrame:
    """Return candidate (``seeker_id``, ``other_id``) pairs from small buckets and home tiles."""
    joined = entries.alias("seeker").join(entries.alias("other"), ["key", "tile"])
    id_cols = (F.col(f"{side}.line_id").alias(f"{side}_id") for side in _SIDES)
    # Tile counts are equal on both sides. Using both keeps their plans identical for shuffle reuse.
    is_small = F.greatest("seeker.tiles", "other.tiles") == 1
    should_compare = F.expr("seeker.home = key") | is_small & F.expr(
        "seeker.home <> other.home"
    )
    candidates = joined.filter(should_compare & _is_candidate_duplicate(budget))
    return candidates.select(
        *id_cols, trigram_sketch_distance(*_SIDES).alias("flipped")
    ).distinct()


def _is_candidate_duplicate(budget: EditBudget) -> Column:
    """Check whether ``seeker`` could be a duplicate of ``other``, without reading their text."""
    is_eligible = F.expr(
        "(seeker.indexed OR other.indexed) AND seeker.place > other.place"
    )
    length_diff = F.expr("abs(seeker.length - other.length)")
    max_edits = budget.of(F.greatest("seeker.length", "other.length"))
    return is_eligible & passes_sketch_filter(*_SIDES, length_diff, max_edits)


def _with_search_lists(
    texts: DataFrame, entries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the lines in ``entries`` with the arrays used to avoid verifying a pair twice.

    ``keys`` lists a line's buckets, smallest first, ``indexing`` lists those that index it, and
    ``tried`` lists the lines it was already compared with in ``pairs``.
    """
    buckets = F.sort_array(F.collect_list(F.struct("tiles", "key", "indexed")))
    index_buckets = F.filter(buckets, lambda bucket: bucket["indexed"])
    key_lists = buckets["key"].alias("keys"), index_buckets["key"].alias("indexing")
    pairs_by_line = pairs.groupBy(F.col("seeker_id").alias("line_id"))
    return (
        texts.join(entries.groupBy("line_id").agg(*key_lists), "line_id")
        .join(
            pairs_by_line.agg(F.collect_list("other_id").alias("tried")),
            "line_id",
            "left",
        )
        .withColumn("tried", F.coalesce("tried", F.array()))
    )


def _search_blocks(
    queries: DataFrame,
    entries: DataFrame,
    texts: DataFrame,
    tiles_searched: int,
    budget: EditBudget,
) -> DataFrame:
    """Return the ``line_id`` of each query line with a match in the next, wider range of tiles.

    Each query is replicated to every block of tiles in the range and compared there until its first
    match. Block size and replication factor both grow as the square root of the range. Text is
    joined in only for blocks where the line passes the sketch filter.
    """
    range_size = tiles_searched * _SEARCH_GROWTH
    block_size = math.isqrt(range_size)
    num_salts = math.isqrt(tiles_searched)
    first_tile = F.floor(F.col("tile") / range_size) * range_size
    last_tile = F.least(first_tile + range_size, "tiles") - 1
    blocks = F.sequence(
        F.floor(first_tile / block_size), F.floor(last_tile / block_size)
    )
    probes = queries.withColumn("block", F.explode(blocks)).alias("seeker")
    candidates = entries.withColumn("block", F.floor(F.col("tile") / block_size)).alias(
        "other"
    )

    is_candidate = F.expr(
        "seeker.key = other.key AND seeker.block = other.block"
    ) & _is_candidate_duplicate(budget)
    if tiles_searched > 1:
        is_candidate &= F.expr(
            f"seeker.tile div {tiles_searched} <> other.tile div {tiles_searched}"
        )
    probes = settle(probes.join(candidates, is_candidate, "left_semi"))
    candidates = candidates.join(probes.alias("seeker"), is_candidate, "left_semi")

    def prepare_join_side(df: DataFrame, salt: Column) -> DataFrame:
        # A block's probes are small but CPU-intensive, so salt them across several tasks.
        df = df.join(texts, "line_id").withColumn("lane", salt)
        return df.repartition(get_shuffle_partitions(df), "key", "block", "lane").hint(
            "merge"
        )

    probes = prepare_join_side(probes, (F.col("tile") % num_salts).cast("int")).alias(
        "seeker"
    )
    candidates = prepare_join_side(
        candidates, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    ).alias("other")
    first_shared_key = F.coalesce(
        F.get(F.array_intersect("seeker.indexing", "other.keys"), 0),
        F.get(F.array_intersect("seeker.keys", "other.indexing"), 0),
    )
    already_compared = F.expr("array_contains(seeker.tried, other.line_id)")
    is_new = ~already_compared & (F.col("seeker.key") == first_shared_key)
    within_budget = is_within_edit_budget(
        F.col("seeker.line"), F.col("other.line"), budget
    )
    is_duplicate = (
        F.expr("seeker.lane = other.lane") & is_candidate & is_new & within_budget
    )
    return (
        probes.join(candidates, is_duplicate, "left_semi").select("line_id").distinct()
    )


def _verified_seekers(
    pairs: DataFrame, texts: DataFrame, budget: EditBudget
) -> DataFrame:
    # Pairs are small but CPU-intensive, so Spark's size-based partitioning gives too few tasks.
    pairs = pairs.repartition(get_shuffle_partitions(pairs), "seeker_id", "other_id")
    for side in ("other", "seeker"):
        lines = texts.select(
            F.col("line_id").alias(f"{side}_id"), F.col("line").alias(side)
        )
        pairs = pairs.join(lines, f"{side}_id")
    matches = pairs.filter(
        is_within_edit_budget(F.col("seeker"), F.col("other"), budget)
    )
    return matches.select(F.col("seeker_id").alias("line_id")).distinct()


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the line numbers listed in ``staying``."""
    empty_array = F.array().cast("array<int>")
    line_numbers = F.transform("lines", lambda _, i: i)
    candidates = F.array_except(line_numbers, F.coalesce("staying", empty_array))
    removed = F.filter(candidates, lambda i: _is_non_blank(F.get("lines", i)))
    removed = F.when(
        F.isnotnull("doc.doc_id") & F.isnotnull("lines"), removed
    ).otherwise(empty_array)
    retained = F.transform(
        F.array_except(line_numbers, "removed"), lambda i: F.get("lines", i)
    )
    return (
        _with_lines(docs)
        .withColumn("removed", removed)
        .select(
            "doc.doc_id",
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.array_size("removed").cast("bigint").alias("n_removed"),
            "removed",
            F.array_join(retained, "\n").alias("text"),
        )
    )


def _with_lines(docs: DataFrame) -> DataFrame:
    """Add ``lines`` using a generator, so that Spark does not inline the split at every use."""
    return docs.withColumn("lines", F.explode(F.array(F.split("text", "\n"))))
