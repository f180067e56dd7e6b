"""Detect and drop documents that contain exact or approximate matches of benchmark passages.

The benchmark is indexed in blocks of bounded size. Each block's index is sent to all tasks and
matched against the full text of every document in one pass. With a single block, no documents are
shuffled. With several, each pass but the last materialises only the leaks it found, and these are
attached to the documents in a single join.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import iter_text_slices, iter_utf8_bytes
from lapsewatch.llm.frames import document_key, settle, row_struct
from lapsewatch.llm.qgram_filter import MatchRule, PassageIndex

BLOCK_CHARS = 1_000_000

_LEAKS_SCHEMA = "array<struct<item_id: bigint, edits: bigint, end: bigint>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("item_id", "edits", "end"), pa.int64()))
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` for each row of ``docs``.

    ``benchmark`` has columns ``item_id`` and ``text``. ``leaks`` lists the matched items sorted by
    id, each with the edit distance (``edits``) of its closest passage and that passage's end
    character offset in the document. Ties go to the earliest match.

    Null and empty texts never match on either side. Duplicate items count once, duplicate documents
    are preserved, and null ids are reported as null. Each index block holds about ``block_chars``
    characters of the benchmark; the block size does not affect the result.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, rule, block_chars)
    return leaks_df.select(
        "row.doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows not flagged by :func:`find_contamination`, with their columns unchanged."""
    return (
        _with_leaks(docs, benchmark, rule, block_chars)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    items_df = benchmark.select(F.col("item_id").cast("bigint"), "text").filter(
        "text IS NOT NULL"
    )
    items_df = items_df.distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)

    def find_block_leaks(block: int) -> Column:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).collect()
        return _find_leaks(F.col("text"), block_items, rule)

    def materialize_block_leaks(block: int) -> DataFrame:
        return settle(
            docs.select(
                document_key(), F.explode(find_block_leaks(block)).alias("leak")
            )
        )

    leaks = find_block_leaks(num_blocks - 1) if num_blocks else empty_leaks
    df = docs.select(document_key(), row_struct(), leaks.alias("leaks"))
    if num_blocks > 1:
        earlier_df = reduce(
            DataFrame.union, map(materialize_block_leaks, range(num_blocks - 1))
        )
        earlier_df = settle(
            earlier_df.groupBy("doc").agg(F.collect_set("leak").alias("earlier"))
        )
        all_leaks = F.concat("leaks", F.coalesce("earlier", empty_leaks))
        df = df.join(earlier_df, "doc", "left").withColumn("leaks", all_leaks)
    return df.select("row", F.sort_array(F.array_distinct("leaks")).alias("leaks"))


def _find_leaks(text: Column, items: list[Row], rule: MatchRule) -> Column:
    index = PassageIndex([item.text for item in items], rule)
    item_ids = [item.item_id for item in items]

    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        leaks = []
        for chunk in iter_text_slices(texts, 2**18):
            best_matches = [{} for _ in range(len(chunk))]
            decoded = [
                value.decode(errors="replace") for value in iter_utf8_bytes(chunk)
            ]
            for row, item, *occurrence in index.search(decoded):
                best_matches[row][item] = min(
                    occurrence, best_matches[row].get(item, occurrence)
                )
            leaks += [
                [(item_ids[item], *best) for item, best in row.items()]
                for row in best_matches
            ]
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    return search(text)
