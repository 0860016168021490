"""Detect and remove documents that contain an exact or approximate match of a benchmark item.

Items and documents are lowercased and whitespace-normalised before comparison. A document is
contaminated if any substring is within an item's maximum edit distance: `error_rate` insertions,
deletions and substitutions per character of the item, rounded down.

The benchmark is broadcast in size-bounded chunks, with one pass over the documents per chunk. The
first chunk is matched inline, so a benchmark that fits in one chunk needs no join or shuffle,
however many documents are contaminated. Matches from additional chunks are joined back by key.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from earshot.llm.corpus import valid_utf8_text, document_key, packed, unpack_rows
from earshot.llm.edit_matching import ItemMatcher, normalised
from earshot.operators.lookup import Lookup, attach
from earshot.operators.ordered import scan_ordered_groups, sum_preceding
from earshot.operators.reshape import union_all
from earshot.storage.workspace import stage, stage_with_metrics

_MAX_BATCH_BYTES = 2_000_000
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"distance": pa.int64(), "item_id": pa.int64()}))


@dataclass(frozen=True)
class MatchConfig:
    """Settings for benchmark matching.

    `error_rate` sets each item's maximum edit distance, and `block_chars` the number of benchmark
    characters per pass. Null items are ignored, as are items shorter than `min_chars` characters,
    which would match by chance.
    """

    error_rate: float = 0.1
    min_chars: int = 20
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_chars < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and min_chars at least 1"
            )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, the match count `n_items`, and the best match's `item_id` and `distance`.

    `benchmark` must have `item_id` and `text` columns and is deduplicated on them. Ties on distance
    go to the lowest id. Texts are never truncated. Null and empty texts are not contaminated, and
    an empty benchmark flags nothing. All input rows are returned, including duplicates, and input
    columns are preserved unless overwritten. Empty input gives an empty result.
    """
    best_match = F.array_min("leaks")
    return unpack_rows(
        _add_leaks(docs, benchmark, matching),
        contaminated=F.size("leaks") > 0,
        n_items=F.size("leaks").cast("bigint"),
        item_id=best_match["item_id"],
        distance=best_match["distance"],
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that `flag_contaminated` does not flag, with their original columns."""
    return unpack_rows(
        _add_leaks(docs, benchmark, matching).where(F.size("leaks") == 0)
    )


def _add_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the packed rows with a `leaks` array of their benchmark matches."""
    chunks = map(
        docs.sparkSession.sparkContext.broadcast, _chunk_benchmark(benchmark, matching)
    )
    packed_df = packed(docs, key=document_key())
    leaks = _match_benchmark_items(next(chunks), matching)
    match_dfs = []
    for chunk in chunks:
        match_dfs.append(
            stage(
                packed_df.select(
                    "key",
                    F.explode(_match_benchmark_items(chunk, matching)).alias("leak"),
                )
            )
        )
        chunk.destroy()
    if match_dfs:
        extra_leaks_df = (
            union_all(match_dfs)
            .groupBy("key")
            .agg(F.collect_set("leak").alias("further"))
        )
        packed_df = attach(
            packed_df, Lookup.of(extra_leaks_df, "key"), spread_by=["key"]
        )
        leaks = F.array_union(leaks, F.coalesce("further", F.array()))
    return packed_df.withColumn("leaks", leaks)


def _chunk_benchmark(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield benchmark items in chunks that exceed `block_chars` by less than one item."""
    items_df = benchmark.select("item_id", "text").where(
        F.length("text") >= matching.min_chars
    )
    items_df = items_df.distinct().withColumn("ticket", F.xxhash64("item_id", "text"))
    chunked_df = scan_ordered_groups(
        items_df, [], ["ticket"], {"before": sum_preceding("length(text)")}
    )
    chunked_df = chunked_df.withColumn(
        "block", F.floor(F.col("before") / matching.block_chars)
    )
    chunked_df, metrics = stage_with_metrics(chunked_df, blocks=F.collect_set("block"))
    for chunk_id in metrics["blocks"] or [0]:
        rows = (
            chunked_df.where(F.col("block") == chunk_id)
            .select("item_id", "text")
            .collect()
        )
        yield [tuple(row) for row in rows]


def _match_benchmark_items(broadcast_items: Broadcast, matching: MatchConfig) -> Column:
    """Return an array column with the distance and id of each item found in a packed row's text."""

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_by_text = defaultdict(list)
        for item_id, text in broadcast_items.value:
            if len(text := normalised(text)) >= matching.min_chars:
                ids_by_text[text].append(item_id)
        item_ids = list(ids_by_text.values())
        matcher = (
            ItemMatcher(list(ids_by_text), matching.error_rate) if item_ids else None
        )
        for texts in _split_batches_by_size(batches):
            matches = matcher.search(list(map(normalised, texts))) if matcher else {}
            leaks = [set() for _ in texts]
            for (text_idx, item_idx), distance in matches.items():
                leaks[text_idx].update(
                    (distance, item_id) for item_id in item_ids[item_idx]
                )
            yield pa.array(map(list, leaks), _LEAKS_ARROW_TYPE)

    return F.arrow_udf(match_batches, from_arrow_type(_LEAKS_ARROW_TYPE))(
        valid_utf8_text("row.text")
    )


def _split_batches_by_size(batches: Iterable[pa.Array]) -> Iterator[list[str]]:
    for batch in batches:
        start = 0
        for _, rows in groupby(np.cumsum(pc.binary_length(batch)) // _MAX_BATCH_BYTES):
            yield (texts := batch.slice(start, len(list(rows))).to_pylist())
            start += len(texts)
