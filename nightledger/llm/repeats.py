"""Shuffle candidate duplicate windows into buckets and aggregate the matches by document.

There is about one record for every ten bytes of text, too many to shuffle as Spark rows. Records
are therefore partitioned into buckets of bounded size and shuffled as compressed blocks, one Spark
row per sender and receiver. No sender writes to more receivers than ``FAN_OUT_CONFIG_KEY`` allows,
which keeps the blocks large: with more buckets than that, the shuffle takes several hops, each
resolving one digit of the bucket number. Before every hop, a map-side combiner resolves the records
that already have a local match, so a passage that appears in a third of all documents arrives only
once from each sender.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.arrays import changes, mix
from nightledger.llm.corpus import checkpoint_pass, shuffle_partitions
from nightledger.llm.windows import (
    RANGE_COLUMNS,
    SPANS,
    Tokeniser,
    Windows,
    merge_ranges,
    spans_by_document,
    iter_windows,
)

FAN_OUT_CONFIG_KEY = "spark.nightledger.llm.fanOut"

_BLOCK_SCHEMA = "address int, settled boolean, block binary"
_SHUFFLE_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class WindowMatcher:
    """The strategy for comparing windows in one matching pass.

    ``describe`` converts windows to records: ranges with a 64-bit ``route`` key that is equal for
    equal windows, plus any columns needed for comparison. ``combine`` takes any subset of the
    records and returns masks of the confirmed matches and of the records that must be forwarded.
    ``decide`` returns the matched ranges of a complete bucket.
    """

    tokenise: Tokeniser
    width: int
    describe: Callable[[Windows], dict[str, np.ndarray | pa.Array]]
    combine: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    decide: Callable[[pa.Table], pa.Table]


def build_hash_matcher(
    tokenise: Tokeniser, width: int, describe: Callable, places: list[str]
) -> WindowMatcher:
    """Build a matcher for records whose ``name`` hash recurs with different ``places`` values."""
    combine = partial(_find_duplicate_hashes, places=places)
    return WindowMatcher(
        tokenise, width, describe, combine, lambda rows: rows.filter(combine(rows)[0])
    )


def find_matching_spans(
    texts: DataFrame, matcher: WindowMatcher, num_buckets: int, reach: int = 0
) -> DataFrame:
    """Return the checkpointed ``spans`` of matched window starts for each ``doc`` with a match.

    ``texts`` has ``doc`` and ``text``, and may include ``spans`` from an earlier pass to restrict
    the search to those windows. Spans are extended by ``reach`` tokens and merged where they touch.
    """
    spark = texts.sparkSession
    router = _ShuffleRouter(
        max(num_buckets, shuffle_partitions(spark)),
        int(spark.conf.get(FAN_OUT_CONFIG_KEY, "1024")),
    )

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenise, width = matcher.tokenise, matcher.width
        windows = (
            chunk for batch in batches for chunk in iter_windows(batch, tokenise, width)
        )
        for records in _coalesce_tables(
            router.with_buckets(matcher.describe(chunk)) for chunk in windows
        ):
            sender = (
                hash((records["doc"][0].as_py(), records["start"][0].as_py()))
                % router.buckets
            )
            yield from router.send(
                records, sender, router.strides[0], matcher.combine
            ).to_batches()

    def match_bucket(blocks: pa.Table) -> pa.Table:
        matched, records = _deserialize_blocks(blocks)
        matched += [matcher.decide(bucket).select(RANGE_COLUMNS) for bucket in records]
        ranges = merge_ranges(pa.concat_tables(matched))
        columns = dict(
            zip(RANGE_COLUMNS, ranges.columns), route=mix(ranges["doc"].to_numpy())
        )
        return router.send(
            router.with_buckets(columns),
            blocks["address"][0].as_py(),
            router.strides[0],
        )

    def aggregate_spans(blocks: pa.Table) -> pa.Table:
        _, (ranges,) = _deserialize_blocks(blocks)
        return spans_by_document(merge_ranges(ranges, reach))

    # Combiner output depends on row order, so sort to keep task retries deterministic.
    record_blocks = texts.sortWithinPartitions("doc").mapInArrow(
        emit_blocks, _BLOCK_SCHEMA
    )
    match_blocks = (
        router.relay(record_blocks, matcher.combine)
        .groupBy("address")
        .applyInArrow(match_bucket, _BLOCK_SCHEMA)
    )
    by_document = router.relay(match_blocks).groupBy("address")
    spans = checkpoint_pass(
        by_document.applyInArrow(aggregate_spans, f"doc long, spans {SPANS}"), "spans"
    )
    # Never broadcast the spans: they grow with the corpus and are far larger in memory than on disk.
    return spans.hint("merge")


def count_windows(spans: DataFrame) -> int:
    """Count the windows matched by a pass."""
    total_expr = (
        "sum(aggregate(spans, 0L, (total, span) -> total + span.end - span.start))"
    )
    return spans.selectExpr(total_expr).first()[0] or 0


@dataclass(frozen=True)
class _ShuffleRouter:
    """Routes records to their buckets through a multi-hop shuffle.

    After each hop, a record's address differs from its bucket only in the digits below the stride.
    """

    buckets: int
    fan_out: int

    @property
    def strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def with_buckets(self, columns: dict) -> pa.Table:
        payload = {name: values for name, values in columns.items() if name != "route"}
        return pa.table(
            {**payload, "bucket": (columns["route"] % self.buckets).astype(np.int32)}
        )

    def send(
        self,
        records: pa.Table,
        sender: int,
        stride: int,
        combine: Callable | None = None,
    ) -> pa.Table:
        """Build the blocks for the next hop. Ranges resolved by the combiner stay at the sender."""
        blocks = []
        if combine:
            is_match, should_forward = combine(records)
            resolved = merge_ranges(records.select(RANGE_COLUMNS).filter(is_match))
            blocks.append((sender, True, _serialize_table(resolved)))
            records = records.filter(should_forward)
        addresses = records["bucket"].to_numpy() // stride * stride + sender % stride
        order = np.sort((addresses.astype(np.int64) << 32) + np.arange(len(records)))
        records = records.take(order.astype(np.int32))
        addresses = order >> 32
        boundaries = np.append(np.flatnonzero(changes(addresses)), len(records))
        for start, end in zip(boundaries, boundaries[1:]):
            blocks.append(
                (addresses[start], False, _serialize_table(records[start:end]))
            )
        fields = {"address": pa.int32(), "settled": pa.bool_(), "block": pa.binary()}
        return pa.Table.from_struct_array(pa.array(blocks, pa.struct(fields)))

    def relay(self, blocks: DataFrame, combine: Callable | None = None) -> DataFrame:
        """Shuffle the blocks from the first hop through all remaining hops."""
        for stride in self.strides[1:]:
            blocks = blocks.groupBy("address").applyInArrow(
                self._hop(stride, combine), _BLOCK_SCHEMA
            )
        return blocks

    def _hop(
        self, stride: int, combine: Callable | None
    ) -> Callable[[pa.Table], pa.Table]:
        def forward_blocks(blocks: pa.Table) -> pa.Table:
            address, (_, records) = blocks["address"][0].as_py(), _deserialize_blocks(
                blocks
            )
            outgoing = [self.send(table, address, stride, combine) for table in records]
            return pa.concat_tables([blocks.filter(blocks["settled"]), *outgoing])

        return forward_blocks


def _find_duplicate_hashes(
    records: pa.Table, places: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicate records and of the records to forward.

    A record is a duplicate if its ``name`` hash also occurs at another location, as identified by
    the ``places`` columns. All non-duplicates and one representative per hash are forwarded.
    The bucket is part of the key, so the hash collision rate does not grow with the corpus.
    """
    buckets = records["bucket"].to_numpy().astype(np.uint64)
    codes, unique_keys = pd.factorize(records["name"].to_numpy() + (buckets << 32))
    representatives = np.empty(len(unique_keys), np.int64)
    representatives[codes] = np.arange(len(codes))
    is_duplicate_key = np.zeros(len(unique_keys), bool)
    for column in places:
        locations = records[column].to_numpy()
        is_duplicate_key[codes[locations != locations[representatives][codes]]] = True
    is_duplicate = is_duplicate_key[codes]
    should_forward = ~is_duplicate
    should_forward[representatives] = True
    return is_duplicate, should_forward


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _SHUFFLE_BATCH_BYTES:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: pa.Table) -> tuple[list[pa.Table], list[pa.Table]]:
    """Return the resolved ranges and the pending records, each as a list of at most one table.

    Blocks are sorted deterministically, so a retried task forwards exactly the same records.
    """
    options = pa.ipc.IpcReadOptions(use_threads=False)
    sorted_blocks = sorted(
        zip(blocks["settled"].to_pylist(), blocks["block"].to_pylist())
    )

    def read_tables(resolved: bool) -> list[pa.Table]:
        selected = (
            block for is_resolved, block in sorted_blocks if is_resolved == resolved
        )
        tables = [
            pa.ipc.open_stream(block, options=options).read_all() for block in selected
        ]
        return [pa.concat_tables(tables).combine_chunks()] if tables else []

    return read_tables(True), read_tables(False)
