"""Build an index of all captures in a set of web archives, ordered by URL key and time, with an external merge sort.

Each archive is read once to produce a sorted *run* of CDXJ lines. The runs are range-partitioned on shared boundaries
into partitions of similar size, and a task merges each partition's slices with a loser tree. A boundary may fall within
one URL's captures, so even a hot URL with a third of all captures does not cause skew.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    size,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wishlake.datasets import read_table
from wishlake.llm.warc import (
    CAPTURE_FIELDS,
    read_archive_files,
    iter_files,
    escape_url,
    parse_archive,
    write_archives,
)
from wishlake.scratch import new_scratch_path, stash

BLOCK_LINES = 256
_SAMPLES_PER_PART = 32
_OUTPUT_LINES = 4_096
_INDEXED_TYPES = ("response", "revisit", "resource")
_DEFAULT_PORTS = {"http": 80, "https": 443}
_BLOCK = pa.schema(
    {"run": pa.string(), "after": pa.string(), "lines": pa.list_(pa.string())}
)
_SLICE = _BLOCK.append(pa.field("part", pa.int32()))


def url_key(url: str) -> str:
    """A URL in sort-friendly form: ``https://www.Example.com/a/?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``.

    What is no web address is only lower-cased.
    """
    normalized = escape_url(url.strip().strip("<>")).lower()
    try:
        parsed = urlsplit(normalized)
        host, port = parsed.hostname, parsed.port
    except ValueError:
        return normalized
    if not host:
        return normalized or "-"
    labels = ",".join(reversed(re.sub(r"^www\d*\.", "", host.strip(".")).split(".")))
    authority = (
        labels
        if port in (None, _DEFAULT_PORTS.get(parsed.scheme))
        else f"{labels}:{port}"
    )
    query = "&".join(sorted(filter(None, parsed.query.split("&"))))
    return f"{authority}){parsed.path.rstrip('/') or '/'}{'?' if query else ''}{query}"


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree.

    Each internal node stores the run that lost its comparison. When the winning run advances, its next line is compared
    only with the losers on the path to the root, which costs one comparison per level.
    """
    if not runs:
        return
    heads = [next(run, None) for run in runs]

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def index_archives(
    spark: SparkSession, path: str, lines_per_part: int = 500_000
) -> DataFrame:
    """Index the captures in the archives under ``path``, globally sorted when read by ``(part, position)``.

    Rows are sorted by ``url_key`` and ``timestamp``, so each URL's history is contiguous. Ties are broken by the rest
    of ``line``, the capture's CDXJ line. The other columns are ``CAPTURE_FIELDS``. Each ``part`` is one sorted
    partition, so writing ``line`` as text produces sorted index files. The result is empty if there are no archives.
    """
    blocks = stash(
        read_archive_files(spark, path).mapInArrow(
            _build_sorted_runs, from_arrow_schema(_BLOCK)
        ),
        "runs",
    )
    total_lines = blocks.agg(F.sum(size("lines"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_lines / lines_per_part), spark.sparkContext.defaultParallelism
    )
    boundaries = _sample_partition_boundaries(blocks, num_partitions)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            yield pa.RecordBatch.from_pylist(
                list(_split_block(block, boundaries)), _SLICE
            )

    slices = blocks.mapInArrow(split_blocks, from_arrow_schema(_SLICE))
    sorted_slices = slices.repartitionById(num_partitions, "part").sortWithinPartitions(
        "part", "after"
    )
    merged = sorted_slices.mapInArrow(
        _merge_partitions, "part int, position long, line string"
    )
    fields = split("line", " ", 3)
    parsed = merged.withColumns(
        {
            "url_key": fields[0],
            "timestamp": fields[1],
            "capture": from_json(fields[2], CAPTURE_FIELDS),
        }
    )
    return parsed.select(
        "part", "position", "url_key", "timestamp", inline(array("capture")), "line"
    )


def capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures that match a URL's normalized key, oldest first."""
    return index.where(col("url_key") == url_key(url)).orderBy("part", "position")


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each archive's sorted index lines in blocks. ``after`` is the line preceding the block in its run."""
    for name, content in iter_files(batches):
        captures = (capture for capture, _ in parse_archive(name, content))
        lines = sorted(
            _format_index_line(capture)
            for capture in captures
            if capture["record_type"] in _INDEXED_TYPES
        )
        blocks = [
            {
                "run": name,
                "after": lines[start - 1] if start else "",
                "lines": lines[start : start + BLOCK_LINES],
            }
            for start in range(0, len(lines), BLOCK_LINES)
        ]
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK)


def _format_index_line(capture: dict) -> str:
    timestamp = re.sub(r"\D", "", capture["captured_at"])[:14].ljust(14, "0")
    return f"{url_key(capture['url'] or '')} {timestamp} {json.dumps(capture, separators=(',', ':'))}"


def _sample_partition_boundaries(blocks: DataFrame, num_parts: int) -> list[str]:
    """Estimate the lower bound of every partition but the first, using a fixed number of samples per partition."""
    lines = blocks.select(explode("lines").alias("line"))
    sample = sorted(
        row.line
        for row in lines.orderBy(xxhash64("line"))
        .limit(num_parts * _SAMPLES_PER_PART)
        .collect()
    )
    return (
        sorted(
            {sample[len(sample) * part // num_parts] for part in range(1, num_parts)}
        )
        if sample
        else []
    )


def _split_block(block: dict, boundaries: Sequence[str]) -> Iterator[dict]:
    """Split a block at the partition boundaries. A run's first slice in each partition has an empty ``after``."""
    previous_part = bisect_right(boundaries, block["after"])
    for part, lines in groupby(
        block["lines"], lambda line: bisect_right(boundaries, line)
    ):
        yield block | {
            "part": part,
            "lines": list(lines),
            "after": block["after"] if part == previous_part else "",
        }


def _merge_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, slices in groupby(_rows(batches), lambda row: row["part"]):
        merged = merge_runs(_open_runs(slices))
        position = 0
        while lines := list(islice(merged, _OUTPUT_LINES)):
            positions = pa.array(range(position, position + len(lines)), pa.int64())
            partition_ids = pa.array([part] * len(lines), pa.int32())
            yield pa.record_batch(
                {"part": partition_ids, "position": positions, "line": lines}
            )
            position += len(lines)


def _open_runs(slices: Iterator[dict]) -> list[Iterator[str]]:
    """Return an iterator for each run in a partition, all backed by one stream of slices sorted by ``after``.

    This matches the order in which the merge exhausts the preceding slices. When a run's slice ends, its next slice is
    therefore at the head of the stream, and only one slice per run is held in memory.
    """
    next_slice = next(slices, None)

    def iter_run_lines(current_slice: dict) -> Iterator[str]:
        nonlocal next_slice
        yield from current_slice["lines"]
        while next_slice is not None and next_slice["run"] == current_slice["run"]:
            current_slice, next_slice = next_slice, next(slices, None)
            yield from current_slice["lines"]

    runs = []
    while next_slice is not None and not next_slice["after"]:
        runs.append(iter_run_lines(next_slice))
        next_slice = next(slices, None)
    return runs


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def archived_pages(
    spark: SparkSession, data_dir: str, captured_at: datetime = datetime(1970, 1, 1)
) -> DataFrame:
    """Archive every page, writing revisit records for duplicate payloads, and return the merged capture index."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, captured_at)
    return index_archives(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "part",
        "position",
    )
