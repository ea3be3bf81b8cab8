"""A two-level index that maps URLs to the locations of their captures in web archives.

Captures are sorted by a reversed-host key, such as ``org,example,blog)/a?b``, so that a site's pages are contiguous.
The sorted lines are split into gzip blocks, and a sparse block index stores each block's first key. A lookup is a
binary search of the block index, a range read of the block, and a binary search within it. The index is
range-partitioned into shard files, each with its own block index as a footer, so neither builds nor lookups need to
load the whole index.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    to_json,
    when,
)

from dinertrail.llm.columns import ascii_lower, let
from dinertrail.llm.file_tasks import map_rows, make_gzip_member_reader, get_task_count
from dinertrail.llm.warc import LOCATION_SCHEMA, target_uri
from dinertrail.llm.warc_records import compress
from dinertrail.operators.reshape import constant_table
from dinertrail.sources.large_files import open_task_file_system
from dinertrail.storage.files import Folder

BLOCK_LINES = 256

# These limits bound the size of the broadcast shard list. Truncating its keys can only add a shard to a lookup.
MAX_SHARDS = 20_000
_SHARD_KEY_CHARACTERS = 256


def build_url_key(url: Column | str) -> Column:
    """Build a URL's sort key from its reversed host labels, path and query. A non-URL value is used as its own key.

    The key ignores the scheme, user info, a leading ``www.``, the port, the host's case and the fragment.
    """

    def to_key(uri: Column) -> Column:
        pattern = r"(?i)\A[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?(\[[^/?#\]]*\]|[^/?#:]*)[^/?#]*/?([^#]*)"
        host, path_and_query = (regexp_extract(uri, pattern, group) for group in (1, 2))
        reversed_host = concat_ws(",", reverse(split(ascii_lower(host), r"\.")))
        return when(
            uri.rlike(pattern), concat(reversed_host, lit(")/"), path_and_query)
        ).otherwise(uri)

    return let(target_uri(url), to_key)


class CaptureIndex:
    """A capture index stored in a folder that must be accessible to every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> CaptureIndex:
        """Index the output of ``warc.list_captures``. A frequently captured URL can span multiple blocks and shards."""
        index = cls(captures.sparkSession, folder)
        index._folder.create()
        path = index._folder.qualified()

        def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
            blocks = itertools.batched(rows, block_lines)
            if (first_block := next(blocks, None)) is None:
                return
            fs, base_path = open_task_file_system(path)
            shard_name = f"{uuid.uuid4().hex}.cdxj.gz"
            block_index = []
            with fs.open_output_stream(
                f"{base_path}/{shard_name}", compression=None
            ) as stream:
                for block in itertools.chain([first_block], blocks):
                    member = compress(
                        "".join(
                            f"{row['key']} {row['entry']}\n" for row in block
                        ).encode()
                    )
                    block_index.append(
                        (block[0]["key"], stream.tell(), stream.write(member))
                    )
                offset = stream.tell()
                length = stream.write(compress(json.dumps(block_index).encode()))
            min_key, max_key = (
                row["key"][:_SHARD_KEY_CHARACTERS]
                for row in (first_block[0], block[-1])
            )
            yield {
                "low": min_key,
                "high": max_key,
                "shard": shard_name,
                "offset": offset,
                "length": length,
            }

        entry = to_json(struct("url", "place", "payload_place"))
        lines = captures.select(build_url_key("url").alias("key"), entry.alias("entry"))
        partitioned = lines.repartitionByRange(
            min(get_task_count(lines), MAX_SHARDS), "key", "entry"
        )
        schema = "low string, high string, shard string, offset bigint, length bigint"
        shards = map_rows(
            partitioned.sortWithinPartitions("key", "entry"), write_shard, schema
        )
        shards.write.parquet(index._folder.child("shards"))
        return index

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose key matches that of any ``url``, once. A null URL matches captures with no URL."""
        keys = urls.select(build_url_key("url").alias("low")).distinct()
        return self._between(keys.withColumn("high", concat("low", lit("\0"))))

    def of_domain(self, domain: str) -> DataFrame:
        """Return the captures for a domain and all of its subdomains."""
        prefix = ",".join(reversed(domain.lower().removeprefix("www.").split(".")))
        key_ranges = [
            (prefix + separator, prefix + chr(ord(separator) + 1)) for separator in "),"
        ]
        return self._between(
            constant_table(self._folder.spark, key_ranges, "low string, high string")
        )

    def _between(self, key_ranges: DataFrame) -> DataFrame:
        """Return the captures with keys from ``low`` (inclusive) to ``high`` (exclusive)."""
        spark = self._folder.spark
        path = self._folder.qualified()
        shard_metadata = sorted(
            map(tuple, spark.read.parquet(self._folder.child("shards")).collect())
        )
        shards = spark.sparkContext.broadcast(shard_metadata)

        def find_blocks(rows: Iterator[dict]) -> Iterator[dict]:
            read_member = make_gzip_member_reader(path)
            load_block_index = functools.lru_cache(maxsize=4)(
                lambda *location: json.loads(read_member(*location))
            )
            for row in rows:
                first = bisect.bisect_left(
                    shards.value,
                    row["low"][:_SHARD_KEY_CHARACTERS],
                    key=lambda shard: shard[1],
                )
                _, end = _find_range_bounds(shards.value, row)
                for _, _, shard, *footer_location in shards.value[first:end]:
                    block_index = load_block_index(shard, *footer_location)
                    start, stop = _find_range_bounds(block_index, row)
                    for _, offset, length in block_index[max(start - 1, 0) : stop]:
                        yield {
                            **row,
                            "shard": shard,
                            "offset": offset,
                            "length": length,
                        }

        def find_entries(rows: Iterator[dict]) -> Iterator[dict]:
            read_member = make_gzip_member_reader(path)
            for block, lookups in itertools.groupby(
                rows, lambda row: (row["shard"], row["offset"], row["length"])
            ):
                lines = [
                    line.split(" ", 1)
                    for line in read_member(*block).decode().split("\n")[:-1]
                ]
                for row in lookups:
                    start, stop = _find_range_bounds(lines, row)
                    yield from ({"entry": entry} for _, entry in lines[start:stop])

        n_partitions = get_task_count(key_ranges)
        by_key = key_ranges.repartitionByRange(
            n_partitions, "low"
        ).sortWithinPartitions("low")
        blocks = map_rows(
            by_key,
            find_blocks,
            "low string, high string, shard string, offset bigint, length bigint",
        )
        by_block = blocks.repartition(
            n_partitions, "shard", "offset"
        ).sortWithinPartitions("shard", "offset")
        capture = from_json(
            "entry",
            f"url string, place {LOCATION_SCHEMA}, payload_place {LOCATION_SCHEMA}",
        )
        return map_rows(by_block, find_entries, "entry string").select(
            inline(array(capture))
        )


def _find_range_bounds(entries: Sequence[Sequence], key_range: dict) -> list[int]:
    """Return the start and end indices of ``key_range`` in sorted entries, each keyed by its first element."""
    return [
        bisect.bisect_left(entries, key_range[bound], key=lambda entry: entry[0])
        for bound in ("low", "high")
    ]
