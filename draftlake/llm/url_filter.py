"""URL allowlist and blocklist rules, looked up in a memory-mapped array of sorted digests.

Tasks sort the rules by 64-bit xxhash and write them to shared storage. Each executor fetches the
files once and memory-maps them, so its workers share one copy and load only the pages they access.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from draftlake.errors import TableTooLargeError
from draftlake.llm.arrays import find_in_sorted, runs
from draftlake.plans.workspace import new_scratch_path, materialize
from draftlake.sources.filesystem import Folder

ALLOW, BLOCK = "allow", "block"
SEGMENT_BYTES = 64 * 1024 * 1024
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


@dataclass(frozen=True)
class UrlRules:
    """URL rule index: its files, segment count and distinct (host label count, path length) pairs."""

    files: tuple[str, ...]
    segments: int
    shapes: tuple[tuple[int, int], ...]

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        max_bytes: int = 8 * 1024**3,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "UrlRules":
        """Build an index from `rules` (host, path, action), where action is `allow` or `block`.

        A null or empty path matches every path; other paths get a leading `/` if it is missing.
        Rules with no host or an unknown action are ignored. If a rule has both actions, `block`
        takes precedence. `max_bytes` limits the index's disk usage on each executor.
        """
        host = _ascii_lower(col("host"))
        path = regexp_replace(coalesce("path", lit("")), r"\A(?=[^/])", "/")
        hashed_rules = materialize(
            rules.filter((host != "") & col("action").isin(ALLOW, BLOCK))
            .groupBy(
                concat(host, path).alias("rule"),
                array(size(split(host, r"\.")), length(path)).alias("shape"),
            )
            .agg(bool_or(col("action") == BLOCK).alias("blocks"))
            .withColumn("digest", xxhash64("rule"))
        )
        index_bytes, shapes = hashed_rules.agg(
            F.sum(octet_length("rule") + 13), collect_set("shape")
        ).first()
        if (index_bytes or 0) > max_bytes:
            raise TableTooLargeError(
                f"the URL rules take {index_bytes} bytes; raise max_bytes"
            )
        num_segments = math.ceil((index_bytes or 1) / segment_bytes)

        spark = rules.sparkSession
        folder = Folder(spark, new_scratch_path(spark, "url-rules"))
        (
            hashed_rules.select(
                "digest",
                "rule",
                "blocks",
                pmod("digest", num_segments).alias("segment"),
            )
            .groupBy("segment")
            .applyInArrow(_serialize_segment, "content binary")
            # The text sink writes each value's raw bytes unchanged.
            .select(col("content").cast("string"))
            .write.option("maxRecordsPerFile", 1)
            .text(folder / "index", compression="none")
        )
        files = tuple(
            name
            for name in folder.names("index")
            if name.startswith("part-") and folder.size(f"index/{name}")
        )
        for name in files:
            spark.sparkContext.addFile(folder / f"index/{name}")
        return cls(files, num_segments, tuple(sorted(map(tuple, shapes))))

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Apply the rules to `url`, adding or replacing `host`, `path`, `rule` and `verdict`.

        A rule matches URLs on its host or any subdomain whose path starts with the rule's path.
        The longest match wins, with ties broken by the longer host. If no rule matches, as for a
        null or malformed URL, `rule` is null and the verdict is `default`. Rows are evaluated
        independently, without a shuffle.
        """

        @arrow_udf("rule string, blocks boolean")
        def find_longest_match(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            mmaps = [pa.memory_map(SparkFiles.get(name)) for name in self.files]
            index = DigestIndex(
                [next(iter(pa.ipc.open_stream(f))) for f in mmaps], self.segments
            )
            for keys, digests in batches:
                yield index.longest_listed(keys, digests)

        shapes = lit([list(shape) for shape in self.shapes]).cast("array<array<int>>")
        keys = array_distinct(
            transform(
                shapes,
                lambda shape: concat(
                    call_function("substring_index", col("host"), lit("."), -shape[0]),
                    left("path", shape[1]),
                ),
            )
        )
        is_blocked = col("rule.blocks")
        verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
        return (
            pages.withColumns({"host": url_host("url"), "path": url_path("url")})
            .withColumn(
                "rule",
                find_longest_match(keys, transform(keys, lambda key: xxhash64(key))),
            )
            .withColumns({"rule": col("rule.rule"), "verdict": verdict})
        )


class DigestIndex:
    """Batches of (digest, rule, blocks), sorted by digest and partitioned by `digest % num_segments`."""

    def __init__(self, batches: list[pa.RecordBatch], num_segments: int):
        self._batches = {
            batch["digest"][0].as_py() % num_segments: batch for batch in batches
        }
        self._segments = num_segments

    def longest_listed(
        self, keys: pa.ListArray, digests: pa.ListArray
    ) -> pa.StructArray:
        """Return the longest matching rule per key list (the last on ties), or null fields if none."""
        flat_keys = keys.flatten()
        hashes = digests.flatten().to_numpy()
        matched, is_blocked = np.zeros((2, len(hashes)), bool)
        segment_ids = hashes % self._segments
        for segment, batch in self._batches.items():
            key_idx = np.flatnonzero(segment_ids == segment)
            rule_digests = batch["digest"].to_numpy()
            found, positions = find_in_sorted(rule_digests, hashes[key_idx])
            key_idx = key_idx[found]
            # Rules with colliding digests are adjacent; compare full strings to confirm a match.
            while len(key_idx):
                entries = batch.take(positions)
                is_equal = np.asarray(
                    pc.equal(entries["rule"], flat_keys.take(key_idx))
                )
                matched[key_idx[is_equal]], is_blocked[key_idx[is_equal]] = (
                    True,
                    np.asarray(entries["blocks"])[is_equal],
                )
                has_next = ~is_equal & (positions + 1 < len(rule_digests))
                has_next[has_next] = (
                    rule_digests[positions[has_next] + 1] == hashes[key_idx[has_next]]
                )
                key_idx = key_idx[has_next]
                positions = positions[has_next] + 1

        hits = np.flatnonzero(matched)
        rows = np.repeat(np.arange(len(keys)), keys.value_lengths())[hits]
        lengths = pc.utf8_length(flat_keys.take(hits)).to_numpy()
        row_starts = runs(rows)[0]
        best_idx = np.full(len(keys), -1)
        best_idx[rows[row_starts]] = hits[
            np.lexsort((-hits, -lengths, rows))[row_starts]
        ]
        best_idx = pa.array(best_idx, mask=best_idx < 0)
        return pa.StructArray.from_arrays(
            [flat_keys.take(best_idx), pa.array(is_blocked).take(best_idx)],
            ["rule", "blocks"],
        )


def _serialize_segment(rules: pa.Table) -> pa.Table:
    sorted_rules = rules.drop_columns("segment").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, sorted_rules.schema) as writer:
        writer.write_table(sorted_rules)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
