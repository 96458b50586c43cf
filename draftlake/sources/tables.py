"""The input tables and their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

SCHEMAS = {
    "pro_picks": """
        line_no bigint, gameid string, league string, side string, position string,
        champion string, result tinyint, ban string, patch string, played_at timestamp,
        teamname string, notes string""",
    "ladder_picks": """
        line_no bigint, region string, matchid string, teamid bigint, champion string,
        result boolean, position string, ban string, player_id bigint, tier string,
        patch string, played_at timestamp, fetched_at timestamp""",
    "delivered_files": "file_id bigint, feed string, received_at timestamp, content string",
    "saved_examples": """
        example_id bigint, league string, split string, blue_champions array<bigint>,
        red_champions array<bigint>, result_binary int""",
    "draft_requests": """
        request_id bigint, player_id bigint, requested_at timestamp, allies array<bigint>,
        enemies array<bigint>, bans array<bigint>, region string, tier string,
        from_day date, to_day date""",
    "champions": "champion string, champion_idx bigint",
    "champion_aliases": "spelling string, champion string",
    "champion_vectors": "champion_idx bigint, synergy_vec array<float>, neural_vec array<float>",
    "dense_layers": "layer int, unit int, w array<float>, bias float",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files.agg(count("*"), digest).first())
