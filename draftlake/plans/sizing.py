"""Size checks to run before broadcasting a DataFrame or collecting it to the driver."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from draftlake.errors import TableTooLargeError

BROADCAST_ROWS_SETTING = "spark.draftlake.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MEMORY_BUDGET_SETTING = "spark.draftlake.memory.maxBytes"
DEFAULT_MEMORY_BUDGET = 512 * 1024 * 1024
PROBE_ROWS = 1_000


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables' combined size is within the broadcast row and byte limits."""
    setting = tables[0].sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    max_rows = int(setting)
    row_sizes = [
        table.selectExpr(f"{_bytes_sql(table.schema)} AS size") for table in tables
    ]
    combined_sizes = reduce(DataFrame.union, row_sizes).limit(max_rows + 1)
    ((row_count, total_bytes),) = combined_sizes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).collect()
    return row_count <= max_rows and total_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limits; otherwise return it unchanged.

    The size check evaluates `df`, so pass a stored or materialized DataFrame.
    """
    return broadcast(df) if fits_broadcast(df) else df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table, raising instead of truncating if it exceeds `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise TableTooLargeError(f"{description} has more than {max_rows} rows")
    return arrow_table


def memory_budget(spark: SparkSession) -> int:
    """Return the memory limit, in bytes, for a single model table or champion matrix."""
    return int(spark.conf.get(MEMORY_BUDGET_SETTING, str(DEFAULT_MEMORY_BUDGET)))


def collect_within_budget(
    df: DataFrame, description: str, row_bytes: int | None = None
) -> pa.Table:
    """Collect `df` as an Arrow table, raising if it exceeds `memory_budget`.

    If `row_bytes` is omitted, a result with fewer than `PROBE_ROWS` rows that fits the budget is
    returned directly. For larger results, `row_bytes` is estimated from the largest row.
    """
    budget = memory_budget(df.sparkSession)
    if row_bytes is None:
        probe = df.limit(PROBE_ROWS).toArrow()
        if probe.num_rows < PROBE_ROWS and probe.nbytes <= budget:
            return probe
        row_bytes = df.selectExpr(f"max({_bytes_sql(df.schema)})").first()[0]
    max_rows = min(budget // row_bytes, 2**31 - 2)
    return collect_bounded(
        df, max_rows, f"{description}, which {MEMORY_BUDGET_SETTING} bounds,"
    )


def _bytes_sql(kind: DataType, value_sql: str = "") -> str:
    """Build a SQL expression that estimates the size in bytes of `value_sql` in a Spark row."""
    if isinstance(kind, StructType):
        prefix = f"{value_sql}." if value_sql else ""
        return " + ".join(
            _bytes_sql(field.dataType, f"{prefix}`{field.name}`") for field in kind
        )
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(kind, ArrayType):
        item_size_sql = _bytes_sql(kind.elementType, "item")
        if "item" in item_size_sql:
            return f"8L + coalesce(aggregate({value_sql}, 0L, (size, item) -> size + {item_size_sql}), 0)"
        return f"8L + coalesce(array_size({value_sql}), 0) * ({item_size_sql})"
    return "8L"
