"""Parse CSV files into typed picks, tracking the validation status of every file and record.

Files are first split into records, either here from a table of file contents or in `csv_files`
from a file system. Downstream processing is the same for both and requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from draftlake.functions import csv_text
from draftlake.plans.workspace import materialize
from draftlake.sources.feeds import LADDER_FIELDS, PRO, PRO_FIELDS, REGIONS, CsvField

FILE_COLUMNS = ("file_id", "file_path", "feed", "received_at")
RECORD_COLUMNS = (*FILE_COLUMNS, "file_fault", "header", "record_no", "record")
# When a game has several valid deliveries, the latest one by these columns takes precedence.
DELIVERY_ORDER_COLUMNS = ("received_at", "file_id")
ACCEPTED = "accepted"
PICK = "pick"
INCOMPLETE = "incomplete"

_REQUIRED_HEADERS = tuple(
    dict.fromkeys(field.header for field in PRO_FIELDS + LADDER_FIELDS)
)


def delivered_records(files: DataFrame) -> DataFrame:
    """Split the `content` of delivered files into rows with `RECORD_COLUMNS`.

    Every file has a row with `record_no` 0, with `file_fault` set if the file is rejected. An
    accepted file also has a row for each data record, numbered from 1.
    """
    content = col("content")
    content_error = when(content.isNull(), "no_content").when(
        ~csv_text.is_well_quoted(content), "broken_quoting"
    )
    output_records = when(isnull("file_fault"), col("records")).otherwise(
        array(lit(None))
    )
    return (
        files.withColumn("content", csv_text.strip_byte_order_mark(content))
        .withColumn("records", csv_text.split_records(content))
        .withColumn("header", csv_text.header_names(get("records", 0)))
        .withColumn("file_fault", file_fault(content_error))
        .select("*", posexplode(output_records).alias("place", "record"))
        .withColumn("record_no", col("place").cast("bigint"))
        .withColumn("file_path", lit(None).cast("string"))
        .select(*RECORD_COLUMNS)
    )


def file_fault(content_error: Column) -> Column:
    """Return a file's rejection reason, if any, from its `feed`, `header` and `content_error`."""

    def has_each_header_once(fields: Sequence[CsvField]) -> Column:
        required = sorted(field.header for field in fields)
        found = sort_array(F.filter("header", lambda name: name.isin(required)))
        return found.eqNullSafe(lit(required))

    has_valid_header = when(_is_pro(), has_each_header_once(PRO_FIELDS)).otherwise(
        has_each_header_once(LADDER_FIELDS)
    )
    is_known_feed = col("feed").isin(PRO, *REGIONS)
    return coalesce(
        when(~is_known_feed, "unknown_feed"),
        content_error,
        when(~has_valid_header, "bad_header"),
    )


def build_record_audit(records: DataFrame) -> DataFrame:
    """Return an audit row per file and record, with `status`, `fields` and `values` by header name.

    A file's status is 'accepted' or its rejection reason, and its fields are the header names. A
    record's status is 'field_count', 'bad_value', 'incomplete' or 'pick'. In `values`, a duplicate
    header name maps to the value of its first column.
    """
    fields = when(col("record_no") > 0, transform("fields", csv_text.unescape))
    headers = array_distinct("header")
    values_by_header = map_from_arrays(headers, transform(headers, _value_by_header))
    has_values = (col("record_no") > 0) & (col("status") != "field_count")
    return _validate_records(records).select(
        *FILE_COLUMNS,
        "record_no",
        "status",
        fields.when(col("status") == ACCEPTED, col("header")).alias("fields"),
        when(has_values, values_by_header).alias("values"),
    )


def is_quarantined() -> Column:
    """Return whether `status` indicates a rejected file or a malformed record."""
    return ~col("status").isin(ACCEPTED, PICK, INCOMPLETE)


@dataclass(frozen=True)
class ImportedFiles:
    """CSV records parsed once and projected to the requested columns.

    Each record is a pick, an incomplete tournament row, or quarantined. In the picks, `line_no`
    is the 1-based position among a file's data records, including malformed ones.
    """

    rows: DataFrame
    details: Sequence[CsvField] = ()

    @classmethod
    def parse(
        cls,
        records: DataFrame,
        details: Sequence[CsvField] = (),
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "ImportedFiles":
        """Extract the columns cleaning requires, plus `details`, and persist them with `keep`.

        Missing or invalid detail values are null in the resulting picks.
        """
        optional_headers = dict.fromkeys(
            field.header for field in details if field.header not in _REQUIRED_HEADERS
        )
        quarantine_columns = {
            name: when(is_quarantined(), col(name)) for name in ("file_path", "record")
        }
        # Reuse the required columns; repeating the lookups makes generated code too big to compile.
        parsed = (
            _validate_records(records)
            .withColumns(quarantine_columns)
            .select(
                *FILE_COLUMNS,
                "record_no",
                "status",
                "record",
                *[header.lower() for header in _REQUIRED_HEADERS],
                *[
                    _value_by_header(header).alias(header.lower())
                    for header in optional_headers
                ],
            )
        )
        return cls(keep(parsed), details)

    @property
    def pro_picks(self) -> DataFrame:
        """The tournament records that have all six required values."""
        return self._picks(_is_pro(), PRO_FIELDS).drop("feed")

    @property
    def ladder_picks(self) -> DataFrame:
        """The ladder records, with empty values preserved as nulls."""
        return self._picks(~_is_pro(), LADDER_FIELDS).withColumnRenamed(
            "feed", "region"
        )

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the `rejected_files` and `malformed_records` tables, with a reason per row."""
        quarantined = self.rows.filter(is_quarantined()).withColumnRenamed(
            "status", "reason"
        )
        columns = ("file_id", "file_path", "feed", "reason")
        return {
            "rejected_files": quarantined.filter("record_no = 0").select(*columns),
            "malformed_records": quarantined.filter("record_no > 0").select(
                *columns, "record_no", "record"
            ),
        }

    def _picks(
        self, feed_filter: Column, required_fields: Sequence[CsvField]
    ) -> DataFrame:
        fields = {field.name: field for field in (*required_fields, *self.details)}
        return self.rows.filter(feed_filter & (col("status") == PICK)).select(
            "file_id",
            col("record_no").alias("line_no"),
            "feed",
            *[field.typed(col(name)).alias(name) for name, field in fields.items()],
            "received_at",
        )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value, for each column of each accepted file."""
    # The header passes through as record 0, so a file without data still lists its columns.
    fields = when(col("record_no") > 0, csv_text.split_fields(col("record")))
    cells = (
        records.withColumn("fields", fields.when(isnull("file_fault"), col("header")))
        .select("*", posexplode(when(size("fields") == size("header"), col("fields"))))
        .select(
            "file_id",
            (col("pos") + 1).alias("column_no"),
            get("header", col("pos")).alias("column_name"),
            when(col("record_no") > 0, _unescape_field(col("col"))).alias("value"),
        )
    )
    value = col("value")
    column_type = (
        when(count(value) == 0, "empty")
        .when(bool_and(csv_text.is_boolean(value)), "boolean")
        .when(bool_and(csv_text.is_integer(value)), "integer")
        .when(bool_and(csv_text.is_number(value)), "float")
        .otherwise("string")
    )
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        count(value).alias("filled"), column_type.alias("column_type")
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Add each record's `fields` (still escaped), required values and validation `status`."""

    def has_invalid_value(fields: Sequence[CsvField]) -> Column:
        raw_values = [(field, col(field.name)) for field in fields if field.parse]
        parse_failures = [
            text.isNotNull() & field.parse(text).isNull() for field, text in raw_values
        ]
        return array_contains(array(*parse_failures), True)

    is_invalid = when(_is_pro(), has_invalid_value(PRO_FIELDS)).otherwise(
        has_invalid_value(LADDER_FIELDS)
    )
    status = (
        when(col("record_no") == 0, coalesce("file_fault", lit(ACCEPTED)))
        .when(size("fields") != size("header"), "field_count")
        .when(is_invalid, "bad_value")
        .when(
            _is_pro() & isnull(concat(*[field.name for field in PRO_FIELDS])),
            INCOMPLETE,
        )
        .otherwise(PICK)
    )
    return (
        records.withColumn("fields", csv_text.split_fields(col("record")))
        .withColumns(
            {header.lower(): _value_by_header(header) for header in _REQUIRED_HEADERS}
        )
        .withColumn("status", status)
    )


def _is_pro() -> Column:
    return col("feed") == PRO


def _value_by_header(name: Column | str) -> Column:
    """Return the value of the first column with this header, or null if it is empty or missing."""
    return _unescape_field(
        get("fields", array_position("header", name).cast("int") - 1)
    )


def _unescape_field(field: Column) -> Column:
    return csv_text.unescape(nullif(field, lit("")))
