"""Parse and aggregate tab-separated gateway traffic logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import evaluate_once, sum_or_zero
from tallymill.functions.layouts import TAB
from tallymill.functions.numbers import checked_add, checked_sum, parse_long
from tallymill.functions.times import from_micros
from tallymill.operators.validation import filter_invalid_rows, filter_valid_rows
from tallymill.plans.ordering import running_totals


@dataclass(frozen=True)
class LogLayout:
    """The 0-based index of each field in a log line.

    The phone, upload and download fields are required; the others may be missing. Set `line_id`
    for gateways that number their lines.
    """

    time: int = 0
    phone: int = 1
    device: int = 2
    cell: int = 3
    host: int = 4
    up_flow: int = 7
    down_flow: int = 8
    status: int = 9
    line_id: int | None = None

    @property
    def required_fields(self) -> int:
        return max(self.phone, self.up_flow, self.down_flow) + 1


STANDARD_LAYOUT = LogLayout()


def parse_flows(
    lines_df: DataFrame,
    layout: LogLayout = STANDARD_LAYOUT,
    *,
    keep_empty: bool | Column = False,
) -> DataFrame:
    """Add `fields`, `field_count`, `phone`, `up_flow`, `down_flow` and `reason` to log lines.

    For compatibility with existing summaries, empty fields are dropped by default, which shifts
    later fields left. `keep_empty` preserves field positions. `reason` is the first failed check
    (`blank`, `short`, `no_phone`, `bad_upload`, `bad_download`), or null for a valid line.
    """
    reason = (
        F.when((F.col("field_count") == 0) | (F.col("line") == ""), "blank")
        .when(F.col("field_count") < layout.required_fields, "short")
        .when(F.col("phone") == "", "no_phone")
        .when(F.col("up_flow").isNull(), "bad_upload")
        .when(F.col("down_flow").isNull(), "bad_download")
    )
    raw_fields = F.split("line", TAB)
    fields = F.when(F.lit(keep_empty), raw_fields).otherwise(
        F.array_remove(raw_fields, "")
    )
    parsed_values = F.struct(
        F.coalesce(F.array_size("fields"), F.lit(0)).alias("field_count"),
        F.get("fields", layout.phone).alias("phone"),
        parse_long(F.get("fields", layout.up_flow)).alias("up_flow"),
        parse_long(F.get("fields", layout.down_flow)).alias("down_flow"),
    )
    return (
        lines_df.withColumn("fields", evaluate_once(fields))
        .withColumn("values", evaluate_once(parsed_values))
        .select(*lines_df.columns, "fields", "values.*")
        .withColumn("reason", reason)
    )


def parse_records(
    lines_df: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Apply `parse_flows` with empty fields preserved and add the typed optional fields.

    Empty names, timestamps that are not 1 to 13 digits of epoch milliseconds and statuses that
    are not three digits become null without invalidating the line.
    """

    def get_field(index: int) -> Column:
        return F.nullif(F.get("fields", index), F.lit(""))

    typed_columns = {
        "event_time": from_micros(
            parse_long(get_field(layout.time), "[0-9]{1,13}") * 1000
        ),
        "device": get_field(layout.device),
        "cell": get_field(layout.cell),
        "host": get_field(layout.host),
        "status": parse_long(get_field(layout.status), "[0-9]{3}").cast("int"),
    }
    if layout.line_id is not None:
        typed_columns["line_id"] = parse_long(get_field(layout.line_id))
    elif "line_id" not in lines_df.columns:
        typed_columns["line_id"] = F.lit(None).cast("long")
    return parse_flows(lines_df, layout, keep_empty=True).withColumns(typed_columns)


def bad_log_lines(
    lines_df: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the input rows that would fail a strict summary, with `field_count` and `reason`."""
    return filter_invalid_rows(parse_flows(lines_df, layout)).select(
        *lines_df.columns, "field_count", "reason"
    )


def log_file_quality(
    lines_df: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Count total lines, invalid lines and valid lines with shifted fields per `log_file`."""
    is_valid = F.col("reason").isNull()
    has_empty_field = F.array_contains(
        F.slice(F.split("line", TAB), 1, layout.required_fields), ""
    )
    return (
        parse_flows(lines_df, layout)
        .groupBy("log_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_valid).alias("bad_lines"),
            F.count_if(is_valid & has_empty_field).alias("shifted_lines"),
        )
    )


def with_total_flow(flows_df: DataFrame) -> DataFrame:
    return flows_df.withColumn("total_flow", checked_add("up_flow", "down_flow"))


def flow_summary(flows_df: DataFrame) -> DataFrame:
    """Sum `(phone, up_flow, down_flow)` rows per phone. A 64-bit overflow fails the job."""
    sum_exprs = (
        checked_sum(col_name).alias(col_name) for col_name in ("up_flow", "down_flow")
    )
    return with_total_flow(flows_df.groupBy("phone").agg(*sum_exprs))


def summarize_log(
    lines_df: DataFrame,
    layout: LogLayout = STANDARD_LAYOUT,
    *,
    lenient: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse and validate raw log lines, then aggregate them with `flow_summary`."""
    parsed_df = parse_flows(lines_df, layout, keep_empty=keep_empty)
    return flow_summary(filter_valid_rows(parsed_df, lenient=lenient))


def rank_subscribers(summary_df: DataFrame) -> DataFrame:
    """Rank subscribers by descending traffic, as `(place, phone, total_flow, running_total)`."""
    return running_totals(
        summary_df.select("phone", "total_flow"),
        [F.desc("total_flow"), "phone"],
        {"place": F.lit(1), "running_total": F.col("total_flow")},
    ).select("place", "phone", "total_flow", "running_total")


def field_shift_audit(
    lines_df: DataFrame, layout: LogLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compare each phone's traffic with empty fields dropped versus preserved, in a single scan."""
    is_aligned = F.col("aligned")
    variants_df = lines_df.select(
        "line", F.explode(F.lit([False, True])).alias("aligned")
    )
    flows_df = filter_valid_rows(
        parse_flows(variants_df, layout, keep_empty=is_aligned), lenient=True
    )
    volume = F.col("up_flow") + F.col("down_flow")
    totals_df = flows_df.groupBy("phone").agg(
        sum_or_zero(F.when(~is_aligned, volume)).alias("shifted_total"),
        sum_or_zero(F.when(is_aligned, volume)).alias("aligned_total"),
    )
    return totals_df.withColumn(
        "difference", F.col("shifted_total") - F.col("aligned_total")
    )
