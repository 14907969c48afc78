"""Decode text exports of flow captures into typed flow records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.schemas import FLOW_COLUMNS

# Field order of the extended export layout; the basic layout has the first ten.
EXTENDED_FIELDS = ("ts", "td", "pr", "sa", "sp", "da", "dp", "pkt", "byt", "fl", "flg", "tos", "bps", "pps", "bpp")
BASIC_FIELD_COUNT = 10
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def capture_name(path: Column) -> Column:
    """The last path segment without ``.csv``: ``sensor002/nfcapd.202506020915.csv`` -> ``nfcapd.202506020915``."""
    return F.regexp_extract(path, r"([^/]+?)(\.csv)?$", 1)


def _number(field: Column) -> Column:
    return field.try_cast("double")


def parse_flow_export(lines: DataFrame, path_col: str = "export_file", line_col: str = "line") -> DataFrame:
    """Split each line into trimmed fields and decide whether it is a flow line.

    Returns every input row with the typed flow columns and ``valid``. A
    line is valid with exactly 15 or exactly 10 fields whose time stamp and
    numeric fields parse. Everything else (headers, summaries, empty, short,
    long or unparseable lines) is invalid and goes to quarantine.
    """
    fields = F.transform(F.split(F.col(line_col), ",", -1), lambda x: F.trim(x))
    n = F.size(fields)

    def f(name: str) -> Column:
        return F.get(fields, EXTENDED_FIELDS.index(name))

    extended = n == len(EXTENDED_FIELDS)
    ts = F.try_to_timestamp(f("ts"), F.lit(TS_FORMAT))
    numbers_ok = (
        _number(f("td")).isNotNull() & _number(f("sp")).isNotNull() & _number(f("dp")).isNotNull()
        & _number(f("pkt")).isNotNull() & _number(f("byt")).isNotNull()
    )
    tos = F.when(extended, _number(f("tos")))
    valid = (
        (extended | (n == BASIC_FIELD_COUNT)) & ts.isNotNull() & numbers_ok
        & (~extended | tos.isNotNull())
    )
    return lines.select(
        F.col(path_col), F.col(line_col),
        ts.alias("flow_start"),
        _number(f("td")).alias("duration_s"),
        f("pr").alias("protocol"),
        f("sa").alias("src_ip"),
        _number(f("sp")).try_cast("int").alias("src_port"),
        f("da").alias("dst_ip"),
        _number(f("dp")).try_cast("int").alias("dst_port"),
        _number(f("pkt")).try_cast("bigint").alias("packets"),
        _number(f("byt")).try_cast("bigint").alias("bytes"),
        F.when(extended, f("flg")).alias("tcp_flags"),
        tos.try_cast("int").alias("tos"),
        capture_name(F.col(path_col)).alias("flow_file"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def read_flow_export(lines: DataFrame, path_col: str = "export_file", line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(flows, quarantine)``: typed flow rows, and the rejected lines with their file.

    One projection over the text rows; no shuffle. Repeated lines give
    repeated rows. The export's own rate fields are ignored: rates are derived
    from bytes, packets and duration like for every other flow.
    """
    parsed = parse_flow_export(lines, path_col, line_col)
    flows = parsed.where(F.col("valid")).select(*FLOW_COLUMNS)
    quarantine = parsed.where(~F.col("valid")).select(F.col(path_col).alias("export_file"), F.col(line_col).alias("line"))
    return flows, quarantine
