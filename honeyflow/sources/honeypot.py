"""Parse honeypot firewall syslog lines into hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeyflow.operators.taxonomy import classify_attack
from honeyflow.schemas import HIT_COLUMNS

# A honeypot drop, ignoring case:
#   HONEYPOT: in:<iface> out:<..>, ... proto <word> [(<flags>)], <IPv4>:<port>-><IPv4>:<port>, len <n>
# Groups: 1 interface, 2 protocol, 3 flags, 4 source, 5 source port, 6 destination,
# 7 destination port, 8 length. ICMP lines (no ports) and IPv6 lines cannot match.
HIT_PATTERN = (
    r"(?i)HONEYPOT:.*?in:(\S+)\s+out:[^,]*,.*?proto (\w+)(?: \(([^)]*)\))?,\s*"
    r"([0-9]{1,3}(?:\.[0-9]{1,3}){3}):([0-9]+)->([0-9]{1,3}(?:\.[0-9]{1,3}){3}):([0-9]+),\s*len ([0-9]+)"
)

# The whole line around a hit, and its groups one per line. The flags come last, as only they may hold line breaks.
HIT_LINE = f"(?s:^.*?){HIT_PATTERN}(?s:.*)$"
GROUP_ORDER = (1, 2, 4, 5, 6, 7, 8, 3)
HIT_GROUPS = "\n".join(f"${i}" for i in GROUP_ORDER)

# The syslog stamp at the start of a line: month name, space-padded day, time.
STAMP_PATTERN = r"^([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{2}):([0-9]{2})"


def syslog_time(line, year: int):
    """The leading ``Mon d hh:mm:ss`` of a line as a UTC time stamp in ``year``."""
    def part(i):
        return F.regexp_extract(line, STAMP_PATTERN, i)

    day = F.try_to_date(F.concat_ws(" ", F.lit(str(year)), part(1), part(2)), "yyyy MMM d")
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day),
        part(3).try_cast("int"), part(4).try_cast("int"), part(5).try_cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def parse_honeypot_log(lines: DataFrame, taxonomy: DataFrame, year: int = 2025,
                       value_col: str = "value") -> DataFrame:
    """One hit per matching line (repeated lines give repeated hits).

    Non-matching lines (other system messages, ICMP without ports, IPv6) are
    dropped without error. The line is kept unchanged as ``raw_log``; captured
    text keeps its case. A narrow projection plus a filter: no shuffle. The
    long pattern runs once to find a hit and once for all its groups.
    """
    line = F.col(value_col)
    groups = F.split(F.regexp_replace(line, HIT_LINE, HIT_GROUPS), "\n", 8)

    def group(i):
        return F.col("_groups")[GROUP_ORDER.index(i)]

    hits = lines.where(line.rlike(HIT_PATTERN)).withColumn("_groups", groups).select(
        syslog_time(line, year).alias("hit_ts"),
        group(4).alias("src_ip"),
        group(6).alias("dst_ip"),
        group(5).try_cast("int").alias("src_port"),
        group(7).try_cast("int").alias("dst_port"),
        group(2).alias("protocol"),
        F.nullif(group(3), F.lit("")).alias("tcp_flags"),
        group(1).alias("interface_in"),
        group(8).try_cast("int").alias("packet_len"),
        line.alias("raw_log"),
    )
    return classify_attack(hits, taxonomy, columns=("attack_type",)).select(*HIT_COLUMNS)
