"""Pseudonymize addresses before a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeyflow.functions.ip import in_any_prefix, ipv4_to_long

BLANK_RAW_LOG = "[ANONYMIZED_RAW_LOG]"


def short_hash(col: Column) -> Column:
    """First 12 lower-case hex digits of the unsalted SHA-256 of the text; null stays null.

    This is pseudonymization, not anonymization: an IPv4 hash can be reversed
    by enumerating the address space.
    """
    return F.substring(F.sha2(col, 256), 1, 12)


def anonymize(df: DataFrame) -> DataFrame:
    """Hash ``src_ip`` and ``dst_ip`` and blank ``raw_log``; absent columns are skipped.

    A row-wise projection: equal addresses give equal hashes, so the address
    graph and its degrees are unchanged, and nothing is shuffled.
    """
    changes = {c: short_hash(F.col(c)) for c in ("src_ip", "dst_ip") if c in df.columns}
    if "raw_log" in df.columns:
        changes["raw_log"] = F.lit(BLANK_RAW_LOG)
    return df.withColumns(changes)


def released_field(name: Column, value: Column) -> Column:
    """The ``value`` of column ``name`` as ``anonymize`` would leave it."""
    return F.when(name.isin("src_ip", "dst_ip"), short_hash(value)).when(name == "raw_log", F.lit(BLANK_RAW_LOG)).otherwise(value)


def salted_hash(col: Column, salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), col), 256)


def anonymize_internal(df: DataFrame, internal_cidrs: tuple[str, ...] | list[str] = ("10.0.0.0/8",),
                       salt: str = "s1", cols: tuple[str, ...] = ("src_ip", "dst_ip")) -> DataFrame:
    """Salted hashes for internal IPv4 addresses only; other IPv4 addresses are kept.

    A value that is not an IPv4 address (IPv6, junk) cannot be classified and is
    hashed too. The same address gives the same value in every column.
    """
    def pseudonym(c: str) -> Column:
        col = F.col(c)
        keep = ipv4_to_long(col).isNotNull() & ~in_any_prefix(col, internal_cidrs)
        return F.when(col.isNull(), F.lit(None).cast("string")).when(keep, col).otherwise(salted_hash(col, salt))
    return df.withColumns({c: pseudonym(c) for c in cols if c in df.columns})
