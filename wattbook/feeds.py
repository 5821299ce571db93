"""Definitions of a market's three price feeds, plus shared constants, keys and schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Reports use wall-clock times in this time zone. Dates before FIRST_DAY are not published.
MARKET_ZONE = "America/Chicago"
FIRST_DAY = date(2022, 1, 1)

# Maps each ancillary-service code to its published curve name.
SERVICE_CURVES = {
    "NSPIN": "nonspin",
    "REGDN": "regdown",
    "REGUP": "regup",
    "RRS": "spin",
}

# Service prices are market-wide; they are published once under each of these hubs.
SERVICE_HUBS = (
    "ANCSVCS_HB_NORTH",
    "ANCSVCS_HB_SOUTH",
    "ANCSVCS_HB_WEST",
    "ANCSVCS_HB_HOUSTON",
    "ANCSVCS_HB_PAN",
)

# Real-time prices at or above this threshold, in dollars per MWh, count as spikes.
SPIKE_PRICE = 100.0

ENERGY_CURVES = ("dam", "rtm")
ANCILLARY_CURVES = tuple(SERVICE_CURVES.values())

# An hour is keyed by its wall-clock time plus a flag for the second occurrence of the hour repeated
# when DST ends. The time column is `date` in reports and files, and `hour_start` in the price table.
FLAG_COLUMN = "repeated_hour_flag"
HOUR_KEYS = ("date", FLAG_COLUMN)
STORED_HOUR_KEYS = ("hour_start", FLAG_COLUMN)
NODE_KEYS = ("iso", "node")
SERIES_KEYS = ("curve", *NODE_KEYS)
SERIES_MONTH_KEYS = (*SERIES_KEYS, "year_month")
MARKET_DAY_KEYS = ("iso", "partition_date")
PRICE_COLUMNS = (*SERIES_MONTH_KEYS, *STORED_HOUR_KEYS, "price")
PRICE_SCHEMA = (
    "curve string, iso string, node string, year_month string,"
    " hour_start timestamp_ntz, repeated_hour_flag int, price double"
)

# Raw schema shared by all feeds. Columns that a feed does not provide are null.
RAW_TYPES = {
    "delivery_date": "string",
    "hour_ending": "string",
    "delivery_hour": "int",
    "delivery_interval": "int",
    "node": "string",
    "ancillary_type": "string",
    "price": "double",
    "dst_flag": "string",
}


@dataclass(frozen=True)
class Field:
    """A report column's names in the file header, the loaded table and the raw schema."""

    header: str
    loaded: str
    raw: str


@dataclass(frozen=True)
class Feed:
    """A report type, defined by its object key prefix and its columns."""

    name: str
    key_prefix: str
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def loaded_schema(self) -> str:
        return ", ".join(
            f"{field.loaded} {RAW_TYPES[field.raw]}" for field in self.fields
        )


# Key prefixes and header names are defined by the market operator.
DAM = Feed(
    "dam",
    "00012331",
    (
        Field("DeliveryDate", "delivery_date", "delivery_date"),
        Field("HourEnding", "hour_ending", "hour_ending"),
        Field("SettlementPoint", "settlement_point", "node"),
        Field("SettlementPointPrice", "settlement_point_price", "price"),
        Field("DSTFlag", "dst_flag", "dst_flag"),
    ),
)
AS = Feed(
    "as",
    "00012329",
    (
        Field("DeliveryDate", "delivery_date", "delivery_date"),
        Field("HourEnding", "hour_ending", "hour_ending"),
        Field("AncillaryType", "ancillary_type", "ancillary_type"),
        Field("MCPC", "mcpc", "price"),
        Field("DSTFlag", "dst_flag", "dst_flag"),
    ),
)
RTM = Feed(
    "rtm",
    "00012301",
    (
        Field("DeliveryDate", "delivery_date", "delivery_date"),
        Field("DeliveryHour", "delivery_hour", "delivery_hour"),
        Field("DeliveryInterval", "delivery_interval", "delivery_interval"),
        Field("SettlementPointName", "settlement_point_name", "node"),
        Field("SettlementPointPrice", "settlement_point_price", "price"),
        Field("DSTFlag", "dst_flag", "dst_flag"),
    ),
)
FEEDS = (DAM, AS, RTM)
