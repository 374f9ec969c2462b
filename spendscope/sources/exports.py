"""Raw vendor billing exports: layout recognition, header mapping and typed fields.

An export is a table whose every column is text, with the vendor's headers.
Its layout is recognised from the header names alone (schema metadata, never
the rows), each canonical field is mapped to one header, and every row is
coerced to typed canonical fields with built-in expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import dimension, strip_ws

FIELDS = ["date", "service", "cost", "region", "provider"]

# Known export layouts, tried in this order. Each names its provider, the
# normalised headers that identify it, and per field the candidate headers in
# order of preference.
KNOWN_LAYOUTS = {
    "aws_cur": {
        "provider": "AWS",
        "signature": ["lineitemusagestartdate"],
        "date": ["lineitemusagestartdate", "usagestartdate"],
        "service": ["productproductname", "lineitemproductcode", "productservicename"],
        "cost": ["lineitemunblendedcost", "lineitemblendedcost", "lineitemnetunblendedcost"],
        "region": ["productregion", "productregioncode", "lineitemavailabilityzone"],
    },
    "aws_cost_explorer": {
        "provider": "AWS",
        "signature": ["service", "unblendedcost"],
        "date": ["startdate", "start", "date", "usagestartdate"],
        "service": ["service", "servicename", "dimension"],
        "cost": ["unblendedcost", "amortizedcost", "netunblendedcost", "cost", "costusd"],
        "region": ["region"],
    },
    "gcp_billing": {
        "provider": "GCP",
        "signature": ["servicedescription"],
        "date": ["usagestartdate", "usagestarttime", "date", "day"],
        "service": ["servicedescription", "service", "skudescription"],
        "cost": ["cost", "costusd", "totalcost"],
        "region": ["locationregion", "location", "region"],
    },
    "azure_cost": {
        "provider": "Azure",
        "signature": ["metercategory"],
        "date": ["usagedatetime", "date", "usagedate", "billingperiodstartdate"],
        "service": ["metercategory", "servicename", "consumedservice"],
        "cost": ["pretaxcost", "costinbillingcurrency", "cost", "actualcost"],
        "region": ["resourcelocation", "location", "region"],
    },
}

# Keywords of the generic layout, per field, in order of preference; a header
# matches when its normalised form contains the keyword.
GENERIC_KEYWORDS = {
    "date": ["date", "day", "time", "period"],
    "service": ["service", "product", "meter", "sku", "category", "resource"],
    "cost": ["cost", "amount", "spend", "charge", "price", "total"],
    "region": ["region", "location", "zone"],
    "provider": ["provider", "cloud", "vendor", "platform"],
}

# Provider of a generic export that names none.
DEFAULT_GENERIC_PROVIDER = "Cloud"
# Service of an export without a service column.
ALL_SERVICES = "All services"


def normalise_header(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


@dataclass(frozen=True)
class ExportMapping:
    """The recognised layout of one export and the header feeding each field."""

    format: str
    headers: dict  # field -> original header or None
    provider_constant: str | None

    def rows(self, source: str) -> list[tuple]:
        return [(source, self.format, f, self.headers.get(f)) for f in FIELDS]


def detect_layout(columns: list[str], overrides: dict | None = None) -> ExportMapping:
    """Recognise an export's layout from its headers and map each canonical field.

    ``overrides`` maps a field to a header and wins over recognition; keyword
    matching can pick a wrong column (for example a cost-centre code), so
    callers can pin a field explicitly.
    """
    normal = [normalise_header(c) for c in columns]
    present = set(normal)
    lookup = {}
    for original, n in zip(columns, normal):
        lookup.setdefault(n, original)
    for name, spec in KNOWN_LAYOUTS.items():
        if all(sig in present for sig in spec["signature"]):
            headers = {}
            for field in ["date", "service", "cost", "region"]:
                headers[field] = next((lookup[c] for c in spec[field] if c in lookup), None)
            headers["provider"] = None
            headers.update(overrides or {})
            return ExportMapping(name, headers, spec["provider"])
    headers = {}
    for field, keywords in GENERIC_KEYWORDS.items():
        headers[field] = next(
            (orig for kw in keywords for orig, n in zip(columns, normal) if kw in n), None
        )
    headers.update(overrides or {})
    return ExportMapping("generic", headers, None)


_ISO_DAY = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z| ?UTC)?$"
_US_DAY = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_day(text: Column) -> Column:
    """The calendar day written at the start of the text, never shifted by a zone.

    Accepts ``yyyy-MM-dd`` with an optional time (``T`` or blank separator,
    optional ``Z`` or ``UTC``) and ``M/d/yyyy``; anything else gives NULL.
    """
    t = strip_ws(text)
    iso = F.when(t.rlike(_ISO_DAY), F.try_to_date(F.regexp_extract(t, _ISO_DAY, 1), "yyyy-MM-dd"))
    us = F.when(t.rlike(_US_DAY), F.try_to_date(t, "M/d/yyyy"))
    return F.coalesce(iso, us)


def parse_money(text: Column) -> Column:
    """Trimmed text as an exact decimal, plain or exponent form; anything else is NULL."""
    return strip_ws(text).try_cast("decimal(38,10)")


def normalize_export(df: DataFrame, source: str, mapping: ExportMapping | None = None, default_provider: str = DEFAULT_GENERIC_PROVIDER) -> DataFrame:
    """Coerce every row of one export to ``source, date, provider, service, region, cost``.

    Nothing is rejected here: a bad date or cost becomes NULL, and a missing
    dimension becomes ``unknown`` (or ``All services`` when the layout has no
    service column at all). An export without a provider column takes
    ``default_provider``. Case and inner spaces of dimensions are kept.
    """
    m = mapping or detect_layout(df.columns)
    h = m.headers

    def col(field: str) -> Column | None:
        return F.col(f"`{h[field]}`") if h.get(field) else None

    if m.provider_constant is not None:
        provider = F.lit(m.provider_constant)
    elif col("provider") is not None:
        provider = dimension(col("provider"))
    else:
        provider = F.lit(default_provider)
    service = dimension(col("service")) if col("service") is not None else F.lit(ALL_SERVICES)
    region = dimension(col("region")) if col("region") is not None else F.lit("unknown")
    date = parse_day(col("date")) if col("date") is not None else F.lit(None).cast("date")
    cost = parse_money(col("cost")) if col("cost") is not None else F.lit(None).cast("decimal(38,10)")
    return df.select(
        F.lit(source).alias("source"),
        date.alias("date"),
        provider.alias("provider"),
        service.alias("service"),
        region.alias("region"),
        cost.alias("cost"),
    )


def reject_reason(df: DataFrame) -> Column:
    """First reason a normalised row is unusable: no date, no cost, or a negative cost."""
    return (
        F.when(F.col("date").isNull(), F.lit("no_date"))
        .when(F.col("cost").isNull(), F.lit("no_cost"))
        .when(F.col("cost") < 0, F.lit("negative_cost"))
    )


def canonical_rows(normalised: DataFrame) -> DataFrame:
    """Sum the kept rows to one row per source, date, provider, service and region."""
    kept = normalised.where(reject_reason(normalised).isNull())
    return kept.groupBy("source", "date", "provider", "service", "region").agg(
        F.sum("cost").cast("decimal(38,10)").alias("cost")
    )
