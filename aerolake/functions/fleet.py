"""Column rules for airline fleet records: seats, connectivity, type names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.functions.common import col_of

# Cabin layout tokens: a class letter and 2-3 seat digits, e.g. J034W024Y266.
LAYOUT_TOKEN = r"[PFJCWSYM]\d{2,3}"
# Class letters of each cabin.
CABIN_CLASS_LETTERS = {
    "first": ["P", "F"],
    "business": ["J", "C"],
    "premium_economy": ["W", "S"],
    "economy": ["Y", "M"],
}
# Manufacturer names looked for in a type name, first match wins.
MANUFACTURERS = ["Airbus", "Boeing", "Embraer"]
# Report label rewrites, applied in order, each to its first occurrence only.
LABEL_REWRITES = [
    ("AIRBUS ", ""),
    ("BOEING ", ""),
    (" (WINGLETS) PASSENGER/BBJ1", ""),
    (" (WINGLETS) PASSENGER/BBJ2", ""),
    (" (WINGLETS) PASSENGER/BBJ3", ""),
    ("/200 ER", "-200ER"),
    ("-200/200 ER", "-200ER"),
]
# The four tracked catalog properties, in change-log order.
TRACKED_PROPERTIES = [
    "connectivity.wifi",
    "connectivity.wifi_provider",
    "cabin.physical_configuration",
    "operator.sub_fleet_code",
]


def _class_adder(letters: list[str]):
    def add(acc: Column, tok: Column) -> Column:
        return acc + F.when(F.substring(tok, 1, 1).isin(letters), F.substring(tok, 2, 3).cast("int")).otherwise(F.lit(0))
    return add


def seat_classes(layout: str | Column) -> Column:
    """Struct of seats per cabin class and the total (null when 0) from a layout string."""
    tokens = F.regexp_extract_all(F.coalesce(col_of(layout), F.lit("")), F.lit(f"({LAYOUT_TOKEN})"), 1)
    fields = {cabin: F.aggregate(tokens, F.lit(0), _class_adder(letters))
              for cabin, letters in CABIN_CLASS_LETTERS.items()}
    total = fields["first"] + fields["business"] + fields["premium_economy"] + fields["economy"]
    return F.struct(*[v.alias(k) for k, v in fields.items()],
                    F.when(total == 0, F.lit(None).cast("int")).otherwise(total).alias("total"))


def wifi_tier(wifi_enabled: str | Column, high_speed: str | Column) -> Column:
    enabled, fast = col_of(wifi_enabled), col_of(high_speed)
    return (F.when(enabled.eqNullSafe(F.lit("Y")) & fast.eqNullSafe(F.lit("Y")), F.lit("high-speed"))
            .when(enabled.eqNullSafe(F.lit("Y")), F.lit("low-speed"))
            .otherwise(F.lit("none")))


def wifi_provider(high_speed: str | Column) -> Column:
    return F.when(col_of(high_speed).eqNullSafe(F.lit("Y")), F.lit("Starlink")).otherwise(F.lit(None).cast("string"))


def is_yes(flag: str | Column) -> Column:
    return col_of(flag).eqNullSafe(F.lit("Y"))


def manufacturer_of(type_name: str | Column) -> Column:
    upper = F.upper(col_of(type_name))
    out = F.lit(None).cast("string")
    for name in reversed(MANUFACTURERS):
        out = F.when(F.contains(upper, F.lit(name.upper())), F.lit(name)).otherwise(out)
    return out


def model_of(type_name: str | Column) -> Column:
    """The first 'A' with three digits anywhere in the name, else its first three digits in a row."""
    name = col_of(type_name)
    return F.coalesce(F.regexp_substr(name, F.lit("A[0-9]{3}")), F.regexp_substr(name, F.lit("[0-9]{3}")))


def variant_of(type_name: str | Column) -> Column:
    digits = F.regexp_extract(col_of(type_name), r"-(\d+)", 1)
    return F.when(digits != "", digits).otherwise(F.lit(None).cast("string"))


def replace_first(text: Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of a literal substring.

    An anchored lazy prefix matches once, so the expression stays linear when
    several rewrites are chained.
    """
    replacement = new.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(text, "(?s)^(.*?)" + re.escape(old), "$1" + replacement)


def type_label(full_name: str | Column) -> Column:
    """Short report label of a type name; missing or '' is 'Unknown'."""
    name = col_of(full_name)
    label = name
    for old, new in LABEL_REWRITES:
        label = replace_first(label, old, new)
    label = F.trim(label)
    return F.when(name.isNull() | (name == ""), F.lit("Unknown")).otherwise(label)
