"""Registry cell rules: the entity key and the canonical form used for fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.common import col_of

# Characters kept in an entity key part: Unicode letters, decimal digits, '_' and '-'.
KEY_DROP = r"[^\p{L}\p{Nd}_-]"
# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
# Groups: sign, whole digits, fraction after them, fraction alone, exponent.
DECIMAL_TEXT = r"^([+-]?)(?:([0-9]+)(?:\.([0-9]*))?|\.([0-9]+))(?:[eE]([+-]?[0-9]+))?$"
# Whole numbers as most cells write them; dropping their leading zeros gives the same text as reading them as decimals.
SHORT_NUMBER = r"^[0-9]{1,18}$"
# An element of a list text: quoted text, or anything bare up to the next comma.
LIST_ELEMENT = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^\s'"\[\],][^'"\[\],]*+"""
LIST_TEXT = rf"^\[\s*+(?:(?:{LIST_ELEMENT})\s*+(?:,\s*+|(?=\])))*+\]$"
# Cell texts that mean "missing" after trimming.
BLANK_TOKENS = ["", "nan", "None"]


def key_part(c: str | Column) -> Column:
    return F.regexp_replace(F.upper(F.coalesce(col_of(c), F.lit(""))), KEY_DROP, "")


def airframe_key(manufacturer: str | Column, model: str | Column, serial: str | Column) -> Column:
    """Normalised manufacturer|model|serial; all blank gives '||'."""
    return F.concat_ws("|", key_part(manufacturer), key_part(model), key_part(serial))


def strip_text(c: Column) -> Column:
    """Trim Unicode white space at both ends (not only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _parse_list(t: Column) -> Column:
    """Elements of a list text such as ['b', None], or null where the text isn't one list and nothing else.

    A bare None reads as 'None', and text within quotes stays as it is.
    """
    elements = F.transform(F.regexp_extract_all(t, F.lit(LIST_ELEMENT), F.lit(0)), lambda element: F.when(
        F.rlike(element, F.lit("""^['"]""")), F.substr(element, F.lit(2), F.length(element) - 2)).otherwise(F.trim(element)))
    return F.when(F.rlike(t, F.lit(LIST_TEXT)), elements)


def _number_text(t: Column) -> Column:
    """One text per numeric value, however it is written and however long it is.

    Numbers of moderate size read as usual. Others are written as their
    digits without outer zeros, 'E', and the power of ten of the last digit.
    """
    def part(group: int) -> Column:
        return F.regexp_extract(t, DECIMAL_TEXT, group)

    fraction = F.coalesce(F.nullif(part(3), F.lit("")), part(4))
    digits = F.ltrim(F.concat(part(2), fraction), F.lit("0"))
    short = F.rtrim(digits, F.lit("0"))
    power = (F.coalesce(F.nullif(part(5), F.lit("")), F.lit("0")).try_cast("decimal(38,0)")
             - F.length(fraction) + F.length(digits) - F.length(short))
    exact = t.try_cast("decimal(38,18)")
    usual = F.when(exact == F.floor(exact), exact.cast("decimal(38,0)").cast("string")).otherwise(
        F.regexp_replace(exact.cast("string"), r"0+$", ""))
    sign = F.when(part(1) == "-", F.lit("-")).otherwise(F.lit(""))
    return (F.when(short == "", F.lit("0"))
            .when((power >= -18) & (F.length(short) + power <= 20), usual)
            .otherwise(F.concat(sign, short, F.lit("E"), power.cast("string"))))


def _canonical(p: Column) -> Column:
    """First rule that applies: list text -> sorted elements joined by '|'; blank, 'nan', 'None'
    or null -> ''; decimal number -> its one text, unless no double is that large, as with codes
    such as 10E500; otherwise the trimmed text."""
    raw, t = p["raw"], p["t"]
    elements = F.when(t.startswith("["), _parse_list(t))
    return (F.when(t.rlike(SHORT_NUMBER), F.coalesce(F.nullif(F.ltrim(t, F.lit("0")), F.lit("")), F.lit("0")))
            .when(raw.isNull() | t.isin(BLANK_TOKENS), F.lit(""))
            .when(elements.isNotNull(), F.array_join(F.array_sort(elements), "|"))
            .when(t.rlike(DECIMAL_TEXT) & (F.abs(t.try_cast("double")) < float("inf")), F.coalesce(_number_text(t), t))
            .otherwise(t))


def canonical_cells(cols: list[str]) -> Column:
    """Array of the canonical texts of the given cells.

    The rule is written once and applied to each element, which keeps the
    plan small however many columns a table has.
    """
    raw = F.array(*[F.col(c).cast("string") for c in cols])
    return F.transform(F.transform(raw, lambda cell: F.struct(cell.alias("raw"), strip_text(cell).alias("t"))), _canonical)


def with_canonical(df: DataFrame, cols: list[str], prefix: str = "_canon_") -> DataFrame:
    """Add ``{prefix}{c}`` canonical text columns for the given cells."""
    staged = df.withColumn(f"{prefix}all", canonical_cells(cols))
    return staged.withColumns({f"{prefix}{c}": F.col(f"{prefix}all")[i] for i, c in enumerate(cols)}) \
        .drop(f"{prefix}all")


def fingerprint(cols: list[str]) -> Column:
    """SHA-256 of the canonical cells as a JSON array: equal exactly when all cells are equal."""
    return F.sha2(F.to_json(canonical_cells(cols)), 256)


def with_fingerprint(df: DataFrame, cols: list[str], name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the given cells' canonical content."""
    return df.withColumn(name, fingerprint(cols))
