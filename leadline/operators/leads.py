"""Lead-list preparation: key profiling, deduplication, normalisation and segments.

"Keep the first row per key" is written as ``min(struct(order..., values...))``
grouped by the key: an aggregate with map-side partial combining, so a key
shared by a large share of rows (a blank phone, a null key) never gathers its
rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.text import (contact_key, digits_only, fold_accents, is_blank, is_mobile,
                              normalize_email, strip_country_code, strip_country_code_mode)

# Column holding the raw phone of each list type.
PHONE_COLUMN = {"inativa": "phone_1", "ativa": "phone", "carrinho": "celular"}
# Input renames per list type, applied before laying out a list.
COLUMN_MAPS = {
    "inativa": {"phone_1": "phone", "product": "program"},
    "carrinho": {"Area": "area", "celular": "phone", "programa": "program"},
    "ativa": {},
}


def raw_phone(list_type_col: str = "list_type") -> Column:
    """The list type's phone column (phone_1, phone or celular)."""
    lt = F.col(list_type_col)
    expr = None
    for kind, column in PHONE_COLUMN.items():
        expr = (F.when(lt == kind, F.col(column)) if expr is None
                else expr.when(lt == kind, F.col(column)))
    return expr


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the mapped columns that exist, keeping the others."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_mapped(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep only the mapped columns that exist, under their new names."""
    return df.select(*[F.col(k).alias(v) for k, v in mapping.items() if k in df.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*[n for n in names if n in df.columns])


def conform(df: DataFrame, mapping: dict[str, str], drop: Sequence[str] = (), only_mapped: bool = False) -> DataFrame:
    """A delivered list under the column names that the cleaning steps use.

    Headers are trimmed and lower-cased first, so ``mapping`` and ``drop`` name them that way.
    Rows without any value go.  ``only_mapped`` leaves out the columns that ``mapping`` doesn't name.
    """
    held = drop_empty_rows(drop_columns(normalize_headers(df), drop))
    return select_mapped(held, mapping) if only_mapped else rename_columns(held, mapping)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  values: Sequence[str]) -> DataFrame:
    """The first row per key under ``order`` (ascending struct order, unique per key).

    Nulls in ``keys`` form one group.  Output: keys, then ``values``.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(v) for v in values]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def delivered_copy_order() -> list[Column]:
    """Delivered ``copy`` ascending in binary order with nulls last, then ``row_id``."""
    return [F.col("copy").isNull(), F.col("copy"), F.col("row_id")]


def dedup_delivered_copy(leads: DataFrame, per_list: bool = True) -> DataFrame:
    """Keep the first row (smallest row id) per delivered ``copy`` value; all nulls are one value."""
    keys = ["list_type", "copy"] if per_list else ["copy"]
    values = [c for c in leads.columns if c not in keys]
    firsts = first_per_key(leads, keys, ["row_id"], values)
    return firsts.select(*leads.columns)


def standardize(leads: DataFrame, strip_55: bool | str = True) -> DataFrame:
    """Normalise e-mail and phone and build ``copy``; rows without both are dropped.

    ``strip_55`` removes one leading country code, as the cleaning script does;
    the notebook keeps the digits as they are.  A mode name (``always``,
    ``by_length``, ``never``) chooses the rule explicitly.
    """
    rp = raw_phone()
    email = F.col("email")
    valid = (email.isNotNull() & ~is_blank(email) & rp.isNotNull() & ~is_blank(rp))
    if isinstance(strip_55, str):
        phone = strip_country_code_mode(rp, strip_55)
    else:
        phone = strip_country_code(rp) if strip_55 else digits_only(rp)
    out = leads.filter(valid).withColumn("email", normalize_email(email)).withColumn("phone", phone)
    return out.withColumn("std_copy", contact_key("email", "phone"))


def standardize_contacts(leads: DataFrame) -> DataFrame:
    """Normalised leads with a valid mobile, one per list type and phone (smallest row id)."""
    std = standardize(leads).filter(is_mobile("phone"))
    firsts = first_per_key(std, ["list_type", "phone"], ["row_id"], ["row_id", "email", "std_copy"])
    return firsts.select("list_type", "row_id", "email", "phone", F.col("std_copy").alias("copy"))


def profile_key(leads: DataFrame, key: str = "copy", by: Sequence[str] = ("list_type",)) -> DataFrame:
    """Totals, nulls, blanks and duplicates of a key (duplicates: rows minus distinct values,
    all nulls counting as one value)."""
    per_value = leads.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    return per_value.groupBy(*by).agg(
        F.sum("_n").alias("total_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(k.isNotNull() & is_blank(k), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("blank_count"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_count"))


def duplicate_rows(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows whose every other column equals an earlier row's (nulls equal), with the first id."""
    content = [c for c in df.columns if c != id_col]
    groups = (df.groupBy(*content).agg(F.min(id_col).alias("first_row_id"),
                                       F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    renamed = groups.select(*[F.col(c).alias(f"_g_{c}") for c in content], "first_row_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in content]
    joined = df.join(renamed, on=cond, how="inner")
    return joined.filter(F.col(id_col) != F.col("first_row_id")).select(id_col, "first_row_id")


def filter_segment(df: DataFrame, area=None, list_type=None, program=None,
                   type_col: str = "type", area_col: str = "area",
                   program_col: str = "program") -> DataFrame:
    """Case-insensitive exact match on each given value or list of values; nulls fail."""
    def cond(column, wanted):
        values = [wanted] if isinstance(wanted, str) else list(wanted)
        return F.coalesce(F.upper(F.col(column)).isin([v.upper() for v in values]), F.lit(False))

    out = df
    if area is not None:
        out = out.filter(cond(area_col, area))
    if list_type is not None:
        out = out.filter(cond(type_col, list_type))
    if program is not None:
        out = out.filter(cond(program_col, program))
    return out


def cart_program_area(cart: DataFrame) -> DataFrame:
    """Professional area of each cart lead from its accent-folded program."""
    return cart.select("row_id", R.cart_program_area(fold_accents("programa")).alias("area"))


def require_contact(df: DataFrame, email: str = "email", phone: str = "phone") -> DataFrame:
    """Rows whose e-mail and phone are both present and not blank."""
    e, p = F.col(email), F.col(phone)
    return df.filter(e.isNotNull() & ~is_blank(e) & p.isNotNull() & ~is_blank(p))


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows where every column is null."""
    return df.dropna(how="all")


def validate_mobile(df: DataFrame, column: str = "phone", mode: str = "filter",
                    flag: str = "is_movel") -> DataFrame:
    """Keep valid mobiles (``filter``) or add a boolean column (``flag``)."""
    valid = F.coalesce(is_mobile(column), F.lit(False))
    if mode == "filter":
        return df.filter(valid)
    if mode == "flag":
        return df.withColumn(flag, valid)
    raise ValueError(f"unknown mode {mode!r}")


def union_by_name(frames) -> DataFrame:
    """Append frames aligned by column name; absent columns become null, duplicates stay."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def column_max(df: DataFrame, column: str) -> DataFrame:
    """One-row frame holding the column's maximum (nulls ignored)."""
    return df.agg(F.max(column).alias("_max"))


def filter_contact_cap(df: DataFrame, column: str, limit: int | None = None, strict: bool = False,
                       null_as_zero: bool = True) -> DataFrame:
    """Keep rows whose contact count is at most (``strict``: below) ``limit``.

    A missing limit becomes the column maximum (one number, read from a
    one-row aggregate), so strict mode then drops the rows at that maximum.
    """
    value = F.coalesce(F.col(column), F.lit(0)) if null_as_zero else F.col(column)
    if limit is None:
        limit = column_max(df, column).first()["_max"]
        if limit is None:
            return df if not strict else df.limit(0)
    return df.filter(value < limit if strict else value <= limit)


def file_quality(leads: DataFrame) -> DataFrame:
    """Per delivered file: rows, valid mobiles (cleaning rules), blank e-mails and repeated keys.

    One aggregate per (file, list, delivered key) first, so a file full of one
    repeated key is combined map-side, then one row per file.
    """
    rp = raw_phone()
    mobile = F.coalesce(is_mobile(strip_country_code(rp)), F.lit(False))
    blank_email = F.col("email").isNull() | F.coalesce(is_blank("email"), F.lit(False))
    per_key = leads.groupBy("source_file", "list_type", "copy").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(mobile).alias("_m"), F.count_if(blank_email).alias("_b"))
    return per_key.groupBy("source_file", "list_type").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_m").cast("bigint").alias("valid_mobiles"),
        F.sum("_b").cast("bigint").alias("blank_emails"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_keys"))
