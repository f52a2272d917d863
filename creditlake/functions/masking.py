"""Masking functions for personal data; NULL stays NULL and unknown types fail closed.

Every mask is a built-in Spark expression (no Python UDF). A value that would
reveal too much — four digits or fewer, an address without a clean city part,
or a PII type with no known mask — is hidden completely, keeping no character
of the original.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What a fully hidden text value becomes.
HIDDEN = "********"


def _hidden(c: Column) -> Column:
    return F.when(c.isNotNull(), F.lit(HIDDEN))


def mask_email(c: Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 value (optionally salted, since bare hashes can be guessed)."""
    value = c if salt is None else F.concat(F.lit(salt), c)
    return F.when(c.isNotNull(), F.sha2(value, 256))


def mask_last_four_digits(c: Column) -> Column:
    """Only the last four digits of the value stay visible; four digits or fewer hide it all."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(digits) <= 4, F.lit(HIDDEN))
            .otherwise(F.concat(F.lit("****"), F.right(digits, F.lit(4)))))


def mask_phone(c: Column) -> Column:
    """Phone number showing its last four digits."""
    return mask_last_four_digits(c)


def mask_financial(c: Column) -> Column:
    """IBAN or account number showing its last four digits."""
    return mask_last_four_digits(c)


def mask_national_id(c: Column) -> Column:
    """National id, hidden completely."""
    return _hidden(c)


def mask_name(c: Column) -> Column:
    """Initials only: the first letter of each word, separated by spaces."""
    words = F.filter(F.split(F.trim(c), r"\s+"), lambda w: F.length(w) > 0)
    initials = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), " ")
    return F.when(c.isNotNull(), initials)


def mask_address(c: Column) -> Column:
    """The city only: the text after the last ', ' when it holds no digit; else hidden."""
    city = F.regexp_extract(c, r"^.*, (.*)$", 1)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when((F.length(city) > 0) & ~city.rlike("[0-9]"), city)
            .otherwise(F.lit(HIDDEN)))


def pseudonym(c: Column, salt: str) -> Column:
    """SHA-256 of the salt, a vertical bar and the value: equal values stay equal, so copies still join."""
    return F.sha2(F.concat(F.lit(f"{salt}|"), c), 256)


def mask_value(c: Column, pii_type: str | None, data_type: T.DataType) -> Column:
    """Mask of one column by its PII type; unknown types and non-text columns are hidden fully."""
    if not isinstance(data_type, T.StringType):
        return F.lit(None).cast(data_type)
    masks = {
        "email": mask_email,
        "phone": mask_phone,
        "financial": mask_financial,
        "national_id": mask_national_id,
        "name": mask_name,
        "address": mask_address,
    }
    return masks.get(pii_type or "", _hidden)(c)


def apply_masking(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Mask every tagged column by its PII type in one projection; other columns pass unchanged.

    Column metadata is kept and records the mask applied, since any
    expression would otherwise drop it.
    """
    out = []
    for f in df.schema.fields:
        if f.name in tags:
            meta = dict(f.metadata)
            meta.update({"pii_type": tags[f.name], "masking_required": True, "mask_applied": True})
            out.append(mask_value(F.col(f.name), tags[f.name], f.dataType).alias(f.name, metadata=meta))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
