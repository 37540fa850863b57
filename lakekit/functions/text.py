"""Text cleaning: identifiers, missing-value sentinels and name keys."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text an export writes for a missing value.
NULL_TOKEN = "NULL"


def sanitize_identifier(col: Column) -> Column:
    """Replace every character outside ASCII letters and digits with '_'."""
    return F.regexp_replace(col, "[^a-zA-Z0-9]", "_")


def user_scoped_name(spark: SparkSession, suffix: str, user: str | None = None) -> str:
    """A per-user name such as ``jane_doe_example_com_<suffix>`` built from the
    session user (or ``user``), safe to use as a table or folder name."""
    who = F.lit(user) if user is not None else F.expr("current_user()")
    row = spark.range(1).select(sanitize_identifier(who).alias("u")).first()
    return f"{row['u']}_{suffix}"


def clean_kind(col: Column) -> Column:
    """Event names compared without case or surrounding blanks."""
    return F.lower(F.trim(col))


def nfc_jvm(col: Column) -> Column:
    """Unicode NFC form computed on the JVM by ICU4J (shipped with Spark for
    collations), so no Python worker is involved; NULL stays NULL."""
    return F.when(col.isNotNull(), F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                                                   F.lit("compose"), col, F.lit(False)))


def name_key(col: Column) -> Column:
    """Key that ignores case, surrounding blanks, repeated inner blanks and
    Unicode composition: NFC, trim, collapse blank runs, lower-case."""
    return F.lower(F.regexp_replace(F.trim(nfc_jvm(col)), " +", " "))
