"""Product-catalog analytics: price rankings, category statistics and name variants.

Names are grouped exactly as stored unless a job says otherwise, so case,
blank and accent variants of a name are separate groups; ``name_variants``
shows which of them belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.text import name_key
from lakekit.session import read_table, use_utc


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "products")


def top_by_average(df: DataFrame, key: str = "ProductName", value: str = "ListPrice", k: int = 3,
                   alias: str = "avg_listprice") -> DataFrame:
    """The k keys with the highest mean value (NULL means rank last); ties go to
    the smaller key.  Plans as a partial/final aggregate and a top-k sort."""
    return (df.groupBy(key).agg(F.avg(value).alias(alias))
              .orderBy(F.col(alias).desc_nulls_last(), F.col(key).asc())
              .limit(k))


def top_products_by_avg_price(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three product names with the highest mean list price."""
    return top_by_average(_products(spark, data_dir), k=k)


def category_stats(products: DataFrame) -> DataFrame:
    """Per category (trimmed, lower-cased): rows, priced rows and price statistics."""
    return (products.groupBy(F.lower(F.trim("Category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("products"), F.count("ListPrice").alias("priced"),
                 F.avg("ListPrice").alias("avg_price"), F.min("ListPrice").alias("min_price"),
                 F.max("ListPrice").alias("max_price")))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product count and price statistics per category."""
    return category_stats(_products(spark, data_dir))


def top_k_per_group(df: DataFrame, group: str = "Category", key: str = "ProductName", value: str = "ListPrice",
                    k: int = 3) -> DataFrame:
    """Within each group, the k keys with the highest mean value (ties to the
    smaller key), numbered 1..k without gaps.

    The mean is computed per (group, key) first, so the window sorts one row per
    name, and Spark's window group limit keeps only k rows per group early.
    """
    means = (df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
               .groupBy(group, key).agg(F.avg(value).alias("avg_price")))
    w = Window.partitionBy(group).orderBy(F.col("avg_price").desc(), F.col(key).asc())
    return (means.select(group, F.row_number().over(w).alias("rank_in_category"), key, "avg_price")
                 .where(F.col("rank_in_category") <= k))


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three product names by mean list price within each category."""
    return top_k_per_group(_products(spark, data_dir), k=k)


def name_variants(products: DataFrame) -> DataFrame:
    """Group names that differ only in case, blanks or Unicode composition.

    Rows are first reduced to one per stored name (count and price sums), so
    the normaliser runs once per distinct name, not once per row.
    """
    per_name = (products.groupBy("ProductName")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("ListPrice").alias("s"), F.count("ListPrice").alias("c")))
    keyed = per_name.select(name_key(F.col("ProductName")).alias("name_key"), "ProductName", "n", "s", "c")
    return (keyed.groupBy("name_key")
            .agg(F.count("ProductName").alias("variants"), F.sum("n").alias("products"),
                 (F.sum("s") / F.sum("c")).alias("avg_price")))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog name variants grouped under one normalised key."""
    return name_variants(_products(spark, data_dir))


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """A few unchanged rows, in no particular order."""
    return df.limit(n)


def table_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Show a few product rows to eyeball the table."""
    return preview(_products(spark, data_dir), n)
