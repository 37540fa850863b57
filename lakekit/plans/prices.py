"""List prices from catalog drop files: their history, and a catalog that is kept up to date.

Input rows are the files' lines (``feed_file, arrived_at, line_no, line``).  Headers differ by
file, so fields are found by name.  A file that repeats an earlier one line by line
is a re-delivery and is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.operators.tables import ensure_database, reload_table, table_location
from lakekit.plans.feeds import DECIMAL_NUMBER
from lakekit.session import checkpoint_root, read_table, use_utc

CSV = {"escape": '"', "mode": "PERMISSIVE"}
FIELDS = {"ProductID": "product_id", "ListPrice": "list_price", "ProductName": "product_name", "Category": "category"}


def first_deliveries(lines: DataFrame) -> DataFrame:
    """``feed_file, header`` of every file that does not repeat an earlier one.

    Files are compared by their number of lines and two hash sums over them, never pair by pair.
    """
    sums = [F.sum(F.xxhash64(*c).cast("decimal(38,0)")).alias(n) for n, c in
            {"h1": ("line_no", "line"), "h2": ("line", "line_no", F.lit("second"))}.items()]
    files = lines.groupBy("feed_file").agg(F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n"), *sums,
                                           F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"))
    first = F.min_by(F.struct("feed_file", "header"), F.struct("arrived_at", "feed_file")).alias("f")
    return files.groupBy("n", "h1", "h2").agg(first).select("f.feed_file", "f.header")


def price_lines(lines: DataFrame) -> DataFrame:
    """The files' data lines with ``product_id, list_price, product_name, category`` found by header name.

    ``usable`` tells whether the id is an integer and the price a plain decimal number.  Missing and empty fields are null.
    """
    checkpoint_root(lines.sparkSession)
    files = first_deliveries(lines).checkpoint()  # one row per file
    width = files.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} STRING" for i in range(width))

    def fields(text: str) -> Column:
        parsed = F.from_csv(F.col(text), schema, CSV)
        return F.array(*[parsed.getField(f"c{i}") for i in range(width)])

    files = files.withColumn("names", fields("header"))
    found = lines.where("line_no > 1 AND line != ''").join(files, "feed_file").withColumn("fields", fields("line"))
    at = {new: F.array_position("names", F.lit(name)).cast("int") for name, new in FIELDS.items()}
    text = {new: F.nullif(F.when(place > 0, F.get("fields", place - 1)), F.lit("")) for new, place in at.items()}
    found = found.select("feed_file", "arrived_at", "line_no", "line", *[c.alias(n) for n, c in text.items()])
    number, price = F.trim("product_id"), F.trim("list_price")
    usable = number.rlike("^[+-]?[0-9]+$") & number.try_cast("bigint").isNotNull() & price.rlike(DECIMAL_NUMBER)
    return found.withColumns({"usable": F.coalesce(usable, F.lit(False)), "product_id": number.try_cast("bigint"),
                              "list_price": price.try_cast("double")})


def price_periods(prices: DataFrame) -> DataFrame:
    """One row per product and price, with the time that it held (``valid_to`` null: until now).

    Of the lines that arrive at one time, the last one by file and line counts.  What is put in order per
    product is one row for each time, not every line.
    """
    latest = F.max_by("list_price", F.struct("feed_file", "line_no")).alias("list_price")
    product = Window.partitionBy("product_id").orderBy("arrived_at")
    changes = (prices.groupBy("product_id", "arrived_at").agg(latest)
               .withColumn("previous", F.lag("list_price").over(product)).where("NOT list_price <=> previous"))
    return changes.select(F.col("product_id").alias("ProductID"), F.col("arrived_at").alias("valid_from"),
                          F.lead("arrived_at").over(product).alias("valid_to"), "list_price")


def product_price_history(spark: SparkSession, data_dir: str, database: str = "lakekit") -> DataFrame:
    """Each product's list prices over time; unusable lines are set aside in the table ``catalog_rejects``."""
    use_utc(spark)
    ensure_database(spark, database)
    lines = price_lines(read_table(spark, data_dir, "feed_lines"))
    reload_table(lines.where("NOT usable").select("feed_file", "line_no", "line"), f"{database}.catalog_rejects",
                 table_location(spark, "catalog_rejects", database))
    return price_periods(lines.where("usable"))


def merge_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """``products`` with each product's newest price, new products added, and ``change`` telling what was done.

    Known products keep their other columns.  New ones have a name, category and price; their other columns are null.
    """
    newest = prices.groupBy("product_id").agg(F.max_by(
        F.struct("product_name", "category", "list_price"), F.struct("arrived_at", "feed_file", "line_no")).alias("new"))
    both = products.join(newest, F.col("ProductID") == F.col("product_id"), "full_outer")
    known, price = F.col("ProductID").isNotNull(), F.col("new.list_price")
    changed = F.when(~known, "added").when(F.col("new").isNotNull() & ~price.eqNullSafe(F.col("ListPrice")), "updated").otherwise("unchanged")
    values = {"ProductID": F.coalesce("ProductID", "product_id"), "ListPrice": F.coalesce(price, F.col("ListPrice")),
              "ProductName": F.when(known, F.col("ProductName")).otherwise(F.col("new.product_name")),
              "Category": F.when(known, F.col("Category")).otherwise(F.col("new.category"))}
    return both.select(*[values.get(c, F.col(f"`{c}`")).alias(c) for c in products.columns], changed.alias("change"))


def catalog_feed_merge(spark: SparkSession, data_dir: str, database: str = "lakekit", table: str = "catalog_current") -> DataFrame:
    """Bring the product catalog up to date with the drop files and save it as a table; returns what changed."""
    use_utc(spark)
    ensure_database(spark, database)
    lines = price_lines(read_table(spark, data_dir, "feed_lines"))
    merged = merge_prices(read_table(spark, data_dir, "products"), lines.where("usable")).checkpoint()
    reload_table(merged.drop("change"), f"{database}.{table}", table_location(spark, table, database))
    return merged.select("ProductID", "ProductName", "Category", "ListPrice", "change")
