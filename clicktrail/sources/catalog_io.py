"""Catalog loading: replace the products and categories tables from their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import read_table

NAME_TOKEN_COLUMNS = ["product.name.tokens", "product_name_tokens", "name_tokens"]
ITEM_COLUMNS = ["itemId", "item_id"]
CATEGORY_COLUMNS = ["categoryId", "category_id"]


def _pick(df: DataFrame, options: list[str]) -> str:
    for name in options:
        if name in df.columns:
            return name
    raise ValueError(f"none of {options} in {df.columns}")


def load_catalog(spark: SparkSession, products_path: str, categories_path: str,
                 products_out: str, categories_out: str, sep: str = ";") -> DataFrame:
    """Overwrite both catalog tables from ``;`` CSV or Parquet sources.

    Products become ``item_id, pricelog2, name_tokens`` (the name-token text
    unchanged); categories are copied as read, repeated rows kept. Returns the
    new products table.
    """
    products = read_table(spark, products_path, sep=sep)
    categories = read_table(spark, categories_path, sep=sep)
    p = products.select(F.col(f"`{_pick(products, ITEM_COLUMNS)}`").cast("bigint").alias("item_id"),
                        F.col("pricelog2").cast("double").alias("pricelog2"),
                        F.col(f"`{_pick(products, NAME_TOKEN_COLUMNS)}`").cast("string").alias("name_tokens"))
    c = categories.select(F.col(f"`{_pick(categories, ITEM_COLUMNS)}`").cast("bigint").alias("item_id"),
                          F.col(f"`{_pick(categories, CATEGORY_COLUMNS)}`").cast("bigint").alias("category_id"))
    p.write.mode("overwrite").parquet(products_out)
    c.write.mode("overwrite").parquet(categories_out)
    return spark.read.parquet(products_out)
