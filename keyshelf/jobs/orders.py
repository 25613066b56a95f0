"""Nested order documents built from relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshelf import fs
from keyshelf.functions.keys import KEY
from keyshelf.jobs.common import read_input, work_dir
from keyshelf.operators.layout import write_new_table
from keyshelf.sources.table import read_table


def order_documents(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per order, with its customer and its line items in order of line, part, quantity and price."""
    line = F.struct(
        F.col("l_linenumber").alias("line"), F.col("l_partkey").alias("part"), F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("price"),
    )
    items = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    buyers = customers.select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment")
    customer = F.struct(F.col("o_custkey").alias("key"), F.col("c_name").alias("name"), F.col("c_mktsegment").alias("segment"))
    return orders.join(buyers, "o_custkey", "left").join(items, "o_orderkey", "left").select(
        F.col("o_orderkey").cast("string").alias(KEY), F.col("o_orderdate").alias("order_date"), F.col("o_totalprice").alias("total"),
        F.when(F.col("o_custkey").isNotNull(), customer).alias("customer"), F.coalesce("lines", F.array()).alias("lines"),
    )


def build_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders as documents in a new table."""
    sink = fs.join(work_dir(spark, "order-docs"), "sink")
    write_new_table(spark, order_documents(*(read_input(spark, tables_dir, t) for t in ("orders", "customer", "lineitem"))), sink)
    return read_table(spark, sink)


# DuckDB SQL stating what the job returns.
BUILD_ORDER_TABLE_SQL = """
SELECT o.o_orderkey::VARCHAR AS _id, o.o_orderdate AS order_date, o.o_totalprice AS total,
       CASE WHEN o.o_custkey IS NOT NULL THEN {'key': o.o_custkey, 'name': c.c_name, 'segment': c.c_mktsegment} END AS customer,
       coalesce(l.lines, []) AS lines
FROM orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey
LEFT JOIN (SELECT l_orderkey,
                  list({'line': l_linenumber, 'part': l_partkey, 'quantity': l_quantity, 'price': l_extendedprice}
                       ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST) AS lines
           FROM lineitem GROUP BY l_orderkey) l ON l.l_orderkey = o.o_orderkey
"""
