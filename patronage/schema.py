"""Column layouts of the customer tables.

The raw export has 31 fields: the 27 named columns below (with ``Year_Birth``
in second place) and four unnamed, always-empty trailing columns. The clean
table has the same 27 columns with ``Age`` in place of ``Year_Birth``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 named export columns in file order, with the Spark type of each.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ID", T.LongType()),
    ("Year_Birth", T.IntegerType()),
    ("Education", T.StringType()),
    ("Marital_Status", T.StringType()),
    ("Income", T.DoubleType()),
    ("Kidhome", T.IntegerType()),
    ("Teenhome", T.IntegerType()),
    ("Dt_Customer", T.StringType()),
    ("Recency", T.IntegerType()),
    ("MntWines", T.LongType()),
    ("MntFruits", T.LongType()),
    ("MntMeatProducts", T.LongType()),
    ("MntFishProducts", T.LongType()),
    ("MntSweetProducts", T.LongType()),
    ("MntGoldProds", T.LongType()),
    ("NumDealsPurchases", T.IntegerType()),
    ("NumWebPurchases", T.IntegerType()),
    ("NumCatalogPurchases", T.IntegerType()),
    ("NumStorePurchases", T.IntegerType()),
    ("NumWebVisitsMonth", T.IntegerType()),
    ("AcceptedCmp3", T.IntegerType()),
    ("AcceptedCmp4", T.IntegerType()),
    ("AcceptedCmp5", T.IntegerType()),
    ("AcceptedCmp1", T.IntegerType()),
    ("AcceptedCmp2", T.IntegerType()),
    ("Complain", T.IntegerType()),
    ("Response", T.IntegerType()),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]

# Names Spark gives the four unnamed trailing fields of the export.
EMPTY_TRAILING: list[str] = ["_c27", "_c28", "_c29", "_c30"]

TEXT_COLUMNS: frozenset[str] = frozenset(
    ["Education", "Marital_Status", "Dt_Customer"])

# The six per-product spend amounts that add up to total spend.
AMOUNTS: list[str] = [
    "MntWines", "MntFruits", "MntMeatProducts",
    "MntFishProducts", "MntSweetProducts", "MntGoldProds",
]

CLEAN_NAMES: list[str] = ["Age" if n == "Year_Birth" else n for n in RAW_NAMES]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_COLUMNS]
    + [T.StructField(n, T.StringType(), True) for n in EMPTY_TRAILING])

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Width of a complete export line: 27 named and 4 empty fields.
EXPORT_WIDTH = 31

# Columns of a ranked heavy-spender report.
RANKED_COLUMNS: list[str] = [
    "rank", "ID", "Age", "Education", "Marital_Status", "Income", "MntWines"]
