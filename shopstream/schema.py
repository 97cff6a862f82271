"""Record layouts and the fixed values the jobs share."""

from pyspark.sql import types as T

# Broker record layout of the sales topic (the Kafka source schema).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Records of a topic landed as files over time: one row per record, with the file's path.
LANDED_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), *[f for f in FEED_SCHEMA if f.name != "partition"], T.StructField("partition", T.LongType())]
)

# A landed broker record is identified by these columns.
RECORD_KEY = ["topic", "partition", "offset"]

# The eight sales fields, in wire order after the leading row number.
SALES_FIELDS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Header line of an indexed CSV export: an empty index column, then the fields.
EXPORT_HEADER = "," + ",".join(SALES_FIELDS)

# Country text of the home market; the route compares it exactly.
HOME_COUNTRY = "United Kingdom"

# Typed sales fields as the serving tables declare them.
SALES_TYPES = {
    "InvoiceNo": T.StringType(),
    "StockCode": T.StringType(),
    "Description": T.StringType(),
    "Quantity": T.IntegerType(),
    "InvoiceDate": T.TimestampNTZType(),
    "UnitPrice": T.DecimalType(10, 2),
    "CustomerID": T.StringType(),
    "Country": T.StringType(),
}

# Column limits of the serving tables (text lengths in characters).
SERVING_LIMITS = {
    "InvoiceNo": 30,
    "StockCode": 30,
    "Description": 1000,
    "CustomerID": 30,
    "Country": 1000,
}

# Model defaults of the segmentation: five centres over (Quantity, UnitPrice),
# seeded from a normal draw with seed 1, decaying by 0.9 per batch.
KMEANS_K = 5
KMEANS_FEATURES = ["Quantity", "UnitPrice"]
KMEANS_SEED = 1
KMEANS_DECAY = 0.9

# Length of one micro-batch window of the sales stream, in seconds.
BATCH_SECONDS = 15
