"""Names and shapes of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedcheck.runtime import spread

# The sixteen business columns of a billing file, in layout order.
BILLING_COLUMNS = (
    "invoice_id",
    "item_no",
    "customer_code",
    "party_type",
    "tax_id",
    "status",
    "amount",
    "quantity",
    "issue_date",
    "due_date",
    "updated_at",
    "segment",
    "product_code",
    "description",
    "state",
    "city",
)

LINE_KEY = ("path", "line_no")

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)
FINDINGS_COLUMNS = tuple(f.name for f in FINDINGS_SCHEMA.fields)

BILLING_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BILLING_COLUMNS]
)

# Tables with one row per data line and their line identity; they are spread over the
# cores when scanned.
ROW_TABLES = {"billing_records": ("path", "line_no"), "file_lines": ("path", "byte_offset")}

CATALOGUE_TABLES = (
    "client_names",
    "file_types",
    "extensions",
    "layouts",
    "rule_defs",
    "layout_rules",
    "load_specs",
)


class Tables:
    """Lazy access to the named Parquet tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """A file stream over the table's Parquet file(s), with the batch table's schema.

        The table may be one file or a folder of part files. A stream takes a single file only
        from a pattern, so the name is given as one.
        """
        r = self.spark.readStream.schema(self[name].schema)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.parquet(f"{self.folder}/{{{name}.parquet}}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            self._cache[name] = spread(df, ROW_TABLES[name]) if name in ROW_TABLES else df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
