"""Spark catalog tables and views for SQL access."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from remitlens.errors import TableStateError
from remitlens.functions.fields import enforce_length_limits
from remitlens.operators.frames import explode_variants
from remitlens.schema import PAYMENTS_SCHEMA, MAX_STRING_LENGTHS, Schema, to_ddl
from remitlens.sources.filesystem import literal_path
from remitlens.sources.tables import ParquetTable, partition_of
from remitlens.sources.versions import version_of

_FOLDER_PROPERTY = "remitlens.folder"
_VERSION_PROPERTY = "remitlens.version"


def generate_temp_name() -> str:
    """Generate a random name for a temporary database or table."""
    return f"payments_{uuid4().hex[:12]}"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
    )


class CatalogTable:
    """A catalog-managed fact table with string length limits declared as VARCHAR types."""

    def __init__(self, spark: SparkSession, database: str, table: str):
        self.spark = spark
        self.database = database
        self.name = _quote_identifier(f"{database}.{table}")

    def create(self, database_location: str | None = None) -> None:
        """Create the database and the table if they don't exist."""
        create_database(self.spark, self.database, database_location)
        varchar_types = {
            field: f"varchar({limit})" for field, limit in MAX_STRING_LENGTHS.items()
        }
        columns_ddl = to_ddl({**PAYMENTS_SCHEMA, **varchar_types})
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def highest_id(self) -> int:
        return self.read().agg(F.max("transaction_id")).first()[0] or 0

    def append(self, df: DataFrame) -> None:
        """Append payments. Fail without writing any rows if a string exceeds its length limit."""
        # VARCHAR alone would silently trim trailing spaces to make a value fit.
        validated_df = df.filter(enforce_length_limits())
        validated_df.select(*PAYMENTS_SCHEMA).write.insertInto(self.name)

    def describe(self) -> DataFrame:
        """Return each column's catalog position, data type, maximum length and non-null count."""
        column_stats = []
        for position, column in enumerate(
            self.spark.sql(f"DESCRIBE {self.name}").collect(), 1
        ):
            is_varchar = column.data_type.startswith("varchar(")
            max_length = (
                int(column.data_type.removeprefix("varchar(")[:-1])
                if is_varchar
                else None
            )
            column_stats.append(
                {
                    "column_name": lit(column.col_name),
                    "position": lit(position),
                    "data_type": lit("string" if is_varchar else column.data_type),
                    "max_length": lit(max_length).cast("int"),
                    "filled_count": count(column.col_name),
                }
            )
        return self.read().select(explode_variants(*column_stats))


def compute_label_stats(spark: SparkSession, name: str) -> DataFrame:
    """Compute the row count, id range and time range per label to validate a named fact table."""
    return spark.sql(
        """
        SELECT is_laundering, count(*) AS transaction_count,
               min(transaction_id) AS first_id, max(transaction_id) AS last_id,
               min(transaction_time) AS earliest_time, max(transaction_time) AS latest_time
        FROM IDENTIFIER(:name) GROUP BY is_laundering""",
        {"name": _quote_identifier(name)},
    )


def check_name_ownership(table: ParquetTable, name: str) -> None:
    """Create the database for `name` if needed, and raise if `name` belongs to another table."""
    spark = table.spark
    quoted_name = _quote_identifier(name)
    root = str(table.folder.root)
    if database := name.rpartition(".")[0]:
        create_database(spark, database)
    if (
        spark.catalog.tableExists(quoted_name)
        and _get_table_properties(spark, quoted_name).get(_FOLDER_PROPERTY) != root
    ):
        raise TableStateError(f"{name} already names a table other than {root}")


def create_or_replace_view(table: ParquetTable, name: str, query: str) -> None:
    """Create or atomically replace the view `name` over `table`."""
    check_name_ownership(table, name)
    quoted_name = _quote_identifier(name)
    if table.spark.catalog.tableExists(quoted_name):
        table.spark.sql(f"ALTER VIEW {quoted_name} AS {query}")
    else:
        table.spark.sql(
            f"CREATE VIEW {quoted_name} {_ownership_clause(table)} AS {query}"
        )


def build_files_relation(table: ParquetTable, subdirs: list[str]) -> str:
    """Build a SQL relation over the Parquet files in the given table subdirectories."""
    pattern = f"{literal_path(str(table.folder.root))}/{{{','.join(subdirs)}}}"
    return f"parquet.`{pattern.replace('`', '``')}`"


def build_empty_query(schema: Schema) -> str:
    """Build a SQL query that returns an empty result with the given schema."""
    columns = (
        f"cast(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return f"SELECT {', '.join(columns)} WHERE false"


def register_external_table(table: ParquetTable, name: str) -> None:
    """Register `table` as the external table `name`. Raise if another table has that name."""
    check_name_ownership(table, name)
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(name)} ({to_ddl(table.schema)}) USING parquet"
        f" PARTITIONED BY ({table.partition_column}) LOCATION {_quote_literal(table.folder.root)}"
        f" {_ownership_clause(table)}"
    )


def sync_external_table(table: ParquetTable, name: str, **properties: str) -> None:
    """Sync a registered external table to the current version of `table`.

    Requires one directory per partition. Partition locations are updated in place, so readers never
    see an empty table. The version is recorded last, so a retry can finish an interrupted sync.
    """
    spark = table.spark
    quoted_name = _quote_identifier(name)
    synced_version = int(
        _get_table_properties(spark, quoted_name).get(_VERSION_PROPERTY, 0)
    )
    if synced_version == table.folder.version:
        return

    def partition_clause(value: str) -> str:
        return f"PARTITION ({table.partition_column} = {_quote_literal(value)})"

    def location_clause(value: str) -> str:
        return "LOCATION " + _quote_literal(f"{table.folder.root}/{live_dirs[value]}")

    live_dirs = {partition_of(subdir): subdir for subdir in table.folder.live}
    registered = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {quoted_name}").collect()
    }
    updated = (
        value
        for value in registered & set(live_dirs)
        if version_of(live_dirs[value]) > synced_version
    )
    alter_clauses = [
        f"{partition_clause(value)} SET {location_clause(value)}" for value in updated
    ]
    if added := set(live_dirs) - registered:
        alter_clauses.append(
            "ADD "
            + " ".join(
                f"{partition_clause(value)} {location_clause(value)}" for value in added
            )
        )
    if removed := registered - set(live_dirs):
        # Dropping an external table's partitions removes only metadata, not the data files.
        alter_clauses.append("DROP " + ", ".join(map(partition_clause, removed)))
    new_properties = {**properties, _VERSION_PROPERTY: table.folder.version}
    properties_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in new_properties.items()
    )
    for clause in (*alter_clauses, f"SET TBLPROPERTIES ({properties_sql})"):
        spark.sql(f"ALTER TABLE {quoted_name} {clause}")


def _ownership_clause(table: ParquetTable) -> str:
    return f"TBLPROPERTIES ({_quote_literal(_FOLDER_PROPERTY)} = {_quote_literal(table.folder.root)})"


def _get_table_properties(spark: SparkSession, quoted_name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect())


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
