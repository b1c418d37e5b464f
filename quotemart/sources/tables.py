"""Output tables, registered in the Spark catalog as external Parquet tables readable by name.

Overwrite mode deletes existing data before the new data is committed. To avoid that, every write
goes to a new folder, and the table or partition locations are updated afterwards. A failed write
leaves the table unchanged, and files are never deleted. A schema supports one writer at a time.

Without a metastore, the catalog only lasts for the session. ``Schema.save`` therefore exports the
schema's DDL as a SQL script, which later sessions run to restore the same tables and views.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from quotemart.functions.clock import to_utc
from quotemart.sources.buckets import BucketSpec
from quotemart.sources.files import COMPRESSION, Folder

_STATEMENT_TERMINATOR = ";\n\n"


def get_saved_target(spark: SparkSession, root: str, layer: str) -> str | None:
    """Return the target the schema was last saved for, or None if it was never saved."""
    script_name = Folder(spark, f"{root}/{layer}/_catalog").last_name("*.sql")
    return script_name and script_name.split(".")[1].removesuffix(f"_{layer}")


class Schema:
    """The catalog schema ``TARGET_LAYER``, stored under ``root/LAYER``.

    Initialization runs the latest DDL script unless it has already been applied to the catalog. If
    ``target`` is omitted, it defaults to the saved target, or else to one derived from ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, layer: str, target: str | None = None
    ):
        self.spark = spark
        root = Folder(spark, root).uri()
        self.path = f"{root}/{layer}"
        self._scripts = Folder(spark, f"{self.path}/_catalog")
        script_name = self._scripts.last_name("*.sql")
        saved_target = get_saved_target(spark, root, layer)
        if saved_target and target and saved_target != target.lower():
            raise ValueError(
                f"{self.path} is published for {saved_target!r}, not for {target!r}"
            )
        target = (
            saved_target
            or target
            or "lake_" + hashlib.sha256(root.encode()).hexdigest()[:12]
        )
        self.name = f"{target}_{layer}".lower()

        catalog_state = self._state_in_catalog()
        if catalog_state is not None and not catalog_state.startswith(f"{self.path}/"):
            raise ValueError(
                f"the schema {self.name} is in use, but not for {self.path}"
            )
        if script_name and catalog_state != f"{self.path}/_catalog/{script_name}":
            for statement in self._scripts.read_text(script_name).split(
                _STATEMENT_TERMINATOR
            )[:-1]:
                spark.sql(statement)

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to a table, which may not exist yet. Only writers need ``partitioning``."""
        return Table(self, name, partitioning)

    def create(self) -> None:
        self.spark.sql(self._definition())

    def create_view(self, name: str, query: str) -> None:
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")

    def refresh(self) -> None:
        """Invalidate cached file listings to pick up changes by sessions sharing the catalog."""
        for name in self._names("TABLES"):
            self.spark.catalog.refreshTable(f"{self.name}.{name}")

    def save(self) -> str:
        """Write a new DDL script that publishes all changes atomically, and return its path."""
        self.create()
        views, statements = self._names("VIEWS"), [self._definition()]
        for name in sorted(self._names("TABLES") - views):
            statements += self.table(name).definition()
        for name in sorted(views):
            view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}.{name}").first()[
                0
            ]
            statements.append(
                view_ddl.replace("CREATE VIEW", "CREATE OR REPLACE VIEW", 1)
            )

        version = int((self._scripts.last_name("*.sql") or "0").split(".")[0]) + 1
        script_name = f"{version:08}.{self.name}.sql"
        path = f"{self.path}/_catalog/{script_name}"
        statements.append(f"COMMENT ON SCHEMA {self.name} IS {_sql_literal(path)}")
        ddl = "".join(
            statement.strip() + _STATEMENT_TERMINATOR for statement in statements
        )
        self._scripts.create_text(script_name, ddl)
        self.spark.sql(statements[-1])
        return path

    def _definition(self) -> str:
        # Use an empty folder as the location, because dropping a schema deletes its location.
        comment = _sql_literal(f"{self.path}/")
        location = _sql_literal(f"{self.path}/_managed")
        return f"CREATE SCHEMA IF NOT EXISTS {self.name} COMMENT {comment} LOCATION {location}"

    def _state_in_catalog(self) -> str | None:
        """Return the schema comment: the last script run or saved, or initially the schema path."""
        if not self.spark.catalog.databaseExists(self.name):
            return None
        return self.spark.catalog.getDatabase(self.name).description or ""

    def _names(self, object_type: str) -> set[str]:
        rows = self.spark.sql(f"SHOW {object_type} IN {self.name}").collect()
        return {name for _, name, is_temporary in rows if not is_temporary}


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: ``column`` is derived from ``expression``, with rows sorted by ``cluster_by``.

    Set ``coarse`` when there are few enough partitions for every task to write to all of them,
    which avoids a shuffle.
    """

    column: str
    expression: str
    cluster_by: tuple[str, ...] = ()
    coarse: bool = False

    @classmethod
    def by_date(
        cls, column: str, grain: str, cluster_by: Iterable[str]
    ) -> Partitioning:
        if grain == "day":
            return cls(column, column, tuple(cluster_by))
        if grain in ("month", "year"):
            period_expr = f"trunc({column}, '{grain}')"
            return cls(f"{column}_{grain}", period_expr, tuple(cluster_by), coarse=True)
        raise ValueError(f"partition by day, month or year, not by {grain!r}")

    def touched_by(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows`` (at most one per date)."""
        values_df = rows.selectExpr(self.expression).distinct()
        return [str(value) for (value,) in values_df.collect()]

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Cluster rows for writing. Range partitioning spreads a large partition across tasks."""
        with_partition_df = rows.withColumn(self.column, expr(self.expression))
        if not self.cluster_by:
            return with_partition_df
        sort_columns = list(dict.fromkeys((self.column, *self.cluster_by)))
        distributed_df = (
            with_partition_df
            if self.coarse
            else with_partition_df.repartitionByRange(*sort_columns)
        )
        return distributed_df.sortWithinPartitions(*sort_columns)


class Table:
    """An external Parquet table registered in the catalog as ``name``."""

    def __init__(
        self, schema: Schema, name: str, partitioning: Partitioning | None = None
    ):
        self.schema = schema
        self.spark = schema.spark
        self.name = f"{schema.name}.{name}"
        self.path = f"{schema.path}/{name}"
        self.partitioning = partitioning

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def properties(self) -> dict[str, str]:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, **properties: str) -> None:
        self.alter(f"SET {_tblproperties_clause(properties)}")

    def partitions(self) -> list[str]:
        """Return the partition values in sorted order."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(name.split("=")[1] for (name,) in rows)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, excluding any derived partition column."""
        properties = self.properties()
        df = self.spark.table(self.name)
        if partitions is not None:
            in_list = ", ".join(map(_sql_literal, partitions)) or "NULL"
            df = df.where(f"string({properties['partitioned_by']}) IN ({in_list})")
        return df.select(*properties["column_order"].split(","))

    def replace(self, rows: DataFrame) -> Table:
        """Replace the table's data and schema with those of ``rows``."""
        return self.write(rows).publish()

    def replace_in_buckets(self, rows: DataFrame, sort_columns: Iterable[str]) -> Table:
        """Replace the table with rows hash-partitioned by the first sort column, bucketed on it."""
        if self.partitioning:
            raise ValueError(
                f"{self.name} can have partitions or buckets, but not both"
            )
        folder = self._new_folder()
        bucket_spec = BucketSpec.as_shuffled(self.spark, sort_columns)
        fields = bucket_spec.write(rows, folder).schema
        return PendingWrite(
            self, folder, fields, rows.columns, None, bucket_spec
        ).publish()

    def write(
        self, rows: DataFrame, partitions: Iterable[str] | None = None
    ) -> PendingWrite:
        """Stage a write that replaces the given partitions, or the whole table by default."""
        if partitions is not None:
            partitions = set(partitions)
            self._require_fit(rows)
        folder = self._new_folder()
        output_df = self.partitioning.arrange(rows) if self.partitioning else rows
        partition_column = self.partitioning and self.partitioning.column
        output_df.write.parquet(
            folder, partitionBy=partition_column, compression=COMPRESSION
        )
        return PendingWrite(
            self, folder, output_df.schema.toNullable(), rows.columns, partitions
        )

    def alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def definition(self) -> list[str]:
        """Return the DDL to recreate the table in its current state. The DROP deletes no files."""
        create_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0]
        statements = [f"DROP TABLE IF EXISTS {self.name}", create_ddl]
        if self.properties()["partitioned_by"]:
            files = self.spark.table(self.name).inputFiles()
            if folders := sorted({unquote(file).rpartition("/")[0] for file in files}):
                statements.append(
                    f"ALTER TABLE {self.name} {_add_partitions_clause(folders)}"
                )
        return statements

    def _new_folder(self) -> str:
        return f"{self.path}/{to_utc():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def _require_fit(self, rows: DataFrame) -> None:
        partitioned_by = self.properties()["partitioned_by"]
        if not self.partitioning or partitioned_by != self.partitioning.column:
            raise ValueError(
                f"{self.name} is partitioned by {partitioned_by or 'nothing'}; "
                "only a full refresh can change that"
            )
        stored_types = dict(self.spark.table(self.name).dtypes)
        for name, dtype in rows.dtypes:
            if stored_types.get(name, dtype) != dtype:
                raise TypeError(
                    f"{name} is stored as {stored_types[name]}, not {dtype}"
                )


@dataclass(frozen=True)
class PendingWrite:
    """A staged write whose files are complete but not yet published to the table."""

    table: Table
    folder: str
    fields: StructType
    columns: list[str]
    replacing: set[str] | None
    buckets: BucketSpec | None = None

    def preview(self) -> DataFrame:
        """Return the table as it will be after publishing, so it can be validated first."""
        staged_df = (
            self.table.spark.read.schema(self.fields)
            .parquet(self.folder)
            .select(*self.columns)
        )
        if self.replacing is None:
            return staged_df
        unchanged_df = self.table.read(set(self.table.partitions()) - self.replacing)
        return unchanged_df.unionByName(staged_df, allowMissingColumns=True)

    def publish(self) -> Table:
        if self.replacing is None:
            self._replace_table()
        else:
            self._replace_partitions()
        return self.table

    def _replace_table(self) -> None:
        """Repoint the table, recreating it only if it is partitioned, bucketed or changes schema."""
        table = self.table
        partition_column = table.partitioning.column if table.partitioning else ""
        layout_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        properties = {
            "column_order": ",".join(self.columns),
            "partitioned_by": partition_column,
        }
        if self.buckets:
            layout_clause, properties["bucketed_by"] = (
                self.buckets.clause(),
                self.buckets.order[0],
            )
        if table.exists() and not layout_clause:
            had_no_layout = not any(
                map(table.properties().get, ("partitioned_by", "bucketed_by"))
            )
            if had_no_layout and table.read().schema == self.fields:
                table.alter(f"SET LOCATION {_sql_literal(self.folder)}")
                return
        properties_clause = _tblproperties_clause(properties)
        table.schema.create()
        table.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
        table.spark.sql(
            f"CREATE TABLE {table.name} ({self.fields.toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {_sql_literal(self.folder)} {properties_clause}"
        )
        if folders := self._partition_folders():
            table.alter(_add_partitions_clause(folders.values()))

    def _replace_partitions(self) -> None:
        """Replace partitions and add any new columns, which read as null in unchanged partitions."""
        table = self.table
        columns = self.table.read().columns
        if new_columns := [name for name in self.columns if name not in columns]:
            table.alter(
                f"ADD COLUMNS ({StructType([self.fields[n] for n in new_columns]).toDDL()})"
            )
            table.set_properties(column_order=",".join(columns + new_columns))

        folders = self._partition_folders()
        for value in sorted(self.replacing.intersection(table.partitions())):
            partition_spec = f"PARTITION ({table.partitioning.column} = '{value}')"
            if value in folders:
                table.alter(
                    f"{partition_spec} SET LOCATION {_sql_literal(folders.pop(value))}"
                )
            else:
                table.alter(f"DROP {partition_spec}")
        if folders:
            table.alter(_add_partitions_clause(folders.values()))

    def _partition_folders(self) -> dict[str, str]:
        names = Folder(self.table.spark, self.folder).names("*=*")
        return {name.split("=")[1]: f"{self.folder}/{name}" for name in names}


def _add_partitions_clause(folders: Iterable[str]) -> str:
    def partition_clause(folder: str) -> str:
        column, value = folder.rpartition("/")[2].split("=")
        return f"\n  PARTITION ({column} = '{value}') LOCATION {_sql_literal(folder)}"

    return "ADD" + "".join(map(partition_clause, folders))


def _tblproperties_clause(properties: dict[str, str]) -> str:
    pairs = (f"{key} = {_sql_literal(value)}" for key, value in properties.items())
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
