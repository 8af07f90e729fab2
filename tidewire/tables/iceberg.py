"""Write-audit-publish on an Apache Iceberg table. Requires a session with the Iceberg catalog and extensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tidewire.operators.gate import raise_on_failed_commits
from tidewire.operators.lake import MAIN, STAGING, Lake
from tidewire.sources.schemas import identifier, validate_qualified_name
from tidewire.workspace import broadcast_if_small, checkpoint, empty

_LABEL_PROPERTY = "load-label"
_AUDITED = "audited"
_ENTRY_ADDED = 1


class IcebergTable:
    """An Iceberg table named ``catalog.namespace.table``, usable wherever a job stages to a ``BranchedTable``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        stored_as: str = "parquet",
    ):
        if validate_qualified_name(name).count(".") < 2:
            raise ValueError(f"Expected catalog.namespace.table, not {name!r}")
        self.spark = spark
        self.name = name
        self.schema = schema
        self._stored_as = identifier(stored_as)
        self._findings = f"{name}_findings"

    def create(self) -> "IcebergTable":
        """Create the namespace, the table and its ``main`` and ``staging`` branches if they do not exist."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING iceberg TBLPROPERTIES "
            f"('write.format.default' = '{self._stored_as}', 'write.parquet.compression-codec' = 'zstd')"
        )
        # Create main first, so that staging starts from its snapshot and the first publish is a fast-forward.
        for branch in (MAIN, STAGING):
            self.spark.sql(
                f"ALTER TABLE {self.name} CREATE BRANCH IF NOT EXISTS {branch}"
            )
        return self

    def read(self, branch: str = MAIN) -> DataFrame:
        """Return the rows visible on ``branch``."""
        return self.spark.table(f"{self.name}.branch_{identifier(branch)}")

    def refs(self) -> DataFrame:
        """Return the ``refs`` metadata table, which lists the branches and their heads."""
        return self.spark.table(f"{self.name}.refs")

    def snapshots(self) -> DataFrame:
        """Return the ``snapshots`` metadata table, which lists the commits on all branches."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(f"{self.name}.snapshots")

    def snapshot(self) -> Lake:
        """Return a point-in-time snapshot, attributing each row to the commit that added its data file."""
        commit_id = col("snapshot_id").alias("commit_id")
        self.spark.catalog.refreshTable(self.name)
        branches_df = self.refs().where(col("type") == "BRANCH")
        heads_df = checkpoint(
            branches_df.select(col("name").alias("ref_name"), commit_id)
        )
        commits_df = checkpoint(
            self.snapshots().select(commit_id, "parent_id", "committed_at")
        )
        added_entries_df = self.spark.table(f"{self.name}.all_entries").where(
            col("status") == _ENTRY_ADDED
        )
        unread_files_df = added_entries_df.select(
            col("data_file.file_path").alias("_file"), commit_id
        ).distinct()

        data_df = empty(self.spark, self.schema).withColumn(
            "commit_id", lit(None).cast("bigint")
        )
        for (head_id,) in heads_df.select("commit_id").distinct().collect():
            head_reader = self.spark.read.option("versionAsOf", head_id)
            head_data_df = head_reader.table(self.name).select(
                *self.schema.names, "_file"
            )
            data_df = data_df.unionByName(
                head_data_df.join(broadcast_if_small(unread_files_df), "_file").drop(
                    "_file"
                )
            )
            head_files_df = head_reader.table(f"{self.name}.data_files").select(
                col("file_path").alias("_file")
            )
            unread_files_df = unread_files_df.join(head_files_df, "_file", "left_anti")
        refs_df = heads_df.join(commits_df, "commit_id").withColumnRenamed(
            "committed_at", "moved_at"
        )
        return Lake(
            data_df,
            commits_df,
            refs_df.select(
                lit(0).alias("move_id"), "ref_name", "commit_id", "moved_at"
            ),
        )

    def stage(self, df: DataFrame, label: str) -> bool:
        """Commit ``df`` to ``staging`` unless a snapshot already has ``label``. Return whether a commit was made."""
        if (
            not self.snapshots()
            .where(col("summary")[_LABEL_PROPERTY] == label)
            .isEmpty()
        ):
            return False
        df.writeTo(f"{self.name}.branch_{STAGING}").option(
            f"snapshot-property.{_LABEL_PROPERTY}", label
        ).append()
        return True

    def record_findings(self, findings_df: DataFrame) -> None:
        """Store audit findings for the pending commits. Failed commits block publishing until the next audit."""
        findings_df.writeTo(self._findings).using("iceberg").createOrReplace()

    def publish(self, branch: str = MAIN, audited: Lake | None = None) -> bool:
        """Fast-forward ``branch`` to the head of ``staging``. Return whether it advanced.

        Iceberg rejects a diverged branch. Pass the ``audited`` snapshot so that commits staged after the audit
        stay unpublished.
        """
        audited = audited or self.snapshot()
        if self.spark.catalog.tableExists(self._findings):
            raise_on_failed_commits(audited, self.spark.table(self._findings))
        # Iceberg can only fast-forward to another branch, so pin the audited commit with a dedicated branch.
        branch_ddl = f"CREATE OR REPLACE BRANCH {_AUDITED} AS OF VERSION {audited.head(STAGING):d}"
        self.spark.sql(f"ALTER TABLE {self.name} {branch_ddl}")
        catalog, _, table = self.name.partition(".")
        result_df = self.spark.sql(
            f"CALL {catalog}.system.fast_forward('{table}', '{identifier(branch)}', '{_AUDITED}')"
        )
        return not result_df.where(
            ~col("previous_ref").eqNullSafe(col("updated_ref"))
        ).isEmpty()
