"""An append-only lake table for write-audit-publish: writers commit to ``staging`` and readers use ``main``."""

import hashlib
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    greatest,
    lit,
    max_by,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from tidewire.operators.gate import FINDINGS_SCHEMA, raise_on_failed_commits
from tidewire.operators.lake import (
    COMMITS_SCHEMA,
    MAIN,
    MOVED,
    REFS_SCHEMA,
    REFUSED,
    STAGING,
    Lake,
    branch_heads,
    fast_forward_outcomes,
    read_branch,
)
from tidewire.sources.schemas import is_additive_change
from tidewire.tables.journal import Journal
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import checkpoint

_REF_COLUMNS = ["move_id", "ref_name", "commit_id", "moved_at"]


class DivergedBranchError(RuntimeError):
    """Raised when the target branch has diverged from ``staging``, so publishing would drop commits."""


class LakePaths(NamedTuple):
    """The paths of the three Parquet tables that make up a ``Lake``."""

    rows: str
    commits: str
    refs: str

    def read(self, spark: SparkSession, row_schema: StructType | str) -> Lake:
        schemas = row_schema, COMMITS_SCHEMA, REFS_SCHEMA
        return Lake(
            *(
                spark.read.schema(schema).parquet(path)
                for schema, path in zip(schemas, self)
            )
        )


class BranchedTable:
    """A Parquet or Avro table partitioned by commit, with a ``staging`` commit log and a publish log for other branches.

    Commits and publishes take effect when their log entry is written, so both are atomic and publishing copies no
    data. Each operation writes only to its own log, so one process can stage while another publishes. With a
    ``base``, the table is a shallow clone: it reads the base lake's rows and history in place and stores only its
    own additions under ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        stored_as: str = "parquet",
        base: LakePaths | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._base = base
        self._definition = Journal(spark, f"{path}/definition")
        storage_schema = StructType([*schema, StructField("commit_id", LongType())])
        self._rows = LoadFolder(spark, f"{path}/rows", storage_schema, stored_as)
        self._commits = LoadFolder(
            spark, f"{path}/commits", f"{REFS_SCHEMA}, parent_id bigint"
        )
        self._publishes = LoadFolder(spark, f"{path}/publishes", REFS_SCHEMA)
        self._findings = LoadFolder(spark, f"{path}/findings", FINDINGS_SCHEMA)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BranchedTable":
        """Open the existing table at ``path`` with its current schema."""
        if (definition := Journal(spark, f"{path}/definition").latest()) is None:
            raise FileNotFoundError(f"There is no lake table at {path}")
        base = definition["base"] and LakePaths(*definition["base"])
        return cls(
            spark,
            path,
            StructType.fromJson(definition["schema"]),
            definition["stored_as"],
            base,
        )

    def create(self) -> "BranchedTable":
        """Create the table if it does not exist, or evolve its schema by adding new columns and nested fields.

        Existing commits are not rewritten and return null for the new fields. A schema that drops a column or
        changes its type is rejected.
        """
        requested = {
            "schema": self.schema.jsonValue(),
            "stored_as": self._rows.stored_as,
        }
        existing = self._definition.latest()
        if existing is None:
            self._definition.append(
                requested
                | {"base": self._base, "created_at": datetime.now(UTC).isoformat()}
            )
        elif existing["stored_as"] != requested["stored_as"]:
            raise ValueError(
                f"The table at {self.path} is stored as {existing['stored_as']}"
            )
        elif not is_additive_change(
            existing_schema := StructType.fromJson(existing["schema"]), self.schema
        ):
            raise ValueError(
                f"The schema drops or retypes a column of {existing_schema.simpleString()}"
            )
        elif existing != existing | requested:
            self._definition.append(existing | requested)
        return self

    def snapshot(self) -> Lake:
        """Return a point-in-time snapshot of the table, isolated from later commits and ref updates."""
        # List in reverse write order, so that every head's commits and every commit's rows are included.
        publishes_df = self._publishes.read()
        commit_loads = self._commits.loads()
        committed_labels = {commit.label for commit in commit_loads}
        data_df = self._rows.read(
            [load for load in self._rows.loads() if load.label in committed_labels]
        )
        commit_log_df = self._commits.read(commit_loads)
        commits_df = commit_log_df.select(
            "commit_id", "parent_id", col("moved_at").alias("committed_at")
        )
        refs_df = (
            self._first_refs()
            .union(publishes_df)
            .union(commit_log_df.select(_REF_COLUMNS))
        )
        if self._base:
            base = self._base.read(self.spark, self._rows.schema)
            return Lake(
                data_df.unionByName(base.rows),
                commits_df.unionByName(base.commits),
                refs_df,
            )
        return Lake(data_df, commits_df, refs_df)

    def read(self, branch: str = MAIN) -> DataFrame:
        """Return the rows visible on ``branch``."""
        return read_branch(self.snapshot(), branch).drop("commit_id")

    def read_commit(self, label: str) -> DataFrame:
        """Return the rows staged under ``label``."""
        return self._rows.read(self._rows.loads(label)).drop("commit_id")

    def stage(self, df: DataFrame, label: str) -> bool:
        """Commit ``df`` to ``staging`` unless ``label`` is already committed. Return whether a commit was made."""
        if self._commits.has(label):
            return False
        commit_id = lit(commit_id_of(label)).cast("bigint")
        self._rows.append(
            df.to(self.schema).withColumn("commit_id", commit_id),
            label,
            partition_by=["commit_id"],
        )
        previous_refs_df = self._first_refs().union(
            self._commits.read_latest().select(_REF_COLUMNS)
        )
        # Coalesce these few rows into one partition to find the head without a shuffle.
        ref_update_df = (
            previous_refs_df.where(col("ref_name") == STAGING)
            .coalesce(1)
            .agg(
                (zeroifnull(F.max("move_id")) + 1).alias("move_id"),
                lit(STAGING).alias("ref_name"),
                commit_id.alias("commit_id"),
                current_timestamp().alias("moved_at"),
                max_by("commit_id", "move_id").alias("parent_id"),
            )
        )
        return self._commits.append(ref_update_df, label)

    def record_findings(self, findings_df: DataFrame) -> None:
        """Store audit findings for the pending commits. Failed commits block publishing until the next audit."""
        self._findings.append(findings_df, uuid.uuid4().hex)

    def publish(self, branch: str = MAIN, audited: Lake | None = None) -> bool:
        """Fast-forward ``branch`` to the head of ``staging``. Return whether it advanced; raise if it has diverged.

        Pass the ``audited`` snapshot so that commits staged after the audit stay unpublished.
        """
        result = self.fast_forward(col("ref_name") == branch, audited).first()
        if result is None:
            raise ValueError(f"There is no branch {branch!r} to publish to")
        if result.outcome == REFUSED:
            raise DivergedBranchError(f"{STAGING} does not descend from {branch}")
        return result.outcome == MOVED

    def fast_forward(
        self, branch_filter: Column | None = None, audited: Lake | None = None
    ) -> DataFrame:
        """Publish to all branches, or those matching ``branch_filter``, in one write. Return each branch's outcome."""
        audited = audited or self.snapshot()
        if self._findings.has():
            raise_on_failed_commits(audited, self._findings.read_latest())
        refs_df = self._first_refs().union(self._publishes.read())
        if branch_filter is not None:
            # Allow publishing to main even if the base lake has no ref entry for it.
            refs_df = refs_df.union(
                _initial_branch_refs(self.spark, None, [MAIN])
            ).where(branch_filter)
        outcomes_df = checkpoint(
            fast_forward_outcomes(audited, targets=branch_heads(refs_df))
        )
        moved_df = outcomes_df.where(col("outcome") == MOVED)
        if not moved_df.isEmpty():
            move_id = greatest(refs_df.agg(F.max("move_id")).scalar(), lit(0)) + 1
            ref_updates_df = moved_df.select(
                move_id, "ref_name", "new_head", current_timestamp()
            )
            self._publishes.append(ref_updates_df.toDF(*_REF_COLUMNS), uuid.uuid4().hex)
        return outcomes_df

    def _first_refs(self) -> DataFrame:
        """Return the initial ref log: the base lake's refs, or empty ``main`` and ``staging`` branches."""
        if self._base:
            return self.spark.read.schema(REFS_SCHEMA).parquet(self._base.refs)
        created_at = datetime.fromisoformat(self._definition.latest()["created_at"])
        return _initial_branch_refs(self.spark, created_at, [MAIN, STAGING])


def commit_id_of(label: str) -> int:
    """Return the deterministic commit ID for ``label``."""
    return int.from_bytes(hashlib.sha256(label.encode()).digest()[:8]) >> 1


def _initial_branch_refs(
    spark: SparkSession, created_at: datetime | None, branches: list[str]
) -> DataFrame:
    """Build ref entries for empty branches, ordered before all other ref updates."""
    columns = (
        lit(-(2**63)),
        explode(lit(branches)),
        lit(None).cast("bigint"),
        lit(created_at).cast("timestamp"),
    )
    return spark.range(1, numPartitions=1).select(*columns).toDF(*_REF_COLUMNS)
