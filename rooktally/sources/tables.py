"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooktally.columns import get_column
from rooktally.sources.folders import VersionLog, qualify_path, list_visible_names
from rooktally.sources.scratch import store_with_metrics, make_scratch_path

# ROW_ID distinguishes a stored row from its duplicates; REFUSAL marks an input row as rejected.
ROW_ID = "_row_id"
REFUSAL = "_refusal"

# Number of small parts in one generation that triggers compaction into a next-generation part.
PARTS_PER_MERGE = 16
SMALL_PART_ROWS = 50_000_000
# Above this many dropped files, rewrite the whole table instead of filtering them out on read.
MAX_DROPPED_FILES = 10_000

_VERSION = "_version"


class _TablePart(NamedTuple):
    """A data subfolder. ``generation`` is the number of times its rows have been compacted."""

    path: str
    rows: int
    generation: int = 0


class _Manifest(NamedTuple):
    """A table version's data: an adopted ``source`` plus ``parts``, excluding ``dropped`` files."""

    schema: StructType
    keys: Sequence[str] = ()
    source: str | None = None
    parts: Sequence[_TablePart] = ()
    dropped: Sequence[int] = ()
    batch_id: int = -1


class LoadResult(NamedTuple):
    """Loaded and rejected row counts for a write."""

    loaded: int
    rejected: int


class StoredTable:
    """A table stored as Parquet parts in a folder, with a manifest listing the current parts.

    Every write creates new parts and becomes visible only on commit. A write can therefore read
    the table it overwrites, an interrupted write leaves the table unchanged, and a previously read
    DataFrame keeps its snapshot.

    Args:
        folder: the table location. Existing plain Parquet files become the table's initial data.
        name: optional name of a temporary view that is refreshed on every commit.
        schema: the declared schema. If set, a table that was never written reads as empty.
        keys: upsert key columns for a new table. Appended rows replace rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.name = name
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = keys
        self._versions = VersionLog(spark, folder)

    @classmethod
    def create(
        cls, rows: DataFrame, folder: str, name: str | None = None
    ) -> StoredTable:
        """Create or overwrite the table in ``folder`` with ``rows``."""
        table = cls(rows.sparkSession, folder, name)
        table.replace(rows)
        return table

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str) -> StoredTable:
        """Return a new, unwritten table called ``name`` in shared scratch space."""
        return cls(spark, make_scratch_path(spark, name), name)

    @property
    def quarantine(self) -> StoredTable:
        """The table of rejected input rows, stored inside this table's folder."""
        return StoredTable(self.spark, f"{self.folder}/_quarantine")

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._stored() is not None

    def read(self, with_ids: bool = False) -> DataFrame:
        """Read the current snapshot. ``with_ids`` adds a ``ROW_ID`` struct of ``(file, row)``."""
        return self._rows(self._content(), with_ids).drop(_VERSION)

    def adopt(self, source: str) -> StoredTable:
        """Replace the table's data with a Parquet file or folder, without copying or editing it."""
        self._commit(self._adopted(source))
        return self

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self.load(rows).loaded

    def load(self, rows: DataFrame) -> LoadResult:
        """Like :meth:`replace`. Rejected rows' ``REFUSAL`` fields overwrite the quarantine."""
        empty_manifest = _Manifest(rows.drop(REFUSAL).schema, self._keys)
        return self._add(empty_manifest, rows, self.quarantine.replace)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append ``rows``, which must match the table's schema, and return the number appended.

        For rows with a non-null ``REFUSAL``, its fields are appended to the quarantine instead.
        Increasing ``batch_id`` values make the call idempotent: committed batches are skipped.
        """
        manifest = self._stored() or _Manifest(rows.drop(REFUSAL).schema, self._keys)
        if batch_id is not None:
            if batch_id <= manifest.batch_id:
                return 0
            manifest = manifest._replace(batch_id=batch_id)
        write_rejected = partial(self.quarantine.append, batch_id=batch_id)
        return self._add(self._compacted(manifest), rows, write_rejected).loaded

    def rewrite(
        self, files: Sequence[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``files``, and possibly other files, by applying ``transform`` to their rows.

        ``transform`` receives the rows with their ``ROW_ID``. A list longer than
        ``MAX_DROPPED_FILES`` triggers a full table rewrite, so it need not be complete.
        """
        manifest = self._content()
        rows = self.read(with_ids=True)
        dropped = [*manifest.dropped, *files]
        if manifest.keys or len(dropped) > MAX_DROPPED_FILES:
            manifest = manifest._replace(source=None, parts=(), dropped=())
        else:
            manifest = manifest._replace(dropped=dropped)
            rows = rows.where(_is_in_files(files))
        self._add(manifest, transform(rows).drop(ROW_ID))

    def _stored(self) -> _Manifest | None:
        if metadata := self._versions.latest():
            metadata["schema"] = StructType.fromJson(metadata["schema"])
            metadata["parts"] = [_TablePart(*part) for part in metadata["parts"]]
            return _Manifest(**metadata)
        return (
            self._adopted(self.folder)
            if any(list_visible_names(self.spark, self.folder))
            else None
        )

    def _content(self) -> _Manifest:
        manifest = self._stored()
        if manifest is None and self._schema is None:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        return manifest or _Manifest(self._schema, self._keys)

    def _adopted(self, source: str) -> _Manifest:
        source = qualify_path(self.spark, source)
        is_root = source == qualify_path(self.spark, self.folder)
        return _Manifest(
            self.spark.read.parquet(source).schema, source="" if is_root else source
        )

    def _rows(self, content: _Manifest, with_ids: bool = False) -> DataFrame:
        schema = StructType(list(content.schema))
        reader = self.spark.read.schema(
            schema.add(_VERSION, "long") if content.keys else schema
        )
        scans = [
            (
                reader.parquet(
                    *[f"{self.folder}/{part.path}" for part in content.parts]
                ),
                1,
            )
        ]
        if content.source is not None:
            source_df = reader.parquet(content.source or self.folder)
            scans.append((source_df, 1 + _get_partition_depth(source_df)))
        if not (with_ids or content.dropped):
            rows = reduce(DataFrame.unionByName, [scan for scan, _ in scans])
        else:
            rows = reduce(
                DataFrame.unionByName, [_with_row_id(*scan) for scan in scans]
            )
            rows = rows.where(~_is_in_files(content.dropped))
        if content.keys:
            latest = F.max_by(F.struct("*"), _VERSION).alias("_latest")
            keys = [get_column(rows, key) for key in content.keys]
            rows = rows.groupBy(*keys).agg(latest).select("_latest.*")
        return rows if with_ids else rows.drop(ROW_ID)

    def _compacted(self, content: _Manifest) -> _Manifest:
        """Compact small parts so that their count grows logarithmically with the append count."""
        for generation in sorted({part.generation for part in content.parts}):
            small_parts = (
                part for part in content.parts if part.rows < SMALL_PART_ROWS
            )
            candidates = [part for part in small_parts if part.generation == generation]
            if len(candidates) >= PARTS_PER_MERGE:
                rows = self._rows(content._replace(source=None, parts=candidates)).hint(
                    "rebalance"
                )
                compacted_part = self._write(rows)._replace(generation=generation + 1)
                remaining_parts = [
                    part for part in content.parts if part not in candidates
                ]
                content = content._replace(parts=[*remaining_parts, compacted_part])
        return content

    def _add(
        self,
        content: _Manifest,
        rows: DataFrame,
        write_rejected: Callable[[DataFrame], int] | None = None,
    ) -> LoadResult:
        if content.keys:
            rows = rows.withColumn(_VERSION, F.lit(self._versions.count()).cast("long"))
        if REFUSAL in rows.columns:
            part, rejected_df = self._write_sifted(rows)
            rejected_count = write_rejected(rejected_df)
        else:
            part, rejected_count = self._write(rows), 0
        self._commit(
            content._replace(parts=[*content.parts, part]) if part.rows else content
        )
        return LoadResult(part.rows, rejected_count)

    def _write(self, rows: DataFrame) -> _TablePart:
        # Spark counts each result-stage task once, so retries do not inflate the row count.
        path = self._versions.new_subfolder()
        _, metrics = store_with_metrics(
            lambda df: df.write.parquet(f"{self.folder}/{path}"),
            rows,
            rows=F.count("*"),
        )
        return _TablePart(path, metrics["rows"])

    def _write_sifted(self, rows: DataFrame) -> tuple[_TablePart, DataFrame]:
        """Write accepted and rejected rows to separate partitions in a single pass."""
        path = self._versions.new_subfolder()
        flagged_df = rows.withColumn("_refused", F.col(REFUSAL).isNotNull())

        def write(df: DataFrame) -> DataFrame:
            df.write.partitionBy("_refused").parquet(f"{self.folder}/{path}")
            return self.spark.read.schema(flagged_df.schema).parquet(
                f"{self.folder}/{path}"
            )

        stored_df, metrics = store_with_metrics(
            write, flagged_df, rows=F.count_if(~F.col("_refused"))
        )
        rejected_df = stored_df.where("_refused").select(f"{REFUSAL}.*")
        return _TablePart(f"{path}/_refused=false", metrics["rows"]), rejected_df

    def _commit(self, content: _Manifest) -> None:
        self._versions.commit(
            content._asdict() | {"schema": content.schema.jsonValue()}
        )
        if self.name:
            self._rows(content).drop(_VERSION).createOrReplaceTempView(self.name)


def _get_partition_depth(scan: DataFrame) -> int:
    """Return the number of ``column=value`` partition levels in a scan's file paths."""
    folders = next(iter(scan.inputFiles()), "").split("/")[:-1]
    return sum(
        "=" in name and name.partition("=")[0] in scan.columns for name in folders
    )


def _with_row_id(scan: DataFrame, suffix_depth: int) -> DataFrame:
    """Add ``ROW_ID``. File IDs hash only the path suffix, so they survive moving the table."""
    file_id = F.xxhash64(
        F.substring_index("_metadata.file_path", "/", -suffix_depth)
    ).alias("file")
    return scan.withColumn(
        ROW_ID, F.struct(file_id, F.col("_metadata.row_index").alias("row"))
    )


def _is_in_files(files: Sequence[int]) -> Column:
    return (
        F.expr(f"{ROW_ID}.file IN ({', '.join(map(str, files))})")
        if files
        else F.lit(False)
    )
