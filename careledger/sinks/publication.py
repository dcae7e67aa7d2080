"""Publish named datasets atomically using versioned manifests.

A run writes its files to a new ``data/run=<id>`` folder, then commits a small manifest listing the
current files of each dataset. Readers use the latest manifest. Unlike with an in-place overwrite,
a failed run changes nothing, a run can read the dataset it replaces, and a dataset whose new
result is empty is cleared.

Nothing is deleted: :meth:`Publication.superseded` lists what a retention policy may remove. A
publication supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger import storage
from careledger.functions.expressions import quoted
from careledger.operators.columns import union_by_name
from careledger.operators.skew import fits_one_partition
from careledger.session import create_literal_df

# The partition folder name that Spark uses for an empty key.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Segment(NamedTuple):
    """A file or folder of a dataset, relative to the root; ``merges`` counts its compactions."""

    dataset: str
    path: str
    schema: str
    rows: int | None = None
    merges: int = 0


class Batch(NamedTuple):
    """A writer ID and batch number, used to make commits idempotent."""

    writer: str
    number: int = 0


@dataclass
class Manifest:
    """A publication snapshot. ``stamps`` records the run each dataset was last written for."""

    version: int = 0
    schema: str | None = None
    pieces: list[Segment] = field(default_factory=list)
    stamps: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        """Return True if the batch has already been committed."""
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number

    def to_json(self) -> str:
        schema_ids: dict[str, int] = {}
        segments = [
            s._replace(schema=schema_ids.setdefault(s.schema, len(schema_ids)))
            for s in self.pieces
        ]
        encoded_fields = {
            "pieces": [segment._asdict() for segment in segments],
            "schemas": list(schema_ids),
        }
        return json.dumps(vars(self) | encoded_fields, indent=1)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        fields = json.loads(text)
        schemas = fields.pop("schemas")
        fields["pieces"] = [
            Segment(**s | {"schema": schemas[s["schema"]]}) for s in fields["pieces"]
        ]
        return cls(**fields)


class Publication(ABC):
    """Datasets stored under ``root``. The string column ``key`` identifies each row's dataset."""

    def __init__(self, spark: SparkSession, root: str, key: str = "dataset"):
        self.spark = spark
        self.root = storage.qualify_location(spark, root)
        self.key = key

    @abstractmethod
    def write(self, rows: DataFrame, names: Collection[str] = ()) -> list[Segment]:
        """Write uncommitted segments. ``names`` lists the expected datasets, even empty ones."""

    @abstractmethod
    def _scan(self, pieces: list[Segment], schema: StructType) -> DataFrame:
        """Read segments that share a schema."""

    def manifest(self) -> Manifest:
        """The newest manifest, or an empty one of version 0 if nothing is published yet."""
        version = storage.find_last_sequence_number(self.spark, self._manifest_location)
        if not version:
            return Manifest()
        return Manifest.from_json(
            storage.read_text(self.spark, self._manifest_location(version))
        )

    def exists(self) -> bool:
        return storage.exists(self.spark, self._manifest_location(1))

    def locations(self) -> dict[str, list[str]]:
        """Return the current file or folder paths of every dataset, in order."""
        paths_by_dataset = defaultdict(list)
        for segment in self.manifest().pieces:
            paths_by_dataset[segment.dataset].append(f"{self.root}/{segment.path}")
        return dict(paths_by_dataset)

    def size(self, name: str) -> tuple[int, int]:
        """Return a dataset's row count and column count, excluding the key column."""
        segments = [
            segment for segment in self.manifest().pieces if segment.dataset == name
        ]
        if segments and all(segment.rows is not None for segment in segments):
            return (
                sum(segment.rows for segment in segments),
                len(_parse_schema(segments[0].schema)) - 1,
            )
        rows = self.read([name])
        return rows.count(), len(rows.columns) - 1

    def superseded(self) -> list[str]:
        """List run folders that no current dataset references, including any run in progress."""
        referenced_runs = {
            segment.path.split("/")[1] for segment in self.manifest().pieces
        }
        runs = storage.list_names(self.spark, f"{self.root}/data")
        return [f"{self.root}/data/{run}" for run in runs if run not in referenced_runs]

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the named datasets (all by default) without listing the files of any others."""
        manifest = self.manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        requested = None if names is None else set(names)
        segments = [
            segment
            for segment in manifest.pieces
            if requested is None or segment.dataset in requested
        ]
        return (
            self._read_pieces(segments)
            if segments
            else self._empty(_parse_schema(manifest.schema))
        )

    def replace(
        self,
        rows: DataFrame,
        names: Collection[str],
        stamps: Mapping[str, str] | None = None,
    ) -> list[Segment]:
        """Overwrite only the named datasets, clearing any that have no rows in the input."""
        base_manifest = self.manifest()
        segments = self.write(rows, names)
        if unexpected_datasets := {segment.dataset for segment in segments} - set(
            names
        ):
            raise ValueError(
                f"rows belong to datasets that were not requested: {sorted(unexpected_datasets)}"
            )
        self.commit(
            base_manifest, rows.schema, segments, replacing=names, stamps=stamps
        )
        return segments

    def overwrite(
        self,
        rows: DataFrame,
        names: Collection[str] = (),
        stamps: Mapping[str, str] | None = None,
    ) -> list[Segment]:
        """Overwrite the entire publication with the given rows."""
        base_manifest = self.manifest()
        segments = self.write(rows, names)
        existing_datasets = {segment.dataset for segment in base_manifest.pieces} | set(
            base_manifest.stamps
        )
        self.commit(
            base_manifest,
            rows.schema,
            segments,
            replacing=existing_datasets,
            stamps=stamps,
        )
        return segments

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        replacing: Collection[str] = (),
    ) -> list[Segment] | None:
        """Append rows to their datasets, overwriting those in ``replacing`` in the same commit.

        Returns None without writing if the batch was already committed.
        """
        base_manifest = self.manifest()
        if base_manifest.holds(batch):
            return None
        segments = self.write(rows)
        self.commit(base_manifest, rows.schema, segments, replacing, batch=batch)
        return segments

    def commit(
        self,
        base_manifest: Manifest,
        schema: StructType,
        pieces: list[Segment],
        replacing: Collection[str],
        stamps: Mapping[str, str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Publish written segments. Fails if another writer committed after ``base_manifest``."""
        replaced_datasets = set(replacing)
        retained_stamps = {
            name: stamp
            for name, stamp in base_manifest.stamps.items()
            if name not in replaced_datasets
        }
        manifest = Manifest(
            version=base_manifest.version + 1,
            schema=serialise_schema(schema),
            pieces=[
                segment
                for segment in base_manifest.pieces
                if segment.dataset not in replaced_datasets
            ]
            + pieces,
            stamps=retained_stamps | dict(stamps or {}),
            batches=base_manifest.batches
            | ({batch.writer: batch.number} if batch else {}),
        )
        location = self._manifest_location(manifest.version)
        if storage.exists(self.spark, location):
            raise FileExistsError(location)
        # Write the manifest last, so that a run that fails between these steps is redone on restart.
        self._expose(
            pieces, replaced_datasets | {segment.dataset for segment in pieces}
        )
        storage.create_text(self.spark, location, manifest.to_json())

    def _expose(self, pieces: list[Segment], changed_datasets: set[str]) -> None:
        """Hook for publishing changed datasets to readers that do not use the manifest."""

    def _manifest_location(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010}.json"

    def _read_pieces(self, pieces: Collection[Segment]) -> DataFrame:
        by_schema = defaultdict(list)
        for segment in pieces:
            by_schema[segment.schema].append(segment)
        return union_by_name(
            *[
                self._scan(segments, _parse_schema(schema))
                for schema, segments in by_schema.items()
            ]
        )

    def _empty(self, schema: StructType) -> DataFrame:
        return create_literal_df(self.spark, [], schema)

    def _gather(self, rows: DataFrame, names: Collection[str]) -> DataFrame:
        """Repartition rows by dataset, splitting large datasets across several tasks."""
        if not fits_one_partition(rows):
            return rows.hint("rebalance", self.key)
        # Rebalancing would coalesce a small input into one task that writes its files sequentially.
        num_partitions = (
            1 if len(names) == 1 else self.spark.sparkContext.defaultParallelism
        )
        return rows.repartition(num_partitions, self.key)

    def _partition_pieces(self, run_dir: str, schema: StructType) -> list[Segment]:
        """Return a segment for each partition folder written under ``run_dir``."""
        prefix = f"{self.key}="
        schema_json = serialise_schema(schema)
        folders = storage.list_names(self.spark, f"{self.root}/{run_dir}")
        dataset_by_folder = {
            f: unquote(f.removeprefix(prefix)) for f in folders if f.startswith(prefix)
        }
        return [
            Segment(
                "" if name == DEFAULT_PARTITION else name,
                f"{run_dir}/{folder}",
                schema_json,
            )
            for folder, name in dataset_by_folder.items()
        ]

    def _scan_partitions(
        self, pieces: list[Segment], schema: StructType, **options
    ) -> DataFrame:
        folders = [f"{self.root}/{segment.path}" for segment in pieces]
        rows = self.spark.read.load(
            folders, schema=schema, basePath=f"{self.root}/data", **options
        )
        if not all(segment.dataset for segment in pieces):
            rows = rows.fillna({self.key: ""})
        return rows.selectExpr(*map(quoted, schema.names))


def new_run() -> str:
    """Return a unique run folder path, relative to the publication root."""
    return f"data/run={uuid.uuid4()}"


def serialise_schema(schema: StructType) -> str:
    return schema.toNullable().json()


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
