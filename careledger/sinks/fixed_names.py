"""Output files with stable paths that users and dashboards can link to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from careledger import storage

# Characters that could allow path traversal, hide a file, act as a glob, or mimic a part suffix.
_UNSAFE_NAME_PATTERN = re.compile(r"\A[._]|[\x00-\x1f/\\:*?\[\]{}%~]")


class FixedNameFolder:
    """A folder where multi-part outputs are named ``name.ext``, ``name~2.ext`` and so on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.qualify_location(spark, folder)

    def location(self, file_name: str, part_number: int = 1) -> str:
        stem, _, extension = file_name.rpartition(".")
        safe_stem = (
            _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", stem) or "%"
        )
        return f"{self.folder}/{safe_stem}{f'~{part_number}' if part_number > 1 else ''}.{extension}"

    def files(self, file_name: str) -> list[str]:
        """Return the paths of the existing parts of ``file_name``, in order."""
        part_count = storage.find_last_sequence_number(
            self.spark, partial(self.location, file_name)
        )
        return [
            self.location(file_name, part_number)
            for part_number in range(1, part_count + 1)
        ]

    def place(self, file_name: str, staged_paths: Sequence[str]) -> None:
        """Atomically rename each staged file to its final path, moving the first part last.

        Extra parts left by a larger previous version are archived in ``_superseded``.
        """
        archive_dir = f"{self.folder}/_superseded/{uuid.uuid4().hex}"
        for stale_path in reversed(self.files(file_name)[len(staged_paths) :]):
            storage.rename(
                self.spark, stale_path, f"{archive_dir}/{stale_path.rpartition('/')[2]}"
            )
        for part_number in range(len(staged_paths), 0, -1):
            storage.rename(
                self.spark,
                staged_paths[part_number - 1],
                self.location(file_name, part_number),
            )
