"""Atomic commits: each change is published by writing a single small commit file."""

import itertools
import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickloom.sources import filesystem


@dataclass(frozen=True)
class CommitLog:
    """Tracks the numbered write directories under a folder and which are committed. Committed writes are immutable."""

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        name = filesystem.get_last_matching_name(
            self.spark, f"{self.folder}/_commits/*.json"
        )
        return (
            json.loads(
                filesystem.read_text(self.spark, f"{self.folder}/_commits/{name}")
            )
            if name
            else None
        )

    def writes(self) -> list[int]:
        """Return the sorted IDs of all started writes, including failed ones."""
        names = filesystem.list_matching_names(self.spark, f"{self.folder}/write=*")
        return sorted(int(name.removeprefix("write=")) for name in names)

    def next_write(self) -> int:
        filesystem.claim_output_dir(self.spark, self.folder)
        candidate_ids = itertools.count((self.latest() or {}).get("write", -1) + 1)
        return next(
            write_id
            for write_id in candidate_ids
            if not filesystem.exists(self.spark, self.path_of(write_id))
        )

    def path_of(self, write_id: int) -> str:
        return f"{self.folder}/write={write_id}"

    def publish(self, write_id: int, **metadata: object) -> None:
        commit_json = json.dumps({"write": write_id, **metadata})
        filesystem.write_text(
            self.spark, f"{self.folder}/_commits/{write_id:012}.json", commit_json
        )
