"""A merge-on-read table updated by upserts from numbered deliveries."""

import json
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from hearthmart.operators.joins import lookup_join
from hearthmart.parallel import run_concurrently
from hearthmart.sources import folders

_SEQUENCE = "_sequence"


class MergeOnReadTable:
    """A Parquet table with a commit log that lists the directories in the current snapshot.

    The base data is written once. A merge rewrites only the overlay, which holds the latest
    version of every upserted row, so its cost scales with the deliveries rather than the table.
    A merge is committed once its log entry exists; an interrupted merge leaves only unreferenced
    directories. Assumes a single writer. To compact a large overlay, initialise a new table from
    :meth:`read`.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self._spark = spark
        self._folder = folder
        self._key = key

    def start(self, df: DataFrame) -> None:
        """Write the base data, unless the table is already initialised."""
        if not self._ledger():
            self._record(
                {"start": self._write("start", df), "overlay": None, "merges": []}
            )

    def files_done(self) -> set[tuple[int, str]]:
        """Return the delivery number and name of each merged file."""
        merges = self._state()["merges"] if self._ledger() else []
        return {
            (merge["delivery_no"], name) for merge in merges for name in merge["files"]
        }

    def merge(
        self,
        delivery_no: int,
        file_names: Collection[str],
        updates_df: DataFrame,
        sequence_column: str,
        rejected_df: DataFrame,
    ) -> None:
        """Upsert ``updates_df`` from a delivery's files by key, and quarantine ``rejected_df``.

        The highest delivery number takes precedence, with ties going to the highest
        ``sequence_column`` value. Deliveries and their files can therefore arrive in any order,
        and merges are idempotent.
        """
        if {(delivery_no, name) for name in file_names} <= self.files_done():
            return
        state = self._state()
        versions = updates_df.withColumnRenamed(sequence_column, _SEQUENCE)
        versions = versions.withColumn("delivery_no", lit(delivery_no))
        if state["overlay"]:
            versions = versions.unionByName(self._read(state["overlay"]))
        latest_row = max_by(struct(*versions.columns), struct("delivery_no", _SEQUENCE))
        latest_df = (
            versions.groupBy(self._key)
            .agg(latest_row.alias("winner"))
            .select("winner.*")
        )
        state["overlay"], rejected_path = run_concurrently(
            lambda: self._write("overlay", latest_df),
            lambda: self._write("rejected", rejected_df),
        )
        merge = {
            "delivery_no": delivery_no,
            "files": sorted(file_names),
            "rejected": rejected_path,
        }
        self._record(state | {"merges": [*state["merges"], merge]})

    def read(self) -> DataFrame:
        """Read the current snapshot; ``delivery_no`` is null for rows that were never upserted."""
        state = self._state()
        base_df = self._read(state["start"]).withColumn(
            "delivery_no", lit(None).cast("int")
        )
        if not state["overlay"]:
            return base_df
        overlay_df = self._read(state["overlay"]).drop(_SEQUENCE)
        unchanged_df = lookup_join(
            base_df, overlay_df.select(self._key), [self._key], "left_anti"
        )
        return unchanged_df.unionByName(overlay_df)

    def read_rejected(self, delivery_no: int) -> DataFrame:
        """Read the quarantined records of a merged delivery."""
        merges = [
            merge
            for merge in self._state()["merges"]
            if merge["delivery_no"] == delivery_no
        ]
        return self._read(*[merge["rejected"] for merge in merges])

    def _write(self, subdir: str, df: DataFrame) -> str:
        relative_path = f"{subdir}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{relative_path}")
        return relative_path

    def _read(self, *relative_paths: str) -> DataFrame:
        return self._spark.read.parquet(
            *[f"{self._folder}/{path}" for path in relative_paths]
        )

    def _ledger(self) -> list[str]:
        return folders.list_visible_names(self._spark, f"{self._folder}/ledger")

    def _state(self) -> dict[str, Any]:
        commits = self._ledger()
        if not commits:
            raise FileNotFoundError(f"No table has been started in {self._folder}.")
        return json.loads(
            folders.read_text(self._spark, f"{self._folder}/ledger/{commits[-1]}")
        )

    def _record(self, state: dict[str, Any]) -> None:
        commit_path = f"{self._folder}/ledger/{len(self._ledger()):09d}.json"
        folders.write_text(self._spark, commit_path, json.dumps(state))
