"""Find stale scratch tables left in shared storage by earlier jobs. Deletion is left to a retention job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from fieldmetrics.functions.dates import resolve_utc_time
from fieldmetrics.session import SCRATCH_FOLDER_GLOB, get_shared_root
from fieldmetrics.sources.files import Folder


def find_stale_scratch_folders(spark: SparkSession, cutoff: datetime) -> list[str]:
    """Return scratch folders last modified before ``cutoff``. Jobs started before then may still need them."""
    shared_root, cutoff = Folder(spark, get_shared_root(spark)), resolve_utc_time(
        cutoff
    )

    def get_last_modified(name: str) -> datetime:
        commit_markers = (
            *shared_root.glob(f"{name}/_SUCCESS"),
            *shared_root.glob(f"{name}/_commits/*.json")[-1:],
        )
        return max(map(shared_root.changed_at, (name, *commit_markers)))

    return [
        f"{shared_root.path}/{name}"
        for name in shared_root.glob(SCRATCH_FOLDER_GLOB)
        if get_last_modified(name) < cutoff
    ]
