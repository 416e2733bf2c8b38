"""One-way sync that copies missing objects from a source bucket to a target bucket."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.session import run_concurrently
from tallymill.sources.objects import (
    ObjectStore,
    copy_objects,
    fingerprint_objects,
    list_objects,
)
from tallymill.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """The result of a bucket sync. Counts reflect the state of the buckets before the sync.

    ``objects`` has one row per key in either bucket, with its ``status`` (``copied``, ``skipped``,
    ``target_only`` or ``failed``) and, if the copy failed, the ``error``.
    """

    target: str
    objects: DataFrame
    in_source: int
    in_target: int
    to_copy: int
    failed: int

    def verified(self) -> DataFrame:
        """Return each key's status with its target size and SHA-256. Reads each file in full."""
        in_target_df = self.objects.filter(F.col("status") != "failed")
        checksums_df = fingerprint_objects(in_target_df, self.target)
        return self.objects.drop("error").join(checksums_df, "object_key", "left")


def sync_buckets(spark: SparkSession, source: str, target: str) -> SyncReport:
    """Copy every object in ``source`` whose key is missing from ``target``.

    Only keys are compared: nothing is overwritten or deleted. Rerun to resume an interrupted sync.
    """
    if not ObjectStore(spark, source).exists():
        # Omit the location from the message because a URI may contain credentials.
        raise FileNotFoundError("The source bucket or folder does not exist")
    source_keys_df, target_keys_df = run_concurrently(
        spark,
        lambda: list_objects(spark, source).select(
            "object_key", F.lit(True).alias("in_source")
        ),
        lambda: list_objects(spark, target).select(
            "object_key", F.lit(True).alias("in_target")
        ),
    )
    keys_df = materialize(
        source_keys_df.join(target_keys_df, "object_key", "full"), "keys"
    )
    copy_results_df = copy_objects(
        keys_df.filter(F.col("in_target").isNull()), source, target
    )

    existing_status = F.when(F.col("in_source"), "skipped").otherwise("target_only")
    copy_status = F.when(F.col("error").isNull(), "copied").otherwise("failed")
    objects_df = copy_results_df.select(
        "object_key", copy_status.alias("status"), "error"
    ).unionByName(
        keys_df.filter("in_target").select(
            "object_key", existing_status.alias("status")
        ),
        allowMissingColumns=True,
    )
    status = F.col("status")
    counts = objects_df.agg(
        F.count_if(status != "target_only"),
        F.count_if(status.isin("skipped", "target_only")),
        F.count_if(status.isin("copied", "failed")),
        F.count_if(status == "failed"),
    ).first()
    report = SyncReport(target, objects_df, *counts)
    level = logging.WARNING if report.failed else logging.INFO
    logger.log(
        level, "Source had %d objects and target %d; of %d to copy, %d failed", *counts
    )
    return report
