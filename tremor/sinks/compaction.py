"""Compaction of the stored sensor tables.

Every ingest batch leaves a few small files. A compaction writes the rows that readers see
to one snapshot, in files of even size, and then names it in a new manifest, which switches
readers over in one step. Before that step nothing has changed for them. Batches that arrive
meanwhile stay beside the snapshot.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.tables import arrival_order
from .tables import (NAMESPACE, dataset_path, file_system, namespace_path, read_manifest,
                     read_wide, row_key)

BATCH_FOLDER = re.compile(r"/writer=([^/]*)/batch=(\d+)$")


def resolved(wide: DataFrame) -> DataFrame:
    """Wide rows of all tables, every key once, the last arrival winning."""
    columns = [c for c in wide.columns if c not in ("table", "writer", "batch")]
    best = F.max_by(F.struct(*columns), arrival_order()).alias("_best")
    return wide.groupBy("table", row_key().alias("_key")).agg(best).select("_best.*", "table")


class Compactor:
    """Compacts one namespace on behalf of a running job, one job at a time.

    Only files that this job wrote are removed, and only by the next compaction, so that
    readers who began with them can finish. Replaced files of earlier jobs stay on disk;
    readers skip them by their folder names.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = NAMESPACE, every: int = 100):
        self.spark, self.root, self.namespace, self.every = spark, root, namespace, every
        self.home = namespace_path(root, namespace)
        self.first: dict[str, int] = {}
        self.snapshots: list[str] = []
        self.replaced: list[str] = []

    def wrote(self, writer: str, batch: int) -> None:
        """Note a batch of this job, and compact after every so many."""
        first = self.first.setdefault(writer, batch)
        if (batch - first + 1) % self.every == 0:
            self.compact()

    def batches(self) -> list[tuple[str, str, int]]:
        """(folder, writer, batch) of all batches on disk."""
        fs, pattern = file_system(self.spark, f"{dataset_path(self.root, self.namespace)}/table=*/writer=*/batch=*")
        folders = [str(s.getPath().toString()) for s in fs.globStatus(pattern) or []]
        return [(f, m[1], int(m[2])) for f in folders if (m := BATCH_FOLDER.search(f))]

    def compact(self, finished: bool = False) -> None:
        """Fold all batches into a new snapshot but each writer's last, which a retry may
        still replace; with ``finished``, when no writer is running, that one too."""
        before, found = read_manifest(self.spark, self.root, self.namespace), self.batches()
        last: dict[str, int] = {}
        for _, writer, batch in found:
            last[writer] = max(last.get(writer, -1), batch - (not finished))
        folded = {w: max(b, before["folded"].get(w, -1)) for w, b in (before["folded"] | last).items()}
        snapshot = f"snapshots/{uuid.uuid4().hex}"
        upto = F.try_element_at(F.create_map(*[F.lit(x) for p in folded.items() for x in p]),
                                F.col("writer")) if folded else F.lit(None)
        wide = read_wide(self.spark, self.root, self.namespace)
        (resolved(wide.where(F.col("writer").isNull() | (F.col("batch") <= upto)))
         .hint("rebalance", "table").sortWithinPartitions("table", "deviceid")
         .write.partitionBy("table").parquet(f"{self.home}/{snapshot}"))
        self.publish({"version": before["version"] + 1, "snapshot": snapshot, "folded": folded})
        self.remove_replaced()
        self.replaced = [f for f, w, b in found if self.first.get(w, b + 1) <= b <= folded[w]]
        self.replaced += [f"{self.home}/{s}" for s in self.snapshots]
        self.snapshots = [snapshot]
        if finished:
            self.remove_replaced()

    def publish(self, manifest: dict) -> None:
        """Put a manifest in place whole, unless another job has taken its number."""
        fs, target = file_system(self.spark, f"{self.home}/manifests/{manifest['version']:012}.json")
        _, draft = file_system(self.spark, f"{self.home}/manifests/{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job is compacting {self.home}")

    def remove_replaced(self) -> None:
        for path in self.replaced:
            fs, folder = file_system(self.spark, path)
            fs.delete(folder, True)
        self.replaced = []
