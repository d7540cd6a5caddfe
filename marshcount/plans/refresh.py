"""A saved site report that newer deliveries of the export bring up to date.

A delivery can change only the sites where its checklists lie, or lay before: a new row may be the first of an old
checklist and so move it.  Those sites are computed again, from all their rows; the rest of the report stays as it is.

The store is a folder of tables.  ``rows`` (clean observations) and ``tags`` (wetlands and site of each checklist) have a
partition per delivery, and the latest tag of a checklist counts.  So nothing old is rewritten, and
applying a delivery again replaces its own partitions and gives the same report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.config import ReportConfig
from marshcount.functions.projection import reproject_layer
from marshcount.operators.effort import keep_recent
from marshcount.operators.observations import checklist_locations, join_on_group
from marshcount.operators.tagging import checklist_tag_lists, keep_in_sites, with_wetland_copies
from marshcount.plans import jobs as J
from marshcount.plans.jobs import REPORT_ROW_COLUMNS
from marshcount.plans.workspace import cut_lineage, stage_table, write_table
from marshcount.sources.layers import layer_geometry
from marshcount.sources.taxonomy import broadcast_if_small

REPORT_KEYS: tuple[str, ...] = ("wetland_buffer_id", "metric")
REPORT_VALUES: tuple[str, ...] = ("richness", "count", "n")


@dataclass(frozen=True)
class ReportStore:
    """The report kept under ``folder``, and the layers and taxonomy it is computed from."""

    folder: str
    wetlands: DataFrame
    buffers: DataFrame
    taxonomy: DataFrame
    cfg: ReportConfig = J.DEFAULT

    def _add(self, table: str, df: DataFrame, delivery: int) -> DataFrame:
        """Writes one delivery's partition of a table; the table with all deliveries up to it is returned."""
        path, rows = f"{self.folder}/{table}", df.withColumn("delivery", F.lit(delivery))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path)
        return df.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("delivery") <= delivery)

    def saved_report(self) -> DataFrame:
        """The report as last written."""
        return self.buffers.sparkSession.read.parquet(f"{self.folder}/report")

    def _tags(self, rows: DataFrame) -> DataFrame:
        wetlands, buffers = (reproject_layer(layer_geometry(layer)) for layer in (self.wetlands, self.buffers))
        return checklist_tag_lists(checklist_locations(rows), wetlands, buffers, self.cfg.cell_degrees, self.cfg.wetland_match)

    def _report(self, rows: DataFrame, tags: DataFrame) -> DataFrame:
        """The report of tagged rows; they are joined with only what it reads, and count once per wetland."""
        read = keep_recent(rows, self.cfg.recent_after_year).select(*REPORT_ROW_COLUMNS)
        in_sites = keep_in_sites(tags).select("group_id", "wetland_ids", "wetland_buffer_id")
        site_obs = stage_table(join_on_group(read, in_sites), "refreshed_site_observations")
        return J.site_report(with_wetland_copies(site_obs), self.taxonomy, self.buffers, self.cfg)

    def start(self, raw: DataFrame) -> DataFrame:
        """Saves the report of a first export."""
        rows = self._add("rows", J.clean_rows_from_export(raw, self.cfg), 0).drop("delivery")
        tags = self._add("tags", self._tags(rows), 0).drop("delivery")
        return write_table(self._report(rows, tags), f"{self.folder}/report")

    def apply(self, raw: DataFrame, delivery: int) -> DataFrame:
        """Adds a delivery, numbered from 1 in the order of arrival, and returns the ids of the sites computed again.

        ``raw`` holds only rows that earlier deliveries lack.  Deliveries after this one must be applied again.
        """
        rows = self._add("rows", J.clean_rows_from_export(raw, self.cfg), delivery)
        touched = cut_lineage(rows.where(F.col("delivery") == delivery).select("group_id").distinct())
        touched_rows = join_on_group(rows.drop("delivery"), touched, "left_semi")
        tags = self._add("tags", self._tags(touched_rows), delivery)
        known = join_on_group(tags, touched, "left_semi")
        sites = cut_lineage(known.where("wetland_buffer_id is not null").select("wetland_buffer_id").distinct())
        few_sites = broadcast_if_small(sites)

        others = [c for c in tags.columns if c not in ("group_id", "delivery")]
        latest = tags.groupBy("group_id").agg(F.max_by(F.struct(*others), "delivery").alias("tag")).select("group_id", "tag.*")
        fresh = self._report(rows.drop("delivery"), latest.join(few_sites, "wetland_buffer_id", "left_semi"))
        kept = self.saved_report().join(few_sites, "wetland_buffer_id", "left_anti")
        write_table(stage_table(kept.unionByName(fresh), "refreshed_report"), f"{self.folder}/report")
        return sites


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both reports side by side, with ``change``: added, removed, changed or same."""
    old = before.select(*REPORT_KEYS, *[F.col(c).alias(f"old_{c}") for c in REPORT_VALUES], F.lit(True).alias("was"))
    new = after.select(*REPORT_KEYS, *REPORT_VALUES, F.lit(True).alias("is"))
    equal = F.lit(True)
    for c in REPORT_VALUES:
        equal = equal & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(equal, "same").otherwise("changed")
    both = new.join(old, list(REPORT_KEYS), "full_outer").withColumn("change", change)
    return both.select(*REPORT_KEYS, *REPORT_VALUES, *[f"old_{c}" for c in REPORT_VALUES], "change")
