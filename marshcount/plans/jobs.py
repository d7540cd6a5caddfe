"""End-to-end jobs: export to clean table, clean table to site observations, and the site report.

Each job is a chain of lazy DataFrame operators.  Tables that several later
stages read are written once to the shared work folder and read back, so a
lost executor costs a recomputed task rather than the whole upstream plan,
and a rerun overwrites the earlier output instead of appending to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marshcount.config import ReportConfig, guild_names
from marshcount.functions.projection import reproject_layer
from marshcount.operators import effort as E
from marshcount.operators import metrics as M
from marshcount.operators import records as V
from marshcount.operators import report as R
from marshcount.operators.observations import (
    CLEAN_COLUMNS,
    checklist_locations,
    checklist_summary,
    clean_rows,
    join_checklists,
    join_on_group,
    with_list_length,
)
from marshcount.operators.tagging import (
    COPIES,
    checklist_tag_lists,
    checklist_tags,
    explode_wetlands,
    keep_in_sites,
    site_observations,
    with_wetland_copies,
)
from marshcount.plans.workspace import cut_lineage, stage_table, write_table
from marshcount.sources.export import normalized_export, scan_observations
from marshcount.sources.layers import layer_geometry, split_layer
from marshcount.sources.sinks import read_report_csv, report_order, snapshot_observations, write_report_csv
from marshcount.sources.shapefile import read_polygon_layer
from marshcount.sources.taxonomy import broadcast_if_small, scan_taxonomy, with_taxonomy

DEFAULT = ReportConfig()

# What the report reads of an observation.
REPORT_ROW_COLUMNS: tuple[str, ...] = (
    "src_order", "category", "common_name", "observation_count", "all_species_reported", "group_id", "year",
)


def clean_rows_from_export(raw: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Raw export to accepted rows with key and calendar columns (no list length)."""
    return clean_rows(normalized_export(raw), cfg.escapee_codes, cfg.season_start_month)


def clean_from_export(raw: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Raw export (text columns) to the clean observation table, lazily."""
    return with_list_length(clean_rows_from_export(raw, cfg)).select(*CLEAN_COLUMNS)


def tags_for(
    clean: DataFrame,
    wetlands: DataFrame,
    buffers: DataFrame,
    cfg: ReportConfig = DEFAULT,
    first_event: bool = False,
) -> DataFrame:
    """Per-checklist wetland and site tags from clean rows and both layers.

    ``clean`` needs only the key, order and coordinate columns, so the rows
    before the list-length join serve as well as the clean table.
    """
    points = checklist_locations(clean, first_event=first_event)
    w = reproject_layer(layer_geometry(wetlands))
    b = reproject_layer(layer_geometry(buffers))
    return checklist_tags(points, w, b, cfg.cell_degrees, cfg.wetland_match)


def tag_sites(
    clean: DataFrame,
    wetlands: DataFrame,
    buffers: DataFrame,
    cfg: ReportConfig = DEFAULT,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Clean observations tagged by wetland and buffer site, kept inside a site.

    ``rows``, when given, are the clean rows before the list-length join;
    checklist locations are then taken from them so the join is not
    computed twice.
    """
    tags = tags_for(rows if rows is not None else clean, wetlands, buffers, cfg)
    return site_observations(clean, tags)


def tag_sites_from_export(raw: DataFrame, wetlands: DataFrame, buffers: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Raw export straight to tagged site observations.

    List length and location come from one aggregation per checklist; that
    summary is matched against both layers, and the observation rows meet
    the tags of in-site checklists in a single join.
    """
    rows = clean_rows_from_export(raw, cfg)
    w = reproject_layer(layer_geometry(wetlands))
    b = reproject_layer(layer_geometry(buffers))
    tags = checklist_tags(checklist_summary(rows), w, b, cfg.cell_degrees, cfg.wetland_match)
    return site_observations(rows, tags)


def report_rows_from_export(
    raw: DataFrame, wetlands: DataFrame, buffers: DataFrame, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    """What :func:`site_report` reads of the site observations: a row each, with its number of wetland repeats.

    Where wetlands overlap, the repeated rows would grow with the square of the survey.
    """
    rows = clean_rows_from_export(raw, cfg)
    w = reproject_layer(layer_geometry(wetlands))
    b = reproject_layer(layer_geometry(buffers))
    lists = checklist_tag_lists(checklist_locations(rows), w, b, cfg.cell_degrees, cfg.wetland_match)
    in_sites = with_wetland_copies(keep_in_sites(lists)).drop("wetland_ids")
    return join_on_group(E.keep_recent(rows, cfg.recent_after_year).select(*REPORT_ROW_COLUMNS), in_sites)


@dataclass(frozen=True)
class SiteMeasures:
    """The per-site tables the report is made of."""

    effort: DataFrame
    selected: DataFrame
    richness: DataFrame
    totals: DataFrame
    abundance: DataFrame
    guild_metrics: DataFrame
    first_records: DataFrame
    species_frequency: DataFrame
    species_abundance: DataFrame
    species_metrics: DataFrame


def site_measures(
    site_obs: DataFrame,
    taxonomy: DataFrame,
    buffers: DataFrame,
    cfg: ReportConfig = DEFAULT,
    selected_only: bool = True,
) -> SiteMeasures:
    """Every per-site measure; with ``selected_only`` computed for well-sampled sites only.

    All measures are per site (frequency denominators included), so
    dropping the other sites before aggregating changes no value and
    spares the aggregations their rows.  The selected sites are computed once
    and broadcast if few, so site observations are not shuffled to filter them.
    """
    effort = E.effort_by_site(site_obs, cfg.recent_after_year)
    selected = broadcast_if_small(cut_lineage(E.well_sampled_sites(effort, cfg.min_checklists)))
    rows = R.keep_selected_sites(site_obs, selected) if selected_only else site_obs
    sites = buffers.join(
        selected.select(F.col("wetland_buffer_id").alias("objectid")), "objectid", "left_semi"
    ) if selected_only else buffers
    tagged = with_taxonomy(rows, taxonomy)
    richness = M.guild_richness(
        tagged, cfg.guilds, cfg.recent_after_year, cfg.countable_categories, cfg.always_countable_names
    )
    totals = M.checklist_totals(
        tagged, cfg.guilds, cfg.recent_after_year, cfg.countable_categories, cfg.always_countable_names
    )
    abundance = M.guild_abundance(totals)
    first = M.first_numeric_record(rows, cfg.recent_after_year)
    sp_freq = M.site_species_frequency(rows, cfg.focal_species, cfg.recent_after_year)
    sp_abund = M.site_species_abundance(first, cfg.focal_species)
    grid = R.site_species_grid(sites, cfg.focal_species)
    return SiteMeasures(
        effort=effort,
        selected=selected,
        richness=richness,
        totals=totals,
        abundance=abundance,
        guild_metrics=R.guild_metrics(sites, richness, abundance),
        first_records=first,
        species_frequency=sp_freq,
        species_abundance=sp_abund,
        species_metrics=R.species_table(grid, sp_freq, sp_abund),
    )


def site_report(site_obs: DataFrame, taxonomy: DataFrame, buffers: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report: guild and focal-species rows of every well-sampled site, with its attributes."""
    m = site_measures(site_obs, taxonomy, buffers, cfg)
    stacked = R.stack_metrics(m.guild_metrics, m.species_metrics)
    selected_rows = R.keep_selected_sites(stacked, m.selected)
    attributes, _ = split_layer(buffers)
    return R.with_site_details(selected_rows, m.selected, attributes)


def report_metric_order(cfg: ReportConfig = DEFAULT) -> list[str]:
    """Metric labels in presentation order: guilds first, then species in list order."""
    return list(guild_names(cfg.guilds)) + list(cfg.focal_species)


def write_report(report: DataFrame, path: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Writes the report CSV (one file, header, ``NA`` for NULL) and parses it back."""
    write_report_csv(report, path, single_file=True, order=report_order(report_metric_order(cfg)))
    return read_report_csv(report.sparkSession, path, report.schema)


@dataclass(frozen=True)
class ExportRun:
    """Outputs of :func:`export_to_report`, each read back from its written copy.

    The written site observations list their wetlands; ``site_observations`` has a row per wetland.
    ``numbered_report`` is the report with ``file_row``, each row's place in the CSV.
    """

    clean: DataFrame
    site_observations: DataFrame
    numbered_report: DataFrame
    report_csv: str

    @property
    def report(self) -> DataFrame:
        return self.numbered_report.drop("file_row")


def export_to_report(
    raw: DataFrame,
    wetlands: DataFrame,
    buffers: DataFrame,
    taxa: DataFrame,
    out_dir: str,
    cfg: ReportConfig = DEFAULT,
) -> ExportRun:
    """The whole analysis in one job, writing each stage under ``out_dir``.

    Required export columns are checked before any work.  Writes the clean
    snapshot (partitioned by season year), the tagged site observations, the
    report table and the report CSV; each write replaces the previous copy,
    so rerunning after an interruption gives the same tables with no
    duplicated rows.

    The observation rows are shuffled once: list length, wetland list and
    buffer site of every checklist come from one aggregation and one
    spatial join, and a single join attaches them to each row.  The snapshot
    keeps ``wetland_ids`` and ``wetland_buffer_id`` beside the clean columns,
    so the site observations are a filter of it.  They are written with their
    list of wetlands and repeated per wetland only when read: where wetlands
    overlap, the repeats outgrow the export.
    """
    rows = clean_rows_from_export(raw, cfg)
    w = reproject_layer(layer_geometry(wetlands))
    b = reproject_layer(layer_geometry(buffers))
    lists = checklist_tag_lists(checklist_summary(rows), w, b, cfg.cell_degrees, cfg.wetland_match)
    tagged_rows = join_checklists(rows, lists).select(*CLEAN_COLUMNS, "wetland_ids", "wetland_buffer_id")
    snapshot = snapshot_observations(tagged_rows, f"{out_dir}/clean_observations")
    clean = snapshot.select(*CLEAN_COLUMNS)
    tagged = write_table(with_wetland_copies(keep_in_sites(snapshot)), f"{out_dir}/site_observations")
    per_wetland = explode_wetlands(tagged).select(*CLEAN_COLUMNS, "wetland_id", "wetland_buffer_id")
    report_rows = tagged.select(*REPORT_ROW_COLUMNS, COPIES, "wetland_buffer_id")
    presented = R.in_report_order(site_report(report_rows, taxa, buffers, cfg), buffers, report_metric_order(cfg))
    report = write_table(presented, f"{out_dir}/report_table")
    csv_path = f"{out_dir}/report_csv"
    write_report_csv(report, csv_path, order=["file_row"], omit=("file_row",))
    return ExportRun(clean=clean, site_observations=per_wetland, numbered_report=report, report_csv=csv_path)


def _blank_text_as_null(layer: DataFrame) -> DataFrame:
    """Text attributes without their trailing spaces, NULL where nothing is left: attribute files can't tell these apart."""
    text = [f.name for f in layer.schema.fields if isinstance(f.dataType, StringType) and f.name != "crs"]
    return layer.withColumns({c: F.nullif(F.rtrim(c), F.lit("")) for c in text})


def files_to_report(
    spark: SparkSession,
    export: str | list[str],
    taxonomy: str,
    wetlands: str,
    buffers: str,
    out_dir: str,
    cfg: ReportConfig = DEFAULT,
) -> ExportRun:
    """The whole analysis from its input files: :func:`export_to_report` on what the files hold.

    ``export`` is tab-separated text, ``taxonomy`` a CSV, and the layers are shapefiles (or
    folders of them, read in file-name order).  "First" follows the order of rows and features in
    the files.  A missing column of the export or taxonomy fails before any work.
    """
    return export_to_report(
        scan_observations(spark, export),
        stage_table(_blank_text_as_null(read_polygon_layer(spark, wetlands)), "wetlands"),
        stage_table(_blank_text_as_null(read_polygon_layer(spark, buffers)), "buffers"),
        scan_taxonomy(spark, taxonomy),
        out_dir,
        cfg,
    )


@dataclass(frozen=True)
class MergedRecords:
    """Outputs of :func:`merge_deliveries`, each read back from its written copy."""

    current: DataFrame
    superseded: DataFrame


def merge_deliveries(deliveries: list[DataFrame], out_dir: str) -> MergedRecords:
    """Export deliveries merged so that each record appears once, in its latest version.

    Writes the current records, which :func:`clean_from_export` takes like any export, and the
    versions they replace.  ``deliveries`` may start with the current records of an earlier merge,
    kept under another folder; merging them alone changes nothing.
    """
    versions = [V.record_versions(raw).withColumn(V.DELIVERY, F.lit(i)) for i, raw in enumerate(deliveries)]
    numbered = reduce(DataFrame.unionByName, versions).withColumn(V.ROW, F.monotonically_increasing_id())
    rows = stage_table(numbered, "record_versions")
    repeated = cut_lineage(V.repeated_records(rows))
    single, others = V.split_single(rows, repeated)
    compared = stage_table(V.with_current(others, repeated), "compared_versions")
    current = single.select(*V.RECORD_COLUMNS).unionByName(compared.where("is_current").drop("is_current"))
    return MergedRecords(
        current=write_table(current, f"{out_dir}/current_records"),
        superseded=write_table(compared.where("not is_current").drop("is_current"), f"{out_dir}/superseded_records"),
    )
