"""Named analyses over a folder of tables.

Each function takes a Spark session and the folder holding the tables
``sightings`` (the raw export, text columns), ``bird_taxa``,
``wetland_polygons`` and ``wetland_buffers``, each stored as
``<name>.parquet``, and returns a DataFrame.  They are thin wirings of the
operators in :mod:`marshcount.operators` and the jobs in
:mod:`marshcount.plans.jobs`; intermediate tables that one analysis reads
several times are written to the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshcount.config import BUFFER_METERS, CELL_METERS, ReportConfig
from marshcount.functions.calendar import fixed_day, parse_date
from marshcount.functions.calendar import season_year as _season_year
from marshcount.functions.projection import reproject_layer, with_projected_point
from marshcount.operators import comparisons as C
from marshcount.operators import effort as E
from marshcount.operators import metrics as M
from marshcount.operators import observations as O
from marshcount.operators import review as V
from marshcount.operators.overlaps import overlapping_features
from marshcount.operators.spatial import as_points, nearest_polygon, spatial_join_within
from marshcount.operators.tagging import buffer_first_match as _buffer_first_match
from marshcount.operators.tagging import wetland_matches as _wetland_matches
from marshcount.operators.trends import list_length_trend as _list_length_trend
from marshcount.operators.yearly_index import yearly_index
from marshcount.plans import jobs as J
from marshcount.plans.refresh import ReportStore, report_changes
from marshcount.plans.workspace import scratch_path, spread, stage_table
from marshcount.sources.export import normalized_export as _normalized_export
from marshcount.sources.layers import layer_crs, layer_geometry, split_layer
from marshcount.sources.taxonomy import taxonomy_lookup as _taxonomy_lookup
from marshcount.sources.taxonomy import with_taxonomy

CFG = ReportConfig()


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _export(spark, root):
    return _normalized_export(_read(spark, root, "sightings"))


def _clean(spark, root, cfg: ReportConfig = CFG):
    return J.clean_from_export(_read(spark, root, "sightings"), cfg)


def _clean_rows(spark, root):
    """Clean rows without list length: one scan, no shuffle."""
    return J.clean_rows_from_export(_read(spark, root, "sightings"))


def _layers(spark, root):
    return _read(spark, root, "wetland_polygons"), _read(spark, root, "wetland_buffers")


def _site_obs(spark, root, cfg: ReportConfig = CFG):
    wetlands, buffers = _layers(spark, root)
    return J.tag_sites_from_export(_read(spark, root, "sightings"), wetlands, buffers, cfg)


def _staged_site_obs(spark, root, cfg: ReportConfig = CFG):
    """Site observations written once for analyses that read them in several branches."""
    return stage_table(_site_obs(spark, root, cfg), "site_observations")


def _staged_list_rows(spark, root, *columns: str):
    """Complete recent site rows, written once with only the columns that effort and frequencies read."""
    rows = E.complete_recent(_site_obs(spark, root), CFG.recent_after_year)
    return stage_table(rows.select("group_id", "all_species_reported", "year", *columns), "list_rows")


def _points(spark, root):
    return O.checklist_locations(J.clean_rows_from_export(_read(spark, root, "sightings")))


# ---- export and cleaning -------------------------------------------------------------


def normalized_export(spark: SparkSession, root: str) -> DataFrame:
    """The 23 analysis columns of the export, typed, NULL tokens mapped to NULL."""
    return _export(spark, root)


def accepted_records(spark: SparkSession, root: str) -> DataFrame:
    """Export rows that were never reviewed or were approved."""
    return O.keep_accepted(_export(spark, root)).select("src_order", "reviewed", "approved")


def escapees_removed(spark: SparkSession, root: str) -> DataFrame:
    """Export rows except escaped birds."""
    return O.drop_escapees(_export(spark, root)).select("src_order", "exotic_code")


def checklist_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every export row with its checklist key."""
    return O.with_checklist_key(_export(spark, root)).select("src_order", "group_id", "sampling_event_identifier")


def project_observations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted non-escapee rows reduced to the eighteen analysis columns."""
    rows = O.drop_escapees(O.keep_accepted(_export(spark, root)))
    return O.project_observations(O.with_checklist_key(rows))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar month and year of every export row."""
    d = parse_date(F.col("observation_date"))
    return _export(spark, root).select("src_order", F.month(d).alias("month"), F.year(d).alias("cyear"))


def fixed_day_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Day of year on a 365-day calendar for every export row."""
    return _export(spark, root).select("src_order", fixed_day(parse_date(F.col("observation_date"))).alias("day"))


def season_year(spark: SparkSession, root: str) -> DataFrame:
    """Season year (June to May) of every export row."""
    d = parse_date(F.col("observation_date"))
    return _export(spark, root).select(
        "src_order", _season_year(F.month(d), F.year(d), CFG.season_start_month).alias("year")
    )


def list_length(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names per checklist after removing unaccepted and escapee rows."""
    rows = O.with_checklist_key(O.drop_escapees(O.keep_accepted(_export(spark, root))))
    return O.list_lengths(rows)


def complete_list_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows from complete checklists."""
    return E.keep_complete(_clean_rows(spark, root)).select("src_order", "group_id", "all_species_reported")


def recent_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows from season years after 2014."""
    return E.keep_recent(_clean_rows(spark, root), CFG.recent_after_year).select("src_order", "year", "cyear", "month")


def countable_taxa_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of countable taxa."""
    return M.keep_countable_taxa(_clean_rows(spark, root)).select("src_order", "category", "common_name")


def numeric_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows with a count, and the count as a number."""
    return M.keep_numeric_counts(_clean_rows(spark, root)).select("src_order", "observation_count", "count_value")


def focal_species_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of the focal species, labelled by name."""
    return M.keep_focal_species(_clean_rows(spark, root), CFG.focal_species).select("src_order", "metric")


def first_row_per_checklist(spark: SparkSession, root: str) -> DataFrame:
    """The first clean row of every checklist."""
    rows = _clean_rows(spark, root)
    first = O.join_on_group(O.first_per_checklist(rows), O.list_lengths(rows), "left")
    return first.select("group_id", *[c for c in O.CLEAN_COLUMNS if c != "group_id"])


def checklist_locations(spark: SparkSession, root: str) -> DataFrame:
    """One location per checklist, from its first clean row."""
    return _points(spark, root).select("group_id", "longitude", "latitude")


# ---- taxonomy and layers -------------------------------------------------------------


def taxonomy_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Name, order, migratory status and 1% estimate of every taxonomy row."""
    return _taxonomy_lookup(_read(spark, root, "bird_taxa"))


def guild_labels(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows labelled with every guild their order belongs to."""
    tagged = with_taxonomy(_clean_rows(spark, root), _read(spark, root, "bird_taxa"))
    return M.with_guilds(tagged, CFG.guilds).select("src_order", "common_name", "taxon_order", "metric")


def site_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The buffer layer's attribute table keyed by ``wetland_buffer_id``."""
    attributes, _ = split_layer(_read(spark, root, "wetland_buffers"))
    return attributes


def site_geometry(spark: SparkSession, root: str) -> DataFrame:
    """The buffer layer's id, order, coordinate system and rings."""
    _, geometry = split_layer(_read(spark, root, "wetland_buffers"))
    return geometry


def reproject_wetlands(spark: SparkSession, root: str) -> DataFrame:
    """Wetland rings converted to longitude/latitude."""
    return reproject_layer(layer_geometry(_read(spark, root, "wetland_polygons"))).select(
        "objectid", "feature_order", "rings"
    )


def reproject_buffers(spark: SparkSession, root: str) -> DataFrame:
    """Buffer rings converted to longitude/latitude."""
    return reproject_layer(layer_geometry(_read(spark, root, "wetland_buffers"))).select(
        "objectid", "feature_order", "rings"
    )


# ---- spatial tagging -----------------------------------------------------------------


def checklist_points(spark: SparkSession, root: str) -> DataFrame:
    """Checklist locations as points labelled with the wetland layer's system."""
    crs = layer_crs(_read(spark, root, "wetland_polygons"))
    pts = as_points(_points(spark, root).select("group_id", "longitude", "latitude"), crs)
    return pts.select("group_id", "longitude", "latitude", "point", "crs")


def projected_checklist_points(spark: SparkSession, root: str) -> DataFrame:
    """Checklist locations in the wetland layer's grid metres."""
    crs = layer_crs(_read(spark, root, "wetland_polygons"))
    pts = _points(spark, root).select("group_id", "longitude", "latitude")
    return with_projected_point(pts, "longitude", "latitude", F.lit(crs)).select("group_id", "easting", "northing")


def wetland_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every wetland holding each checklist's location (one NULL row when none)."""
    wetlands = reproject_layer(layer_geometry(_read(spark, root, "wetland_polygons")))
    return _wetland_matches(_points(spark, root), wetlands, CFG.cell_degrees)


def buffer_first_match(spark: SparkSession, root: str) -> DataFrame:
    """Each checklist's buffer site: the first in layer order holding it."""
    buffers = reproject_layer(layer_geometry(_read(spark, root, "wetland_buffers")))
    return _buffer_first_match(_points(spark, root), buffers, CFG.cell_degrees)


def checklist_site_tags(spark: SparkSession, root: str) -> DataFrame:
    """Wetland matches beside the chosen buffer site, per checklist."""
    wetlands, buffers = _layers(spark, root)
    rows = J.clean_rows_from_export(_read(spark, root, "sightings"))
    return J.tags_for(rows, wetlands, buffers).select("group_id", "wetland_id", "wetland_buffer_id")


def site_observations(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows tagged by wetland and buffer site, kept inside a site; saved for reuse."""
    return _staged_site_obs(spark, root)


def in_site_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the tagged rows that fall inside a buffer site."""
    return _site_obs(spark, root).select("src_order", "wetland_id", "wetland_buffer_id")


def site_observations_within_distance(
    spark: SparkSession, root: str, meters: float = BUFFER_METERS, cell: float = CELL_METERS
) -> DataFrame:
    """Clean rows of checklists within ``meters`` of a wetland, from the wetland layer alone."""
    wetlands = _read(spark, root, "wetland_polygons")
    clean = J.clean_rows_from_export(_read(spark, root, "sightings"))
    matched = spatial_join_within(
        O.checklist_locations(clean), layer_geometry(wetlands), layer_crs(wetlands), meters, cell
    )
    tags = matched.select("group_id", F.col("objectid").alias("wetland_objectid"))
    return O.join_on_group(clean.select("src_order", "group_id"), tags, "inner")


def nearest_wetland(spark: SparkSession, root: str) -> DataFrame:
    """The nearest wetland of each checklist outside all buffers, and its distance."""
    wetlands, buffers = _layers(spark, root)
    points = spread(stage_table(_points(spark, root).where("group_id is not null"), "checklist_points"), "group_id")
    sites = _buffer_first_match(points, reproject_layer(layer_geometry(buffers)), CFG.cell_degrees)
    outside = points.join(sites.where("wetland_buffer_id is not null"), "group_id", "left_anti")
    crs = layer_crs(wetlands)
    if crs is None:
        return outside.select("group_id", F.lit(None).cast("long").alias("wetland_id"), F.lit(None).cast("double").alias("distance_m"))
    projected = with_projected_point(outside, "longitude", "latitude", F.lit(crs))
    nearest = nearest_polygon(projected, layer_geometry(wetlands))
    renamed = nearest.select("group_id", F.col("objectid").alias("wetland_id"), F.col("distance").alias("distance_m"))
    return outside.select("group_id").join(renamed, "group_id", "left")


def layer_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Features that overlap within the wetland layer and within the buffer layer, with their shared area."""
    wetlands, buffers = (overlapping_features(layer_geometry(layer)) for layer in _layers(spark, root))
    named = wetlands.select(F.lit("wetlands").alias("layer"), "*")
    return named.unionByName(buffers.select(F.lit("buffers").alias("layer"), "*"))


# ---- effort --------------------------------------------------------------------------


def effort_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Complete checklists inside sites per season year."""
    return E.effort_by_year(_site_obs(spark, root))


def effort_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Complete recent checklists per site."""
    return E.effort_by_site(_site_obs(spark, root))


def well_sampled_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites with at least 25 complete recent checklists."""
    return E.well_sampled_sites(E.effort_by_site(_site_obs(spark, root)), CFG.min_checklists)


def species_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of all complete recent site checklists reporting each name."""
    return E.species_frequency(_staged_list_rows(spark, root, "common_name"))


def effort_by_year_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Season years listed from most to fewest checklists."""
    return E.effort_by_year_ranked(E.effort_by_year(_site_obs(spark, root)))


def effort_by_site_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Sites listed from most to fewest complete recent checklists."""
    return E.effort_by_site_ranked(E.effort_by_site(_site_obs(spark, root)))


def species_frequency_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Names listed from most to least frequently reported."""
    return E.species_frequency_ranked(E.species_frequency(_staged_list_rows(spark, root, "common_name")))


def total_checklists(spark: SparkSession, root: str) -> DataFrame:
    """Complete recent site rows, each with the table-wide checklist count."""
    rows = _staged_list_rows(spark, root, "src_order", "wetland_id")
    return E.with_total_checklists(rows).select("src_order", "wetland_id", "lists")


def site_checklist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete recent site rows, each with its site's checklist count."""
    rows = _staged_list_rows(spark, root, "src_order", "wetland_id", "wetland_buffer_id")
    return E.with_site_checklists(rows).select("src_order", "wetland_id", "wetland_buffer_id", "lists")


# ---- metrics -------------------------------------------------------------------------


def _tagged_with_taxonomy(spark, root, site_obs=None):
    site_obs = site_obs if site_obs is not None else _site_obs(spark, root)
    return with_taxonomy(site_obs, _read(spark, root, "bird_taxa"))


def observations_with_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Site rows with taxonomic order, migratory status and 1% estimate."""
    return _tagged_with_taxonomy(spark, root).select(
        "src_order", "wetland_id", "common_name", "taxon_order", "migratory_status", "one_percent_estimate"
    )


def guild_richness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countable names per site and guild."""
    return M.guild_richness(_tagged_with_taxonomy(spark, root), CFG.guilds)


def checklist_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed numeric counts per site, guild and checklist."""
    return M.checklist_totals(_tagged_with_taxonomy(spark, root), CFG.guilds)


def guild_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean checklist total per site and guild."""
    return M.guild_abundance(M.checklist_totals(_tagged_with_taxonomy(spark, root), CFG.guilds))


def _once_counted(spark: SparkSession, root: str) -> DataFrame:
    """Site observations with taxonomy, each shared checklist and each wetland match once.

    A checklist keeps its first wetland match only, and of a shared
    checklist only the observer copy holding its first row.
    """
    wetlands, buffers = _layers(spark, root)
    clean = J.clean_rows_from_export(_read(spark, root, "sightings"))
    cfg = ReportConfig(wetland_match="first")
    tags = J.tags_for(clean, wetlands, buffers, cfg, first_event=True).where(F.col("wetland_buffer_id").isNotNull())
    rows = O.join_on_group(clean, tags, "inner").where(
        F.col("sampling_event_identifier").eqNullSafe(F.col("first_event"))
    )
    return with_taxonomy(rows, _read(spark, root, "bird_taxa"))


def guild_abundance_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Guild abundance counting each shared checklist and each wetland match once."""
    return M.guild_abundance(M.checklist_totals(_once_counted(spark, root), CFG.guilds))


def waterbird_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly index of bird numbers per guild that a change of visited sites does not move."""
    return yearly_index(M.checklist_totals(_once_counted(spark, root), CFG.guilds, also_by=("year",)))


def first_numeric_record(spark: SparkSession, root: str) -> DataFrame:
    """First numeric record of each name on each complete recent site checklist."""
    return M.first_numeric_record(_site_obs(spark, root))


def site_name_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean count per site and name from first numeric records."""
    return M.site_name_abundance(M.first_numeric_record(_site_obs(spark, root)))


def site_name_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of a site's complete recent checklists reporting each name."""
    return M.site_name_frequency(_staged_list_rows(spark, root, "wetland_buffer_id", "common_name"))


def site_species_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of a site's complete recent checklists reporting each focal species."""
    return M.site_species_frequency(_staged_list_rows(spark, root, "wetland_buffer_id", "common_name"), CFG.focal_species)


def site_species_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean count per site and focal species."""
    return M.site_species_abundance(M.first_numeric_record(_site_obs(spark, root)), CFG.focal_species)


# ---- report --------------------------------------------------------------------------


def _all_site_measures(spark, root):
    site_obs = _staged_site_obs(spark, root)
    buffers = _read(spark, root, "wetland_buffers")
    return J.site_measures(site_obs, _read(spark, root, "bird_taxa"), buffers, CFG, selected_only=False)


def guild_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Guild rows of the report for every site."""
    return _all_site_measures(spark, root).guild_metrics


def species_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Species rows of the report for every site, gaps left NULL."""
    return _all_site_measures(spark, root).species_metrics


def _report(spark, root, cfg: ReportConfig = CFG):
    rows = J.report_rows_from_export(_read(spark, root, "sightings"), *_layers(spark, root), cfg)
    site_obs = stage_table(rows, "report_rows")
    report = J.site_report(site_obs, _read(spark, root, "bird_taxa"), _read(spark, root, "wetland_buffers"), cfg)
    return stage_table(report, "site_report")


def site_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-site report; also written as one CSV file next to the saved table."""
    report = _report(spark, root)
    J.write_report(report, scratch_path(spark, "site_report_csv"))
    return report


def site_report_first_wetland(spark: SparkSession, root: str) -> DataFrame:
    """The report with each checklist counted in its first matching wetland only."""
    return _report(spark, root, ReportConfig(wetland_match="first"))


def report_csv(spark: SparkSession, root: str) -> DataFrame:
    """The report written as CSV and parsed back."""
    return J.write_report(_report(spark, root), scratch_path(spark, "report_csv"))


def export_to_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole analysis from export to written report; returns the report table."""
    wetlands, buffers = _layers(spark, root)
    run = J.export_to_report(
        _read(spark, root, "sightings"),
        wetlands,
        buffers,
        _read(spark, root, "bird_taxa"),
        scratch_path(spark, "export_to_report"),
    )
    return run.report


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record of the export once, in its latest version."""
    return J.merge_deliveries([_read(spark, root, "sightings")], scratch_path(spark, "merged_records")).current


def report_refresh(spark: SparkSession, root: str, saved_until: str = "2023-05-31") -> DataFrame:
    """What the records edited after ``saved_until`` change in the site report of all earlier ones."""
    sightings = _read(spark, root, "sightings")
    newer = F.coalesce(parse_date(F.col("last_edited_date")) > F.lit(saved_until).cast("date"), F.lit(False))
    store = ReportStore(scratch_path(spark, "report_store"), *_layers(spark, root), _read(spark, root, "bird_taxa"))
    before = stage_table(store.start(sightings.where(~newer)), "saved_report")
    store.apply(sightings.where(newer), 1)
    return report_changes(before, store.saved_report())


# ---- comparisons ---------------------------------------------------------------------


def migratory_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Species richness of each site split by migratory status."""
    return C.migratory_status_summary(_site_obs(spark, root), _read(spark, root, "bird_taxa"))


def one_percent_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites where a species' rounded mean count reaches its 1% population estimate."""
    return C.one_percent_sites(site_name_abundance(spark, root), _read(spark, root, "bird_taxa"))


def taxonomy_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Names that guild measures lose because the taxonomy lacks them."""
    return C.taxonomy_gaps(_site_obs(spark, root), _read(spark, root, "bird_taxa"))


def effort_corrected_richness(spark: SparkSession, root: str) -> DataFrame:
    """Guild richness of well-sampled sites at equal effort, and its estimated true value."""
    columns = ("wetland_buffer_id", "category", "common_name")
    rows = _staged_list_rows(spark, root, *columns)
    selected = E.well_sampled_sites(E.effort_by_site(rows, CFG.recent_after_year), CFG.min_checklists)
    return C.effort_corrected_richness(rows, selected, _read(spark, root, "bird_taxa"))


def list_length_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly reporting rate of each focal species, corrected for the length of the checklists."""
    return _list_length_trend(_site_obs(spark, root), CFG.focal_species)


def area_scaling(spark: SparkSession, root: str) -> DataFrame:
    """How bird counts and richness grow with wetland area, per guild."""
    return C.area_scaling(_report(spark, root), CFG.guilds)


# ---- review --------------------------------------------------------------------------


def unlikely_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts far above what is usual for the species and month."""
    return V.unlikely_counts(stage_table(_clean_rows(spark, root), "clean_rows"))


def evenly_spread_checklists(spark: SparkSession, root: str) -> DataFrame:
    """One complete checklist per hexagon and week."""
    crs = layer_crs(_read(spark, root, "wetland_polygons"))
    columns = ("all_species_reported", "cyear", "day", "longitude", "latitude")
    first = _clean_rows(spark, root).where("group_id is not null").groupBy("group_id").agg(
        F.min_by(F.struct(*columns), "src_order").alias("first")
    )
    lists = first.select("group_id", "first.*").where("all_species_reported = 1 and day is not null")
    projected = with_projected_point(lists.dropna(subset=["longitude", "latitude"]), "longitude", "latitude", F.lit(crs))
    return V.evenly_spread_checklists(projected)


def guild_abundance_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each guild's mean count per site with its 95 % range."""
    return V.abundance_intervals(checklist_totals(spark, root))
