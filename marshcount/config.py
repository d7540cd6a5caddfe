"""Analysis constants and the frozen configuration that carries them.

Every default below is a fixed value of the wetland bird analysis: the
tokens that stand for a missing field in the export, the 365-day calendar,
the guild definitions, the focal species list and the sampling thresholds.
Operators take these as parameters so a study can change them without
touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Field values that mean "missing" in the raw export.
NULL_TOKENS: tuple[str, ...] = ("", " ", "NA")

# First-of-month offsets of a 365-day year (January to December); leap days
# are ignored, so 29 February and 1 March share day 60.
MONTH_OFFSETS: tuple[int, ...] = (0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334)

# The season year starts in June and is labelled by its starting calendar year.
SEASON_START_MONTH = 6

# "Recent" means season year strictly after this one (on or after 1 June 2015).
RECENT_AFTER_YEAR = 2014

# A site enters the report with at least this many complete recent checklists.
MIN_CHECKLISTS = 25

# Exotic code of an escaped bird.
ESCAPEE_CODES: tuple[str, ...] = ("X",)

# Categories that count towards richness and abundance, plus names that count
# in any category.
COUNTABLE_CATEGORIES: tuple[str, ...] = ("species", "issf")
ALWAYS_COUNTABLE_NAMES: tuple[str, ...] = ("Rock Pigeon",)

# Observation-count token for "present, not counted".
PRESENT_TOKEN = "X"

# Label of the guild that holds every name.
TOTAL_GUILD = "total"

# Waterbird guilds: label and the taxonomic orders it holds, in report order.
GUILDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("shorebirds", ("Charadriiformes",)),
    ("ducks", ("Anseriformes",)),
    ("rallids", ("Gruiformes", "Podicipediformes")),
    ("large waterbirds", ("Phoenicopteriformes", "Ciconiiformes", "Suliformes", "Pelecaniformes")),
)

# The twenty focal wetland species, in report order.
FOCAL_SPECIES: tuple[str, ...] = (
    "Little Cormorant",
    "Asian Openbill",
    "Lesser Whistling-Duck",
    "Little Grebe",
    "Pied Kingfisher",
    "Common Kingfisher",
    "Bronze-winged Jacana",
    "Little Ringed Plover",
    "Cotton Pygmy-Goose",
    "Gray-headed Swamphen",
    "Eurasian Moorhen",
    "Indian Spot-billed Duck",
    "Pheasant-tailed Jacana",
    "Wood Sandpiper",
    "Common Sandpiper",
    "Gadwall",
    "Red-crested Pochard",
    "Northern Pintail",
    "Garganey",
    "Black-headed Ibis",
)

# Distance that defines a wetland's surroundings, in metres.
BUFFER_METERS = 500.0

# Polygons this much farther from a point than the nearest one count as equally near, in metres.
NEAREST_TIE_METERS = 0.001

# A count is unlikely above this many times the count that this percentage of a name's rows in a
# month do not exceed; groups with fewer rows are not judged.
UNLIKELY_FACTOR = 10.0
USUAL_PERCENT = 95
UNLIKELY_MIN_ROWS = 20

# Distance between the centres of neighbouring hexagons when checklists are spread evenly, in metres.
HEXAGON_METERS = 5000.0

# Grid cell edge for the spatial index, in layer units (degrees and metres).
CELL_DEGREES = 0.05
CELL_METERS = 5000.0

# Largest dimension table (rows) that is shipped to every task by broadcast.
BROADCAST_MAX_ROWS = 200_000

# Largest grid index (estimated bytes) that is shipped to every task by
# broadcast; a larger one is joined by a shuffle on the cell key.
BROADCAST_MAX_INDEX_BYTES = 256 * 1024 * 1024


def guild_names(guilds=GUILDS) -> tuple[str, ...]:
    """All guild labels in report order, the total guild first."""
    return (TOTAL_GUILD,) + tuple(label for label, _ in guilds)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the site report; defaults reproduce the standard analysis."""

    escapee_codes: tuple[str, ...] = ESCAPEE_CODES
    season_start_month: int = SEASON_START_MONTH
    recent_after_year: int = RECENT_AFTER_YEAR
    min_checklists: int = MIN_CHECKLISTS
    countable_categories: tuple[str, ...] = COUNTABLE_CATEGORIES
    always_countable_names: tuple[str, ...] = ALWAYS_COUNTABLE_NAMES
    guilds: tuple[tuple[str, tuple[str, ...]], ...] = GUILDS
    focal_species: tuple[str, ...] = FOCAL_SPECIES
    # "all" repeats a checklist's rows for every wetland holding it; "first"
    # keeps only the wetland earliest in layer order.
    wetland_match: str = "all"
    cell_degrees: float = CELL_DEGREES
