"""Study constants, plus the broadcast threshold and tile size used by the Spark jobs."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction


@dataclass(frozen=True)
class Scenario:
    """Uniform rainfall over the whole map, in mm: daily and three-day antecedent totals."""

    name: str
    rainfall: float
    rainfall_3d_cum: float


@dataclass(frozen=True)
class Zoning:
    """Parameters for converting gridded raw probabilities into a zonation map.

    ``stride`` is the side length of a map cell in pixels and ``sigma`` the smoothing width in
    cells. Slopes below ``min_slope`` degrees are classed as safe; terrain above ``max_elevation``
    metres is masked. ``edges`` are the thresholds between the five risk classes.
    """

    stride: Fraction | int
    sigma: float
    edges: tuple[float, float, float, float]
    min_slope: float = 5.0
    max_elevation: float | None = None


# Default study region, as spelled in the catalog, and the Spark config keys that override it.
COUNTRY = "Orvania"
COUNTRY_SETTING = "spark.scarpline.country"
DIVISION = "High Tessary"
DIVISION_SETTING = "spark.scarpline.division"

# Random values are hashes of this seed, a purpose label and the row key. Unlike rand(), they do not
# depend on partitioning or row order, so they are deterministic across task retries and reruns.
SEED = 42

# Maximum row count for a broadcast join, and the side length in cells of each task's tile.
BROADCAST_ROWS = 500_000
TILE_SIDE = 256

# Raster geometry. Row indices increase northward and column indices eastward.
PIXEL_KEY = ["pixel_row", "pixel_col"]
MAP_CELL_KEY = ["map_row", "map_col"]
PIXELS_PER_DEGREE = 100
MAP_CELLS_PER_DEGREE = 50
KM_PER_DEGREE = 111.0
PIXEL_METRES = 1110.0
PIXELS_PER_FLOW_CELL = 5
TPI_RADIUS_PIXELS = 10

# Negative sampling (non-landslide points).
BUFFER_DEGREES = 0.05
NEGATIVES_PER_EVENT = 5
ATTEMPTS_PER_NEGATIVE = 50
SHORTFALL_WARNING_RATIO = 0.8

# Time periods. Year ranges are inclusive; date ranges exclude the end date.
RAIN_YEARS = (2008, 2025)
RECENT_YEARS = (2020, 2024)
DEMO_PERIOD = (date(2020, 6, 1), date(2024, 9, 30))
SCENE_PERIOD = (date(2015, 1, 1), date(2023, 12, 31))
MAX_CLOUD_PERCENT = 20.0
ANTECEDENT_DAYS = 3

# Model inputs and evaluation.
RAIN_FEATURES = ("rainfall", "rainfall_3d_cum")
TERRAIN_BANDS = ("elevation", "slope", "aspect", "twi", "curvature", "tpi", "ndvi")
MEASURED_FEATURES = (*RAIN_FEATURES, *TERRAIN_BANDS)
MODEL_FEATURES = (*MEASURED_FEATURES, "rain_slope_danger")
LABEL_NAMES = ("Safe", "Landslide")
DECISION_THRESHOLD = 0.5
NUM_FOLDS = 5
EXPLAIN_SAMPLE_SIZE = 300

# Rainfall scenarios: heavy monsoon rain and two historical storms.
SCENARIOS = (
    Scenario("monsoon", 150.0, 400.0),
    Scenario("storm_2013", 81.56, 80.32),
    Scenario("storm_2025", 109.69, 173.19),
)

FINE_ZONING = Zoning(
    stride=2, sigma=1.5, edges=(0.15, 0.30, 0.45, 0.60), max_elevation=5000.0
)
COARSE_ZONING = Zoning(stride=8, sigma=3.5, edges=(0.2, 0.4, 0.6, 0.8))

# Risk classes in ascending order, with their map colours.
RISK_COLOURS = {
    "Very Low": "#1a9641",
    "Low": "#a6d96a",
    "Moderate": "#ffffbf",
    "High": "#fdae61",
    "Very High": "#d7191c",
}
HIGH_RISK_CLASSES = ("High", "Very High")
MASKED_CLASS = "Masked"
RISK_OPACITY = 0.65
