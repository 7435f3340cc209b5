"""Command-line interface: ``python -m scarpline {job,query,stream} NAME [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from scarpline.operators.regridding import Grid
from scarpline.plans import (
    band_store,
    box_maps,
    catalog,
    common_grid,
    cube_rainfall,
    district_areas,
    districts,
    evaluation,
    feature_sets,
    features,
    forest,
    map_features,
    maps,
    neighbours,
    rain_series,
    rainfall,
    safe_points,
    terrain,
    training_data,
    zonation,
)
from scarpline.sources.csv_files import CSV_EXPORT_OPTIONS
from scarpline.streaming import cube_arrivals, deliveries

log = logging.getLogger("scarpline")

JOBS = (
    maps.catalog_to_risk_maps,
    safe_points.build_training_points,
    features.build_feature_table,
    features.feature_table_quality,
    features.catalog_to_training_csv,
    forest.train_and_evaluate,
    forest.forest_fit_predict,
    forest.shap_summary,
    feature_sets.feature_set_comparison,
    terrain.build_map_grid,
    terrain.resample_terrain,
    common_grid.regrid_rasters,
    common_grid.raster_import,
    band_store.stack_terrain_bands,
    maps.scenario_risk_maps,
    maps.storm_risk_maps,
    box_maps.box_risk_maps,
    maps.scenario_risk_maps_coarse,
    maps.shaded_risk_map,
    maps.risk_map_images,
    zonation.risk_zone_polygons,
    map_features.geojson_feature_load,
    training_data.seeded_shuffle,
    catalog.catalog_csv_load,
    catalog.infer_event_dates,
    catalog.append_reports,
    catalog.merge_new_reports,
    catalog.check_recent_events,
    catalog.seasonality_report,
    cube_rainfall.rain_cube_decode,
    cube_rainfall.rain_cube_import,
    cube_rainfall.point_rain_from_cubes,
    rain_series.daily_rain_from_cubes,
    rainfall.rain_archive_load,
    features.enrich_catalog,
    features.match_rain_by_year,
)
QUERIES = (
    catalog.clean_events,
    catalog.catalog_quality_report,
    catalog.shift_event_dates,
    safe_points.exclude_within_buffer,
    safe_points.nearest_event_distance,
    safe_points.nearest_slide_anywhere,
    safe_points.first_accepted_points,
    safe_points.exclusion_mask,
    safe_points.event_clusters,
    neighbours.nearest_slides_ranked,
    neighbours.slide_spacing,
    rainfall.rain_year_files,
    rainfall.rain_file_audit,
    rainfall.daily_rain,
    rainfall.rolling_antecedent_rain,
    rainfall.storm_scenarios,
    rainfall.monthly_rain_and_events,
    rainfall.rain_quantiles_approx,
    rainfall.point_rain_nearest,
    rainfall.point_rain_antecedent,
    rainfall.rain_coverage_report,
    cube_rainfall.rain_cube_headers,
    cube_rainfall.storm_rain_from_cubes,
    rain_series.regridded_daily_rain,
    rain_series.scenario_recurrence,
    rain_series.rain_product_comparison,
    terrain.slope_aspect,
    terrain.terrain_curvature,
    terrain.topographic_position,
    terrain.wetness_index,
    terrain.hillshade,
    terrain.scene_selection,
    terrain.median_composite,
    terrain.vegetation_index,
    terrain.terrain_bands,
    terrain.sample_terrain_at_points,
    terrain.band_medians_approx,
    terrain.terrain_grid,
    terrain.coarse_terrain_grid,
    terrain.map_hillshade,
    common_grid.regridded_bands_at_points,
    common_grid.interpolated_bands_at_points,
    common_grid.regridded_terrain_bands,
    common_grid.regridded_risk_zones,
    features.point_features,
    features.feature_loss_report,
    features.rain_file_years,
    training_data.training_matrix,
    training_data.feature_quality_report,
    training_data.impute_medians,
    training_data.class_weights,
    training_data.stratified_folds,
    training_data.explanation_sample,
    evaluation.roc_auc_by_provider,
    evaluation.roc_auc_approx,
    evaluation.confusion_matrix,
    evaluation.classification_report,
    forest.forest_cross_validation,
    forest.forest_out_of_bag,
    forest.forest_importances,
    forest.shap_values,
    forest.score_survey_points,
    maps.scenario_features,
    maps.scenario_probabilities,
    maps.storm_day_probabilities,
    zonation.flatten_map_features,
    zonation.grid_cell_means,
    zonation.gaussian_smooth,
    zonation.risk_zones,
    zonation.risk_class_shift,
    zonation.events_by_risk_class,
    zonation.high_risk_patches,
    districts.district_rings,
    districts.district_label_points,
    districts.district_event_counts,
    districts.district_risk_summary,
    district_areas.district_terrain_summary,
    district_areas.district_risk_areas,
)
STREAMS = (
    deliveries.stream_clean_events,
    deliveries.stream_monthly_event_counts,
    deliveries.stream_latest_reports,
    deliveries.stream_point_features,
    deliveries.stream_score_plots,
    deliveries.stream_scenario_alerts,
    deliveries.stream_vegetation_index,
    cube_arrivals.stream_rain_mosaic,
)
COMMAND_GROUPS = {
    "job": ("run a batch job and store its results", JOBS),
    "query": ("show or export the result of a query", QUERIES),
    "stream": ("keep tables current from arriving files", STREAMS),
}

_GRID_OPTION = {"type": Grid.parse, "metavar": "STEP[,LATITUDE,LONGITUDE]"}

# Maps each job, query or stream parameter to its CLI flag and argparse keyword arguments.
OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "csv_path": (
        "--catalog-csv",
        {"help": "CSV file or folder that holds the event catalog"},
    ),
    "cube_dir": ("--cubes", {"help": "folder of NetCDF rainfall files"}),
    "landing_dir": (
        "--landing",
        {"help": "folder to which Parquet files are delivered"},
    ),
    "out_dir": ("--out", {"required": True, "help": "folder for the result tables"}),
    "training_csv": (
        "--training-csv",
        {"help": "CSV file or folder that holds a feature table"},
    ),
    "storms_csv": (
        "--storms-csv",
        {"help": "CSV file of name, rainfall and rainfall_3d_cum"},
    ),
    "boxes_csv": (
        "--boxes-csv",
        {"help": "CSV file of name, south, north, west and east"},
    ),
    "feature_csvs": (
        "--feature-csvs",
        {
            "type": lambda entry: entry.partition("=")[::2],
            "nargs": "+",
            "metavar": "NAME=CSV",
        },
    ),
    "geojson_path": (
        "--geojson",
        {"help": "FeatureCollections: a file, folder or glob pattern"},
    ),
    "districts_geojson": (
        "--districts-geojson",
        {"help": "FeatureCollections of the districts"},
    ),
    "catalogs": (
        "--catalogs",
        {"nargs": "+", "metavar": "TABLE", "help": "tables to read"},
    ),
    "range_bytes": (
        "--range-bytes",
        {"type": int, "help": "what a task reads of a large file"},
    ),
    "target_grids": (
        "--target-grids",
        {**_GRID_OPTION, "nargs": "+", "help": "steps and origins"},
    ),
    "target_grid": (
        "--target-grid",
        {**_GRID_OPTION, "help": "step and origin to sample at"},
    ),
    "pixel_grid": (
        "--pixel-grid",
        {**_GRID_OPTION, "help": "step and origin of the elevation raster"},
    ),
    "flow_grid": (
        "--flow-grid",
        {**_GRID_OPTION, "help": "step and origin of the flow raster"},
    ),
    "scene_grid": (
        "--scene-grid",
        {**_GRID_OPTION, "help": "step and origin of the scenes' pixels"},
    ),
    "cache_dir": (
        "--cache",
        {"help": "folder that keeps the rainfall axes between runs"},
    ),
    "ratio": ("--ratio", {"type": int, "help": "safe points per slide"}),
    "buffer": (
        "--buffer",
        {"type": float, "help": "least degrees from a safe point to a slide"},
    ),
    "neighbours": (
        "--neighbours",
        {"type": int, "help": "nearest slide sites per point"},
    ),
    "box": (
        "--box",
        {"type": float, "nargs": 4, "metavar": ("SOUTH", "NORTH", "WEST", "EAST")},
    ),
    "map_step": (
        "--map-step",
        {"type": float, "help": "side of a map cell in degrees"},
    ),
    "map_steps": ("--map-steps", {"type": float, "nargs": "+", "metavar": "DEGREES"}),
    "pixel_metres": (
        "--pixel-metres",
        {"type": float, "help": "side of a raster pixel"},
    ),
    "years": ("--years", {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}),
    "seed": ("--seed", {"type": int, "help": "seed of the random draws"}),
    "staged": (
        "--staged",
        {"action": "store_true", "help": "go on from the stage before"},
    ),
    "band_store": (
        "--band-store",
        {"action": "store_true", "help": "keep the terrain for reuse"},
    ),
    "infer_dates": (
        "--infer-dates",
        {"action": "store_true", "help": "work out the date format"},
    ),
    "demo_dates": (
        "--demo-dates",
        {"action": "store_true", "help": "move events to random days"},
    ),
    "strict_dates": (
        "--strict-dates",
        {"action": "store_true", "help": "fail on a bad date"},
    ),
    "trigger": (
        "--every",
        {
            "type": lambda interval: {"processingTime": interval},
            "metavar": "INTERVAL",
            "help": "keep watching, at an interval such as '5 minutes'; else catch up and end",
        },
    ),
}

# Maps ForestSettings fields to their CLI flag and help text.
FOREST_OPTIONS = {
    "trees": ("--trees", "size of the forest"),
    "max_bins": ("--bins", "candidate splits per feature"),
    "max_fitted_rows": (
        "--fitted-rows",
        "most labelled rows that a forest is fitted to",
    ),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A long job or a single micro-batch generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up this run's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults for this workload, applied unless the deployment sets them. No job requires them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raster and rainfall rows take only a few bytes, so the default split size creates huge tasks.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming state grows with the catalog, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, query and stream, deriving its options from its signature."""
    parser = argparse.ArgumentParser(
        "scarpline", description="Landslide susceptibility on Spark."
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    kind_parsers = parser.add_subparsers(required=True, dest="kind")
    for kind, (group_help, targets) in COMMAND_GROUPS.items():
        group = kind_parsers.add_parser(kind, help=group_help)
        commands = group.add_subparsers(required=True, metavar="NAME")
        for target in targets:
            description = inspect.getdoc(target)
            command = commands.add_parser(
                target.__name__.removeprefix("stream_"),
                help=description.splitlines()[0],
                description=description,
                argument_default=argparse.SUPPRESS,
            )
            command.set_defaults(target=target)
            for parameter in inspect.signature(target).parameters.values():
                if parameter.name in OPTIONS:
                    flag, kwargs = OPTIONS[parameter.name]
                    kwargs = {
                        "required": parameter.default is parameter.empty,
                        **kwargs,
                    }
                    command.add_argument(flag, dest=parameter.name, **kwargs)
                elif parameter.name == "settings":
                    for field, (flag, help_text) in FOREST_OPTIONS.items():
                        command.add_argument(
                            flag, dest=field, type=int, metavar="N", help=help_text
                        )
            if kind == "query":
                export_group = command.add_mutually_exclusive_group()
                export_group.add_argument("--to-parquet", metavar="NEW_DIR")
                export_group.add_argument("--to-csv", metavar="NEW_DIR")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a job returns no rows, 2 for invalid input."""
    options = vars(build_parser().parse_args(argv))
    kind = options.pop("kind")
    target = options.pop("target")
    to_parquet = options.pop("to_parquet", None)
    to_csv = options.pop("to_csv", None)
    user_conf = dict(entry.partition("=")[::2] for entry in options.pop("conf"))
    if forest_kwargs := {
        field: options.pop(field) for field in FOREST_OPTIONS if field in options
    }:
        options["settings"] = forest.ForestSettings(**forest_kwargs)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName("scarpline").config(
        map=STARTUP_SETTINGS | user_conf
    )
    spark = builder.getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)

    try:
        result_df = target(spark, **options)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 2
    if to_parquet:
        result_df.write.parquet(to_parquet)
    elif to_csv:
        result_df.write.options(**CSV_EXPORT_OPTIONS).csv(to_csv)
    else:
        result_df.show()
    return int(kind == "job" and result_df.isEmpty())
