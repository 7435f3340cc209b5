"""Schemas of the input tables. See the README for a description of each table."""

SCHEMAS = {
    "slide_reports": """
        event_id bigint, event_date string, latitude double, longitude double,
        country_name string, admin_division_name string, event_title string,
        landslide_trigger string, landslide_size string, fatality_count int,
        event_description string, source_link string, submitted_at timestamp_ntz""",
    "added_reports": """
        event_date string, latitude double, longitude double,
        country_name string, admin_division_name string, event_title string""",
    "survey_points": """
        point_id bigint, event_date timestamp_ntz, latitude double, longitude double, label int,
        provider string, warning_score double""",
    "field_plots": """
        plot_id bigint, label int, rainfall double, rainfall_3d_cum double, elevation double,
        slope double, aspect double, twi double, curvature double, tpi double, ndvi double""",
    "rain_files": """
        file_id bigint, file_name string, variable_name string, dimension_names array<string>,
        time_units string""",
    "rain_cells": "file_id bigint, time_offset bigint, lat double, lon double, rain_mm double",
    "dem_pixels": "pixel_row bigint, pixel_col bigint, elevation int",
    "flow_cells": "flow_row bigint, flow_col bigint, flow_accum bigint",
    "scenes": "scene_id bigint, product_name string, acquired_at timestamp_ntz, cloud_cover double",
    "scene_pixels": "scene_id bigint, pixel_row bigint, pixel_col bigint, sr_b4 int, sr_b5 int",
    "outlook_cells": """
        feature_id bigint, geometry struct<type: string, coordinates: array<double>>,
        properties struct<layer: string, score: double>""",
    "districts": "district_id bigint, properties string, geometry string",
}

# Upper-case aliases that data providers use for a cube's rainfall variable and three dimensions.
RAIN_VARIABLES = ("RAINFALL", "RAIN", "RF", "PRECIP", "PR")
CUBE_DIMENSIONS = {
    "lat": ("LATITUDE", "LAT"),
    "lon": ("LONGITUDE", "LON"),
    "time": ("TIME", "DATE", "T"),
}
CUBE_SUFFIX = ".nc"
