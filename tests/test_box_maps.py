from itertools import product

import numpy as np
import pandas as pd
import pytest

from scarpline import study
from scarpline.operators.ordering import group_medians
from scarpline.operators.regridding import Grid
from scarpline.plans.box_maps import BLOCK_COLUMNS, box_risk_maps, join_to_sheets
from scarpline.plans.forest import Forest, fit_forest
from scarpline.plans.terrain import terrain_bands
from scarpline.plans.training_data import training_matrix
from scarpline.sources.folders import list_committed_folders, next_version_folder
from scarpline.study import MAP_CELL_KEY, PIXEL_KEY
from tests.compare import assert_same_rows
from tests.test_maps import SMALL_FOREST_SETTINGS

MAP_CELL_RENAMES = {"grid_row": "map_row", "grid_col": "map_col"}
HEADER = "east,name,south,north,west\n"


@pytest.fixture(scope="module")
def forest(spark, tiny_dir) -> Forest:
    return fit_forest(
        training_matrix(spark, tiny_dir), "plot_id", SMALL_FOREST_SETTINGS
    )


@pytest.fixture
def map_boxes(spark, forest, out_dir, tmp_path):
    """Return a function that runs the job with a saved forest on district or custom CSV boxes."""
    forest.nodes.write.parquet(next_version_folder(spark, f"{out_dir}/forest"))

    def run(data_dir: str, csv_rows: str | None = None, **options) -> pd.DataFrame:
        (tmp_path / "boxes.csv").write_text(HEADER + (csv_rows or ""))
        boxes_csv = None if csv_rows is None else f"{tmp_path}/boxes.csv"
        maps = box_risk_maps(
            spark, data_dir, out_dir, boxes_csv, staged=True, **options
        )
        return maps.toPandas().rename(columns=MAP_CELL_RENAMES)

    return run


def test_custom_boxes_are_independent_and_reuse_cached_terrain(
    spark, awkward_dir, map_boxes, out_dir
):
    def get_sorted_vale_cells(maps: pd.DataFrame) -> pd.DataFrame:
        return maps[maps["name"] == "vale"].sort_values(
            ["scenario", *MAP_CELL_KEY], ignore_index=True
        )

    def count_cached_grids() -> int:
        return len(list_committed_folders(spark, f"{out_dir}/box_grid_*"))

    vale = "0.1,vale,-0.1,0.3,-0.3\n"
    baseline = get_sorted_vale_cells(map_boxes(awkward_dir, vale))
    assert (
        baseline.equals(get_sorted_vale_cells(map_boxes(awkward_dir, vale)))
        and count_cached_grids() == 1
    )
    combined = map_boxes(
        awkward_dir, f"{vale}180,world,-90,90,-180\n9,far,8,9,8\n0,none,1,-1,0\n"
    )
    assert set(combined["name"]) == {"vale", "world"} and count_cached_grids() == 2
    assert baseline.equals(get_sorted_vale_cells(combined))

    # The same elevations on a grid with twice the pixel size, one degree north, give lower slopes.
    options = {"map_step": 0.05, "pixel_grid": Grid(0.02, 1, 0)}
    rescaled = get_sorted_vale_cells(
        map_boxes(awkward_dir, "0.2,vale,0.8,1.6,-0.6\n", **options)
    )
    assert (
        list(rescaled.map_row - 20) == list(baseline.map_row)
        and count_cached_grids() == 3
    )
    assert list(rescaled.elevation) == list(baseline.elevation)
    is_gradient_halved = np.isclose(
        2 * np.tan(np.radians(rescaled.slope)), np.tan(np.radians(baseline.slope))
    )
    assert is_gradient_halved[baseline.slope != baseline.slope.mode()[0]].all()


def test_duplicate_or_malformed_boxes_raise_and_empty_csv_is_allowed(
    awkward_dir, map_boxes
):
    for csv_rows in ("1,twice,0,1,0\n2,twice,0,2,0\n", "east,wordy,0,1,0\n"):
        with pytest.raises(ValueError, match="name of its own"):
            map_boxes(awkward_dir, csv_rows)
    assert map_boxes(awkward_dir, "").empty


def test_group_medians_match_pandas_with_skewed_group(spark, as_if_large):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"key": np.append(np.zeros(500, int), rng.integers(1, 40, 100))})
    pdf["tied"], pdf["rare"] = rng.integers(0, 4, 600), rng.choice(
        [np.nan, 1.5, -2.0], 600
    )
    medians = group_medians(
        spark.createDataFrame(pdf), "key", ["tied", "rare"], 40
    ).toPandas()
    assert medians.set_index("key").sort_index().equals(pdf.groupby("key").median())


def test_large_sheet_table_is_not_broadcast(spark, table, monkeypatch):
    schema = ", ".join(f"{name} bigint" for name in ("sheet", *BLOCK_COLUMNS))
    sheets = table([(n, n, n, 0, 0) for n in range(10)], schema)
    cells = table([(n, 0) for n in range(12)], "map_row bigint, map_col bigint")
    monkeypatch.setattr(study, "BROADCAST_ROWS", 20)
    joined = join_to_sheets(cells, sheets)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined.select("sheet", "map_row"), [(n, n) for n in range(10)])
