import pandas as pd
import pytest

from scarpline import study
from scarpline.plans.forest import Forest, ForestSettings, train_and_evaluate

SMALL_FOREST_SETTINGS = ForestSettings(trees=3, groves=1, max_depth=3)


@pytest.fixture
def plots(tiny_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{tiny_dir}/field_plots.parquet").dropna()


def test_training_accepts_csv_without_plot_id_or_ndvi(
    spark, plots, tmp_path, out_dir, stored, caplog
):
    path = f"{tmp_path}/plots.csv"
    plots.drop(columns=["plot_id", "ndvi"]).to_csv(path, index=False)
    metrics_df = train_and_evaluate(
        spark, "unused", out_dir, settings=SMALL_FOREST_SETTINGS, training_csv=path
    )
    assert "lacks ndvi" in caplog.text
    assert set(study.MODEL_FEATURES) - set(Forest(stored("forest")).features) == {
        "ndvi"
    }
    assert sum(
        row.value for row in metrics_df.collect() if row.metric == "confusion"
    ) == len(plots)
