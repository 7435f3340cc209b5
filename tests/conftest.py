import logging
import os
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scarpline import study
from scarpline.cli import DEFAULT_SETTINGS, STARTUP_SETTINGS
from scarpline.operators import skew
from scarpline.sources.folders import get_latest_folder
from tests import awkward_tables

pytest.register_assert_rewrite("tests.compare")

# Disable the C2 JIT compiler: its overhead outweighs the speedup on many small queries.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS | DEFAULT_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    logging.getLogger("scarpline").setLevel(logging.INFO)
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(folder, **awkward_tables.build_edge_case_tables())
    return str(folder)


@pytest.fixture(scope="session")
def sample_cubes(tiny_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("cubes")
    for row in pq.read_table(f"{tiny_dir}/rain_cubes.parquet").to_pylist():
        (folder / row["file_name"]).write_bytes(row["content"] or b"")
    return folder


@pytest.fixture
def data_with(spark, tiny_dir, tmp_path_factory):
    """Build a data directory from the tiny tables; pass rows to override one or None to omit it."""

    def make_data_dir(**overrides) -> str:
        folder = tmp_path_factory.mktemp("data")
        for path in Path(tiny_dir).glob("*.parquet"):
            if path.stem not in overrides:
                (folder / path.name).symlink_to(path)
        tables = {name: rows for name, rows in overrides.items() if rows is not None}
        awkward_tables.write_tables(folder, **tables)
        return str(folder)

    return make_data_dir


@pytest.fixture
def table(spark):
    """Create a DataFrame from rows and a DDL schema string."""

    def create_df(rows, schema: str):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


@pytest.fixture
def evaluate(table):
    """Evaluate an expression on a single column of values, returning results in input order."""

    def evaluate_expression(expression, column: str, values) -> list:
        df = table([(value,) for value in values], column)
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, out_dir):
    """Read the latest committed version of a named table in ``out_dir``."""
    return lambda name: spark.read.parquet(
        get_latest_folder(spark, f"{out_dir}/{name}")
    )


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-table code paths on small inputs: many tiles and tasks, and salted joins."""
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(study, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(study, "TILE_SIDE", 8)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def stages_of(spark):
    """Run a callable and return the metrics of every Spark stage it executed."""
    sc = spark.sparkContext

    def collect_stage_metrics(action) -> list:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        # In a long session, Spark quickly evicts skipped stages from the status store.
        retained_ids = filter(
            tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
        )
        stages = map(store.lastStageAttempt, retained_ids)
        return [stage for stage in stages if stage.numCompleteTasks()]

    return collect_stage_metrics
