import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from wakeline import storage
from wakeline.session import build_session
from wakeline.settings import BROADCAST_BYTES, SLICE_ROWS, TASK_POINTS

# On tiny inputs, codegen is slower than interpreted execution. Tests on the standard tables still enable it.
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
INTERPRETED_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use an unusual time zone to expose expressions that depend on the session time zone.
    settings = {
        **INTERPRETED_CONF,
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so optimizing the generated code would take longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC",
    }
    session = build_session("wakeline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the standard table directory. ``TEST_DATA_SET`` selects the dataset within ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(name: str, value: object) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def compiled(configure) -> None:
    """Enable whole-stage codegen to match execution on a cluster."""
    for name, value in CODEGEN_CONF.items():
        configure(name, value)


@pytest.fixture
def listed_here(monkeypatch) -> list[str]:
    """Record the folders listed on the driver. Tasks get a copy of the list, so their calls are not recorded."""
    folders = []
    original_list_folder = storage.list_folder

    def list_folder_spy(
        uri: str, recursive: bool = False
    ) -> list[storage.ListingEntry]:
        folders.append(uri)
        return original_list_folder(uri, recursive)

    monkeypatch.setattr(storage, "list_folder", list_folder_spy)
    return folders


@pytest.fixture
def tiny_slices(configure) -> None:
    """Lower the size limits so that a group of a few dozen rows is too large for one task."""
    configure(SLICE_ROWS.name, 32)
    configure(TASK_POINTS.name, 32)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the query plans used for long tracks and for tables too large to broadcast."""
    configure(SLICE_ROWS.name, 100)
    configure(TASK_POINTS.name, 100)
    configure(BROADCAST_BYTES.name, 0)


@pytest.fixture(params=["small", "as_if_large"])
def either_scale(request) -> None:
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(
    scope="session",
    params=[
        "standard",
        "odd_as_if_large",
        pytest.param("standard_as_if_large", marks=pytest.mark.exhaustive),
    ],
)
def scenario(request) -> str:
    """Select the dataset and query plans used to test the built-in queries."""
    return request.param


@pytest.fixture(scope="session")
def tables(scenario: str, data_dir: str, spark: SparkSession, tmp_path_factory) -> str:
    return (
        write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        if scenario.startswith("odd")
        else data_dir
    )


@pytest.fixture
def scenario_plans(request, scenario: str) -> None:
    if scenario.startswith("standard"):
        request.getfixturevalue("compiled")
    if scenario.endswith("as_if_large"):
        request.getfixturevalue("as_if_large")
