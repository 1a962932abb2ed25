import pytest

from placelex.functions.phrases import StopList
from placelex.session import build_session
from tests.compare import supplied
from tests.odd_rows import make_edge_case_tables
from tests.rows import STOP_WORDS, make_listing, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return the input folders for the supplied, edge-case, single-row and empty datasets."""
    edge_case_tables = make_edge_case_tables()
    single_row_tables = {name: rows[:1] for name, rows in edge_case_tables.items()}
    single_row_tables["event_listings"] = [
        make_listing(1, "Alba", "Chess Club", description="chess", group_id=1)
    ]
    return {
        "supplied": supplied("sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "single": write_tables(tmp_path_factory.mktemp("single"), **single_row_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), stop_words=[]),
    }


@pytest.fixture
def stops() -> StopList:
    return StopList(frozenset(STOP_WORDS))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        spark.conf.set(name, value)
