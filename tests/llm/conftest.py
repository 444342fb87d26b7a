import pytest

from payerlake.llm.frames import BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def corpus_dir(data_folder) -> str:
    return data_folder("sf0.001")


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins to exercise the query plans used for large tables."""
    settings(
        {BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
