import os
from dataclasses import replace

import pytest

from chartwright import Catalog, Warehouse, build_session
from chartwright.operators.normalise import normalise
from chartwright.operators.repair import delete_duplicate_songs, remap_facts
from chartwright.session import local_settings
from chartwright.sources.scratch import materialise
from tests.golden import golden_staging
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_settings(cores=8, memory="6g"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=1), []),
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def tables(request):
    """Parametrise a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def unrepaired(spark):
    """Return a catalog of the normalised golden feed."""
    catalog = normalise(golden_staging(spark))
    return Catalog.of(lambda table: materialise(catalog[table]))


@pytest.fixture(scope="session")
def repaired(unrepaired):
    """Return a catalog of the normalised golden feed with duplicate songs merged."""
    remapped = replace(
        unrepaired, weeks_songs=remap_facts(unrepaired.weeks_songs, unrepaired.songs)
    )
    catalog = delete_duplicate_songs(remapped)
    return Catalog.of(lambda table: materialise(catalog[table]))
