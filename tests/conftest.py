import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir, contextmanager, nullcontext
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from quillcast.operators import design, embeddings, gradients, joins, sampling, tokens
from quillcast.session import build_session
from tests import odd_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # On tables this small, the JVM's optimising compiler costs more time than it saves.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    driver_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    # Start in a temp directory so that, as on a cluster, workers cannot import the package from the working directory.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(
            "local[*]", {"spark.sql.shuffle.partitions": "8", **driver_conf}
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, duplicates and other edge cases, and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@contextmanager
def _reduced_limits(spark: SparkSession) -> Iterator[None]:
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 20)
        patch.setattr(design, "BLOCK_ROWS", 100)
        patch.setattr(embeddings, "VECTOR_BROADCAST_BYTES", 8_000)
        patch.setattr(gradients, "FAN_IN", 2)
        patch.setattr(sampling, "MAX_BROADCAST_DRAWS", 0)
        patch.setattr(tokens, "MAX_INLINE_STOP_WORDS", 2)
        yield


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    with _reduced_limits(spark):
        yield


@pytest.fixture(scope="module")
def result_of(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[..., pa.Table]:
    """Return a result lookup for the module's ``QUERIES``. They run concurrently, as one leaves most cores idle."""

    @cache
    def run_all(data_dir: str, huge: bool) -> dict[Callable, Future]:
        def run_query(query: Callable) -> pa.Table:
            return query(spark, data_dir).toArrow()

        with _reduced_limits(spark) if huge else nullcontext(), ThreadPoolExecutor(
            6
        ) as pool:
            return {
                query: pool.submit(run_query, query) for query in request.module.QUERIES
            }

    return lambda query, data_dir, huge=False: run_all(data_dir, huge)[query].result()
