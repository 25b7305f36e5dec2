import os
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from partnerledger import build_session
from partnerledger.sources import files
from tests.awkward import write_edge_case_extract
from tests.support import extract

# The tests write thousands of tiny files, so disabling checksum files makes them much faster.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_extract(tmp_path_factory.mktemp("extracts"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that groups span multiple partitions, as they do at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "ledger")


@pytest.fixture
def run(spark, tmp_path_factory):
    """``run(query, table=rows, ...)`` runs a query against an extract containing only the given rows."""
    return lambda query, **tables: query(
        spark, extract(tmp_path_factory.mktemp("rows"), **tables)
    )


@pytest.fixture
def stop_at():
    """``with stop_at(path_fragment):`` injects and expects a failure just before a job publishes a matching path."""

    @contextmanager
    def inject_failure(path_fragment: str):
        original_move = files.move_into_place

        def move_or_fail(spark, staged, path):
            if path_fragment in path:
                raise RuntimeError("stopped on purpose")
            original_move(spark, staged, path)

        with patch.object(files, "move_into_place", move_or_fail), pytest.raises(
            Exception, match="stopped on purpose"
        ):
            yield

    return inject_failure


@pytest.fixture
def executions(spark, configure):
    """``with executions() as captured:`` captures the block's Spark SQL executions. The list is populated on exit."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = store.executionsList().takeRight(100)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    @contextmanager
    def capture_executions():
        captured = []
        last_id = max(get_recent_executions(), default=-1)
        yield captured
        captured += [
            execution
            for execution_id, execution in get_recent_executions().items()
            if execution_id > last_id
        ]

    return capture_executions


@pytest.fixture
def plans(executions):
    """``with plans() as captured:`` captures the physical plans of the block's queries."""

    @contextmanager
    def capture_plans():
        captured = []
        with executions() as sql_executions:
            yield captured
        captured += [
            execution.physicalPlanDescription() for execution in sql_executions
        ]

    return capture_plans


@pytest.fixture
def scans_of(plans):
    """``with scans_of(table) as captured:`` captures the block's scans of an extract table or partitions of that name."""

    @contextmanager
    def capture_scans(table: str):
        captured = []
        with plans() as physical_plans:
            yield captured
        for plan in physical_plans:
            scans = (
                node.partition("Location")[2]
                for node in plan.split("\n\n")
                if ") Scan " in node
            )
            captured += {
                scan for scan in scans if re.search(rf"/{table}(\.parquet|=)", scan)
            }

    return capture_scans


@pytest.fixture
def rows_read(spark, executions):
    """``with rows_read(folder) as totals:`` sums Spark's metrics for the block's scans of matching folders."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    @contextmanager
    def capture_scan_metrics(folder: str):
        totals = Counter()
        with executions() as sql_executions:
            yield totals
        for execution_id in (execution.executionId() for execution in sql_executions):
            metric_values = dict(
                re.findall(
                    r"^(\d+) -> ([\d,]+)$",
                    store.executionMetrics(execution_id).mkString("\n"),
                    re.M,
                )
            )
            for node in as_java(store.planGraph(execution_id).allNodes()):
                if node.name().startswith("Scan") and f"/{folder}" in node.desc():
                    for metric in as_java(node.metrics()):
                        totals[metric.name()] += int(
                            metric_values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )

    return capture_scan_metrics
