import os
from contextlib import contextmanager

import pytest

from repeatbuyer.session import start_session
from repeatbuyer.sources.folders import Folder
from repeatbuyer.sources.schemas import INPUT_SCHEMAS
from repeatbuyer.sources.tables import Warehouse
from tests.builders import add_file, generate_dirty_dataset


@pytest.fixture(scope="session")
def spark():
    session = start_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with a UTC offset and DST to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def shop():
    return generate_dirty_dataset()


@pytest.fixture(scope="session")
def dirty_data(spark, shop, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dirty")
    for table, rows in shop.items():
        add_file(data_dir, table, rows[::2])
        add_file(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def idle_data(spark, shop, tmp_path_factory):
    """Create a data directory with campaigns, assignments and saved models, but no sales."""
    data_dir = tmp_path_factory.mktemp("idle")
    for table in INPUT_SCHEMAS:
        is_populated = table in ("campaigns", "campaign_assignments", "saved_models")
        add_file(data_dir, table, shop[table] if is_populated else [])
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopping_at():
    """Return a context manager that injects a failure between writing and publishing a matching folder."""

    @contextmanager
    def inject_failure(*path_parts):
        original_publish = Folder.publish

        def patched_publish(folder, write):
            def write_then_fail(staging_dir):
                write(staging_dir)
                raise OSError("stopped by the test")

            matches = all(part in folder.path for part in path_parts)
            original_publish(folder, write_then_fail if matches else write)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "publish", patched_publish)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stages_of(spark):
    """Return a function that runs a job and collects Spark's metrics for its completed stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def collect_stage_metrics(job):
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        job()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        # Spark quickly evicts skipped stages from the status store.
        retained_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, stage_ids
        )
        stages = map(jvm_context.statusStore().lastStageAttempt, retained_ids)
        return [stage for stage in stages if stage.numCompleteTasks()]

    return collect_stage_metrics
