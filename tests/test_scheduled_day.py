"""A scheduled day gives the same tables whether it ran through or stopped and ran again."""

import os

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import scheduled_day as day
from civicpulse.plans.inputs import complaint_tables
from civicpulse.plans.pipeline import PUBLISHED_TABLES
from civicpulse.session import new_work_dir
from civicpulse.sources.store import TableStore
from civicpulse.sources.tables import scan_table

TABLES = [*PUBLISHED_TABLES, day.LOADS, day.QUARANTINE, day.RUNS]


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose process ends after so many commits."""

    commits_left = 99

    def commit(self, written):
        if not self.commits_left:
            raise Stopped
        self.commits_left -= 1
        super().commit(written)


@pytest.fixture(scope="module")
def sources(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = complaint_tables(spark, folder)
    return t.raw, t.landed, scan_table(spark, folder, "borough_lookup"), scan_table(spark, folder, "complaint_type_lookup")


def contents(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in TABLES}


def test_a_stopped_day_changes_nothing_and_can_run_again(spark, sources):
    clean = TableStore.for_session(spark, "clean-day")
    assert day.scheduled_day(clean, *sources).published
    expected = contents(clean)
    assert expected[day.LOADS] and expected[day.QUARANTINE]

    root = new_work_dir(spark, "stopped-day")
    for commits in (1, 4, 7):
        store = StoppingStore(spark, root)
        store.commits_left = commits
        with pytest.raises(Stopped):
            day.scheduled_day(store, *sources)
        assert not any(TableStore(spark, root).exists(name) for name in TABLES)
    day.scheduled_day(TableStore(spark, root), *sources)
    assert contents(TableStore(spark, root)) == expected

    again = TableStore(spark, root)
    assert day.scheduled_day(again, *sources) is None and contents(again) == expected

    # a file that arrives later is loaded without the others
    raw, landed, *lookups = sources
    late = landed.where(F.col("path") == F.lit(spark.read.parquet(f"{root}/{day.LOADS}/*/*").select("filename").first()[0]))
    renamed = landed.unionByName(late.withColumn("path", F.concat("path", F.lit("-later.json"))))
    assert day.scheduled_day(again, raw, renamed, *lookups, "2025-07-03 05:00:00", "2025-07-03 06:00:00").published
    assert again.read(day.LOADS).count() == len(expected[day.LOADS]) + again.read(day.LOADS).where("filename like '%-later.json'").count()
    assert again.read(day.RUNS).count() == 2
