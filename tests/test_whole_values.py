"""Texts that hold a valid value followed by something else."""

from pyspark.sql import functions as F

from civicpulse.functions.casts import strict_timestamp
from civicpulse.plans.history import history_integrity_of
from civicpulse.sources.landing import json_array_rows


def test_text_after_a_page_makes_it_unreadable(spark):
    pages = {"good": '[{"a":1}]', "spaced": ' [{"a":1}]\n', "text": '[{"a":1}] xyz', "second": '[{"a":1}][{"b":2}]', "listed": '[{"a":1}],[{"b":2}]', "cut": '[{"a":1}'}
    rows = json_array_rows(spark.createDataFrame(list(pages.items()), "path string, content string")).collect()
    assert sorted(r.filename for r in rows) == ["good", "spaced"]


def test_timestamp_with_a_line_break_is_null(spark):
    texts = spark.createDataFrame([("2025-03-04T10:22:31\n",), ("2025-03-04T10:22:31",)], "t string")
    assert [r[0] is None for r in texts.select(strict_timestamp(F.col("t"))).collect()] == [True, False]


def test_an_empty_interval_does_not_hide_an_overlap(spark):
    history = spark.sql("""select complaint_id, id as scd_id, cast(f as timestamp_ntz) as valid_from, cast(t as timestamp_ntz) as valid_to from values
        ('a', '1', '2025-01-01', '2025-01-05'), ('a', '2', '2025-01-03', '2025-01-06'), ('a', '3', '2025-01-06', null),
        ('b', '4', '2025-01-02', '2025-01-02'), ('b', '5', '2025-01-02', null) as v(complaint_id, id, f, t)""")
    assert {r.check_name: r.failures for r in history_integrity_of(history).collect()}["no_overlap"] == 1
