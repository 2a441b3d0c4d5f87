"""Suggested categories: trustworthy for listed types, and independent of a listed type's own lookup row."""

import os

import pytest

from civicpulse.plans import suggestions

COMPLAINTS = "complaint_type string, agency_code string, complaint_descriptor string"
LOOKUP = "complaint_type string, category string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_most_listed_types_get_their_own_category(spark, data_root, folder):
    rows = suggestions.lookup_category_suggestions(spark, os.path.join(data_root, folder)).collect()
    listed = {r.complaint_type: r for r in rows if r.is_listed}
    assert len({r.complaint_type for r in rows}) == len(rows) > len(listed)
    assert sum(r.suggested_category == r.category for r in listed.values()) >= 0.6 * len(listed)
    for r in rows:
        assert r.suggested_category and r.complaint_type != "Unknown"
        if not r.is_listed and r.complaint_type.strip() in listed:
            assert r.suggested_category == listed[r.complaint_type.strip()].category


def suggested(spark, complaints, lookup):
    out = suggestions.suggest_categories(spark.createDataFrame(complaints, COMPLAINTS), spark.createDataFrame(lookup, LOOKUP))
    return {r.complaint_type: (r.complaints, r.category, r.suggested_category) for r in out.collect()}


def test_votes_come_from_other_types(spark):
    complaints = [("Deep Hole", "ST", "road"), ("Deep Hole", "ST", None), ("Wide Hole", "ST", "road"), ("Loud Dog", "PD", "bark"),
                  ("Loud Car", "PD", None), ("\tLoud Dog ", "ST", "road"), ("Odd", None, None), ("Unknown", "PD", None), (None, "PD", None)]
    lookup = [("Deep Hole", "Streets"), ("Loud Dog", "Noise"), ("Loud Car", "Noise")]
    found = suggested(spark, complaints, lookup)
    assert found == {"Deep Hole": (2, "Streets", "Noise"), "Wide Hole": (1, None, "Streets"), "Loud Dog": (1, "Noise", "Noise"),
                     "Loud Car": (1, "Noise", "Noise"), "\tLoud Dog ": (1, None, "Noise"), "Odd": (1, None, "Noise")}
    # another category in a type's own row changes nothing about its suggestion
    moved = suggested(spark, complaints, [("Deep Hole", "Noise"), *lookup[1:]])
    assert moved["Deep Hole"] == (2, "Noise", "Noise")


def test_empty_tables(spark):
    assert suggested(spark, [], [("Deep Hole", "Streets")]) == {}
    assert suggested(spark, [("Deep Hole", "ST", None)], [("Deep Hole", "Streets")]) == {"Deep Hole": (1, "Streets", "Streets")}
    assert suggested(spark, [("Deep Hole", "ST", None)], []) == {"Deep Hole": (1, None, None)}
