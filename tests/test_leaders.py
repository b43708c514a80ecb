"""Live subscribers from stored leaders equal those counted from all subscriptions, whatever files come and go."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boxpulse.plans import us
from boxpulse.plans.leaders import stored_live_subs
from boxpulse.rules import ProfileRules
from boxpulse.sources import SourceSet
from tests.conftest import data_dir, rows_of


@pytest.fixture()
def shop(spark, tmp_path):
    """Sample subscriptions in three parts, of which profiles hold several, and the source set over an own copy."""
    every = SourceSet.from_folder(spark, data_dir("sf0.001")).subscriptions
    parts = [every.where(F.pmod("id", F.lit(3)) == i) for i in range(3)]
    return parts, SourceSet.from_folder(spark, str(tmp_path)), str(tmp_path / "subscriptions.parquet"), str(tmp_path / "state")


def same(src: SourceSet, state: str, rules: ProfileRules = ProfileRules()) -> bool:
    return rows_of(stored_live_subs(src, state, rules, width=50)) == rows_of(
        us.live_subs_ranked(src.reread().subscriptions, rules))


def test_files_are_added_changed_and_removed(spark, shop):
    parts, src, location, state = shop
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(location)
        assert same(src, state)
    assert same(src, state)
    parts[0].coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(location)
    assert same(src, state)
    assert same(src, state, ProfileRules(gift_live=(1, 2, 3)))


def test_leaders_of_leaders(spark, shop):
    (first, second, third), *_ = shop
    every = first.union(second).union(third)
    merged = us.leading_subscriptions(us.leading_subscriptions(first.union(second)).union(third))
    assert rows_of(merged) == rows_of(us.leading_subscriptions(every))
    assert rows_of(us.live_subs_ranked(merged)) == rows_of(us.live_subs_ranked(every))
    assert merged.groupBy("profile_id").count().where("count > 3").isEmpty()
