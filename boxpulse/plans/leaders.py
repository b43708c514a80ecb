"""Live US subscribers from stored leaders, so that a refresh reads new subscriptions and their profiles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.plans import us
from boxpulse.rules import ProfileRules
from boxpulse.schemas import SOURCE_DDL, struct_of
from boxpulse.sources import SourceSet
from boxpulse.sources.files import CheckedFiles
from boxpulse.store import VersionedTable


def stored_live_subs(src: SourceSet, path: str, rules: ProfileRules = ProfileRules(), width: int = 1_000_000) -> DataFrame:
    """``us.live_subs_ranked`` from tables at ``path`` that are kept current.

    One table holds the subscriptions that lead a ranking of their profile, another the live ones' counts, both by range of
    ``width`` profile ids.  Subscriptions in new files compete with the leaders of their ranges, and only those ranges are
    written and counted again.  A source file that was changed or removed takes its rows back, so everything is computed
    anew, as it is under other ``rules``.  A run that crashes leaves its files to the next one.
    """
    spark = src.spark
    leaders = VersionedTable(spark, f"{path}/leaders", struct_of(f"{SOURCE_DDL['subscriptions']}, part bigint"), ["part"])
    counts = VersionedTable(spark, f"{path}/counts", struct_of(
        "segment string, measure string, value bigint, part bigint"), ["part"])
    dealt_with = CheckedFiles(spark, f"{path}/files")
    settings, part = repr((rules, width)), F.expr(f"profile_id div {int(width)}").alias("part")
    with counts.claimed():
        listing = dealt_with.list("subscriptions", src.locations["subscriptions"])
        version = counts.version()
        going_on = version.notes.get("settings") == settings and not dealt_with.lost(listing)
        if listing.fresh or not going_on:
            rows = listing.new_rows(spark) if going_on else src.reread().subscriptions
            touched = {str(r["part"]) for r in rows.where("profile_id is not null").select(part).distinct().collect()}
            here = lambda p: not going_on or p["part"] in touched
            if going_on:
                rows = rows.unionByName(leaders.read(wanted=here).drop("part"))
            stored = leaders.write(us.leading_subscriptions(rows, rules).select("*", part), replaced=here)
            live = us.segment_and_measure(us.live_leaders(leaders.read(stored, wanted=here), rules), rules, part)
            version = counts.write(live.groupBy("part", "segment", "measure").agg(F.count("*").alias("value")),
                                   replaced=here, notes={"settings": settings})
            dealt_with.remember(listing)
    return us.sum_by_segment_measure(counts.read(version), rules, weight="value")
