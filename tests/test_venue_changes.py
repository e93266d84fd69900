"""Changes by delivery against full builds before and after each delivery."""

import json

from util import normal
from venuegrid.operators import venues as V
from venuegrid.plans.build import Build
from venuegrid.plans.venue_refresh import DELIVERED, venue_changes_by_delivery
from venuegrid.sources.raw import RawTables


def test_changes_equal_the_difference_of_full_builds(spark, odd_dir, tmp_path):
    def documents(raw):
        b = Build(raw)
        rows = V.venue_documents(b.derived_buildings, b.venue_summary, keep=["objectid"]).collect()
        return {r["objectid"]: {c: normal(r[c]) for c in V.VENUE_DOCUMENT_COLUMNS} for r in rows}

    raw = RawTables(spark, odd_dir)
    received, before, want = raw, documents(raw), {}
    for day, new in raw.deliveries(DELIVERED):
        received = received.with_tables(**{n: received.table(n).unionByName(new.table(n)) for n in DELIVERED})
        after = documents(received)
        for key, now in after.items():
            old = before.get(key)
            fields = sorted(c for c in now if old and now[c] != old[c])
            if not old or fields:
                want[day, key] = (now["bin"], "changed" if old else "added", fields)
        before = after
    found = venue_changes_by_delivery(spark, odd_dir, f"file://{tmp_path}/t").collect()
    assert len(found) == len(want) > 0
    assert {(r["received_on"], r["objectid"]): (r["bin"], r["change"], r["changed_fields"]) for r in found} == want
    written = [json.loads(line) for f in (tmp_path / "t" / "changes").rglob("part-*") for line in f.read_text().splitlines()]
    assert len(written) == len(want) and all(set(V.VENUE_DOCUMENT_COLUMNS) <= set(d) for d in written)
