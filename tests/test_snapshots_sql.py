"""Snapshot listings and comparisons against their SQL statements."""

import pytest

from ordersmith.plans import snapshots


def test_user_changes_by_brute_force(spark, sf01):
    from collections import Counter

    from ordersmith.sources.tables import read_table

    users = read_table(spark, sf01, "users").collect()
    times = sorted({u["snapshot_ts"] for u in users})
    new = [u for u in users if u["snapshot_ts"] == times[-1]]
    old = [u for u in users if u["snapshot_ts"] == times[-2]]
    cn, co = Counter(u["id"] for u in new), Counter(u["id"] for u in old)
    by_new, by_old = {u["id"]: u for u in new}, {u["id"]: u for u in old}
    fields = ("firstName", "lastName", "email", "username", "address")
    expected = {}
    for i in set(cn) | set(co):
        if i not in co:
            expected[i] = ("added", [])
        elif i not in cn:
            expected[i] = ("removed", [])
        elif cn[i] > 1 or co[i] > 1:
            expected[i] = ("ambiguous", [])
        else:
            diff = [f for f in fields if by_new[i][f] != by_old[i][f]]
            if diff:
                expected[i] = ("changed", diff)
    got = {r["id"]: (r["change"], list(r["changed_fields"])) for r in snapshots.user_snapshot_changes_query(spark, sf01).collect()}
    assert got == expected
