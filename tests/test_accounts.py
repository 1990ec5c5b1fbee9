"""Database exchange over file-backed tables, and the role/account pairing."""

from __future__ import annotations

import random

import pytest

from compare import assert_same
from quarry.plans import accounts
from quarry.session import session_conf
from quarry.sources.jdbc import TableRef, id_ranges


def test_pairing_and_anti_join_match_statements(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(accounts.role_account_pairs(spark, folder), accounts.ROLE_ACCOUNT_EXCHANGE_SQL, folder)
        assert_same(accounts.roles_without_account(spark, folder), accounts.ROLES_WITHOUT_ACCOUNT_SQL, folder)


def test_pairing_without_broadcast_gives_the_same_rows(spark, small_dir):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        assert_same(accounts.role_account_pairs(spark, small_dir), accounts.ROLE_ACCOUNT_EXCHANGE_SQL, small_dir)
        assert_same(accounts.roles_without_account(spark, small_dir), accounts.ROLES_WITHOUT_ACCOUNT_SQL, small_dir)


def _tables(spark, root):
    # Made-up roles and accounts for the test (example.test addresses).
    roles = spark.createDataFrame([(1, "admin"), (2, "analyst"), (3, "supervisor"), (7, "Supervisor ")], "role_id bigint, role_name string")
    accts = spark.createDataFrame(
        [(1, "ann", None), (2, "BOB", "b@example.test"), (5, "cy", "c@example.test")],
        "user_id bigint, username string, email string",
    ).selectExpr("*", "timestamp_ntz'2020-01-01 00:00:00' AS created_on", "CAST(NULL AS timestamp_ntz) AS last_login")
    roles.write.parquet(f"{root}/roles")
    accts.write.parquet(f"{root}/accounts")
    return TableRef(f"{root}/roles", identity="role_id"), TableRef(f"{root}/accounts")


def test_exchange_returns_rows_as_first_read_and_writes_back(spark, scratch_dir):
    roles, accts = _tables(spark, scratch_dir)
    copy = TableRef(f"{scratch_dir}/roles_copy")
    pairs = accounts.exchange_roles(spark, roles, accts, copy)
    got = sorted((r.role_id, r.user_id) for r in pairs.collect())
    assert got == [(1, 1), (2, 2), (3, None), (7, None)]
    assert [r.role_name for r in copy.read(spark).collect()] == ["supervisor"]
    after = roles.read(spark).collect()
    assert len(after) == 5 and sum(r.role_name == "supervisor" for r in after) == 2
    with pytest.raises(Exception):
        accounts.exchange_roles(spark, roles, accts, copy)


def test_append_assigns_new_distinct_ids(spark, scratch_dir):
    roles, _ = _tables(spark, scratch_dir)
    accounts.append_supervisor(spark, roles)
    table = accounts.append_supervisor(spark, roles).collect()
    ids = [r.role_id for r in table]
    assert len(table) == 6 and None not in ids and len(set(ids)) == 6
    assert sorted(r.role_name for r in table).count("supervisor") == 3


def test_ranges_hold_every_id_once(spark):
    uneven = [-(10**12), -5, -5, None, 0, 1, 2, 3, 4, 5, 10**15, 2**62]
    for ids in (uneven, [7] * 5, [None], []):
        df = spark.createDataFrame([(i,) for i in ids], "user_id long")
        for partitions in (1, 4, 30):
            found = [r.user_id for c in id_ranges(df, "user_id", partitions) for r in df.where(c).collect()]
            assert sorted(found, key=str) == sorted(ids, key=str)


def test_export_replaces_the_destination_and_is_complete(spark, small_dir, scratch_dir):
    table = TableRef(f"{small_dir}/accounts.parquet")
    older = table.read(spark).selectExpr("user_id", "username", "email", "created_on - INTERVAL 9 YEARS AS created_on", "last_login")
    older.write.parquet(f"{scratch_dir}/older")
    for source in (TableRef(f"{scratch_dir}/older"), table, table):
        copy = accounts.export_accounts(spark, source, f"{scratch_dir}/copy", ranges=3)
    assert_same(copy, accounts.ACCOUNT_TABLE_EXPORT_SQL, small_dir)


def test_incomplete_export_fails(spark, small_dir, scratch_dir):
    class Forgetful(TableRef):
        """A made-up table that leaves out its first range."""

        def read_ranges(self, spark, conditions):
            return super().read_ranges(spark, conditions[1:])

    with pytest.raises(RuntimeError, match="its copy"):
        accounts.export_accounts(spark, Forgetful(f"{small_dir}/accounts.parquet"), f"{scratch_dir}/copy")


def test_twins_equal_a_comparison_of_all_names(spark, small_dir):
    assert_same(accounts.account_twins(spark, small_dir), accounts.ACCOUNT_TWINS_SQL, small_dir)
    dice = random.Random(9)
    names = ["".join(dice.choices("abÄé😀 B", k=dice.randrange(5))) for _ in range(400)] + ["same"] * 50 + ["Same", "sam", None]
    names += ["".join(dice.choices("xy", k=dice.randrange(8))) for _ in range(100)]  # the same characters in a row
    lower = [n and n.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for n in names]

    def twins(a, b):
        if None in (a, b) or abs(len(a) - len(b)) > 1:
            return False
        if len(a) > len(b):
            a, b = b, a
        if len(a) < len(b):
            return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
        other = [i for i in range(len(a)) if a[i] != b[i]]
        return len(other) < 2 or (len(other) == 2 and other[1] == other[0] + 1 and a[other[0]] == b[other[1]] and a[other[1]] == b[other[0]])

    want = []
    for i, name in enumerate(names):
        found = [k for k in range(len(names)) if k != i and twins(lower[i], lower[k])]
        if found:
            want.append((i, name, len(found), found[0]))
    table = spark.createDataFrame(list(enumerate(names)), "user_id long, username string")
    assert sorted(map(tuple, accounts.twin_accounts(table).collect())) == want
    assert accounts.twin_accounts(table.limit(0)).collect() == []


def test_twins_of_accounts_listed_twice(spark):
    rows = [(1, "ann"), (1, "ann"), (2, "anm"), (3, "bob"), (3, "rob"), (4, "alone"), (4, None), (5, "")]  # made-up accounts
    found = accounts.twin_accounts(spark.createDataFrame(rows, "user_id long, username string")).collect()
    assert sorted(map(tuple, found)) == [(1, "ann", 2, 2), (1, "ann", 2, 2), (2, "anm", 2, 1), (3, "bob", 1, 3), (3, "rob", 1, 3)]


def test_names_are_dealt_out_once_to_find_twins(spark, small_dir):
    plan = accounts.account_twins(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate ") == 1
