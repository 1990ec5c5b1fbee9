"""Database exchange: roles and accounts.

Roles are a small table, accounts a large one.  A semi join first keeps the
accounts that some role points to (at most a few per role), so the left or anti
join that follows runs on those few rows.  Spark broadcasts the role ids as long
as they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.files import read_table
from quarry.sources.jdbc import TableRef, id_ranges

SUPERVISOR = "supervisor"


def read_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roles")


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def _matching_accounts(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    ids = roles.select(F.col("role_id").alias("__rid")).distinct()
    return accounts.join(ids, accounts["user_id"] == ids["__rid"], "left_semi")


def roles_with_accounts(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roles left-joined to accounts on ``role_id = user_id``; both keys kept."""
    right = _matching_accounts(roles, accounts)
    joined = roles.join(right, roles["role_id"] == right["user_id"], "left_outer")
    return joined.select(
        "role_id", "role_name", "user_id", "username", "email", "created_on", "last_login"
    )


def roles_without_accounts(roles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roles whose id matches no account's ``user_id`` (a NULL id never matches)."""
    right = _matching_accounts(roles, accounts)
    ids = right.select(F.col("user_id").alias("__uid"))
    return roles.join(ids, roles["role_id"] == ids["__uid"], "left_anti").select("role_id", "role_name")


def supervisor_row(spark: SparkSession) -> DataFrame:
    """A one-row frame with only ``role_name``; the store assigns ``role_id``."""
    return spark.createDataFrame([(SUPERVISOR,)], "role_name string")


def exchange_roles(spark: SparkSession, roles: TableRef, accounts: TableRef, new_table: TableRef) -> DataFrame:
    """Read roles and accounts, pair them, then write a role back by create and append.

    The pairing is materialised (checkpointed to the shared folder) before the
    writes, so it reflects the tables as first read.  ``new_table`` is created
    from a one-row ``supervisor`` frame and the job fails if it exists; a
    ``supervisor`` row is then appended to ``roles`` by column name.
    """
    ensure_checkpoint_dir(spark)
    pairs = roles_with_accounts(roles.read(spark), accounts.read(spark)).checkpoint(eager=True)
    new_table.create(supervisor_row(spark))
    roles.append(supervisor_row(spark))
    return pairs


def append_supervisor(spark: SparkSession, roles: TableRef) -> DataFrame:
    """Append one ``supervisor`` role by column name and return the table read back."""
    roles.append(supervisor_row(spark))
    return roles.read(spark)


def export_accounts(spark: SparkSession, accounts: TableRef, destination: str, ranges: int = 8) -> DataFrame:
    """Copy the accounts table into storage, one folder per month of creation; returns the copy read back.

    The table is read in ``ranges`` disjoint ranges of ``user_id`` that hold
    about as many rows each.  Whatever was at ``destination`` is replaced.
    Raises a ``RuntimeError`` if the copy doesn't have as many rows as the table.
    """
    source = accounts.read(spark)
    rows = accounts.read_ranges(spark, id_ranges(source.select("user_id"), "user_id", ranges))
    dated = rows.withColumn("created_month", F.trunc("created_on", "month"))
    writer = dated.hint("rebalance", "created_month").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("created_month").parquet(destination)
    copy = spark.read.schema(dated.schema).parquet(destination)
    expected, found = source.count(), copy.count()
    if found != expected:
        raise RuntimeError(f"the table has {expected} accounts but its copy {found}")
    return copy


def _without_each(name: Column) -> Column:
    """The name without its first character, without its second, and so on."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name)))
    return F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))


def _with_neighbours_swapped(name: Column) -> Column:
    """The different names that come from swapping two characters next to each other."""
    places = F.when(F.length(name) > 1, F.sequence(F.lit(1), F.length(name) - 1))
    swap = lambda i: F.concat(
        F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, F.lit(1)), F.substr(name, i, F.lit(1)), F.substr(name, i + 2)
    )
    return F.filter(F.transform(places, swap), lambda other: other != name)


def _names_with_twins(names: DataFrame) -> DataFrame:
    """Names that several accounts have or that are one edit from others (``edited`` accounts, the first is ``edited_id``).

    Each name is dealt out whole (place 0) and without each of its characters,
    and meets the names of which the same is ``left``.  They are one edit apart if
    one is whole, if both lack the character at the same place, or if the same
    character was removed from neighbouring places.
    """
    name, n, first_id, place, left = map(F.col, ("name", "n", "first_id", "place", "left"))
    whole = place == 0
    cuts = F.concat(F.array(name), F.coalesce(_without_each(name), F.array().cast("array<string>")))
    removed = F.when(~whole, F.substr(name, place, F.lit(1))).alias("removed")
    # One sort serves these windows and those of a single place.
    everyone = (Window.unboundedPreceding, Window.unboundedFollowing)
    alike = Window.partitionBy("left").orderBy("place", "first_id", "removed").rowsBetween(*everyone)
    dealt = names.select("name", "n", "first_id", F.posexplode(cuts).alias("place", "left")).select("n", "first_id", "place", "left", removed)
    met = dealt.withColumn("members", F.count(F.lit(1)).over(alike)).filter("members > 1 OR (place = 0 AND n > 1)")
    met = met.withColumn("name", F.when(whole, left).otherwise(F.overlay("left", "removed", "place", F.lit(0))))
    # The same is left of "aab" without its first or its second character; only the first counts.
    met = met.withColumn("shorter", ~whole & (F.array_position(_without_each(name), left) == place))

    shorter = F.col("shorter")
    by_id = Window.partitionBy("left", "place").orderBy("first_id", "removed")
    first_other = F.when(F.row_number().over(by_id) > 1, F.first(first_id).over(by_id)).otherwise(F.lead(first_id).over(by_id))
    of = lambda accounts, first: F.struct(accounts.alias("n"), first.alias("first_id"))
    met = met.withColumns({
        "added": of(F.sum(F.when(shorter, n)).over(alike), F.min(F.when(shorter, first_id)).over(alike)),
        "missing": of(F.max(F.when(whole, n)).over(alike), F.max(F.when(whole, first_id)).over(alike)),
        "replaced": of(F.sum(n).over(by_id.rowsBetween(*everyone)) - n, first_other),
    })
    met = met.withColumn("next", F.lead(F.struct("name", "n", "first_id")).over(Window.partitionBy("left", "removed").orderBy("place")))
    swapped = F.array_contains(_with_neighbours_swapped(name), F.col("next.name"))
    others = [(whole, "added"), (shorter, "missing"), (~whole, "replaced"), (swapped, "next")]
    edited = sum(F.coalesce(F.when(has, F.col(f"{kind}.n")), F.lit(0)) for has, kind in others)
    edited_id = F.least(*[F.when(has, F.col(f"{kind}.first_id")) for has, kind in others])
    return (
        met.select("name", "n", "first_id", edited.alias("edited"), edited_id.alias("edited_id"))
        .groupBy("name")
        .agg(F.max("n").alias("n"), F.min("first_id").alias("first_id"), F.sum("edited").alias("edited"), F.min("edited_id").alias("edited_id"))
        .filter("n > 1 OR edited > 0")
    )


def twin_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts whose usernames are equal or one edit apart, the case of A to Z aside.

    An edit inserts, removes or replaces a character, or swaps two neighbours.
    Accounts are first reduced to their different names, so a very common name
    costs no more than a rare one.  Names one edit apart are found by what is left
    of them without one character; no two names are ever compared.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    named = accounts.filter("username IS NOT NULL").select("user_id", "username", F.translate("username", upper, lower).alias("name"))
    names = named.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first_id")).checkpoint()

    repeated = names.filter("n > 1").select("name", "first_id")
    second = named.join(repeated, "name").filter("user_id > first_id").groupBy("name").agg(F.min("user_id").alias("second_id"))
    known = _names_with_twins(names).join(second, "name", "left")
    same_name = F.when(F.col("user_id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id"))
    return named.join(known, "name").select(
        "user_id",
        "username",
        (F.col("n") - 1 + F.col("edited")).alias("twins"),
        F.least(same_name, "edited_id").alias("first_twin_id"),
    )


def account_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that may belong to one person, to review before roles are given out."""
    return twin_accounts(read_accounts(spark, data_dir))


def roles_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles_without_accounts(read_roles(spark, data_dir), read_accounts(spark, data_dir))


def role_account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles_with_accounts(read_roles(spark, data_dir), read_accounts(spark, data_dir))


ACCOUNT_TWINS_SQL = (
    "SELECT a.user_id, a.username, count(*)::BIGINT AS twins, min(b.user_id) AS first_twin_id FROM accounts a JOIN accounts b "
    "ON a.user_id <> b.user_id AND damerau_levenshtein(lower(a.username), lower(b.username)) <= 1 GROUP BY a.user_id, a.username"
)

ROLES_WITHOUT_ACCOUNT_SQL = (
    "SELECT role_id, role_name FROM roles r WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = r.role_id)"
)

ROLE_ACCOUNT_EXCHANGE_SQL = (
    "SELECT r.role_id, r.role_name, a.user_id, a.username, a.email, a.created_on, a.last_login "
    "FROM roles r LEFT JOIN accounts a ON r.role_id = a.user_id"
)

ACCOUNT_TABLE_EXPORT_SQL = "SELECT *, date_trunc('month', created_on)::DATE AS created_month FROM accounts"
