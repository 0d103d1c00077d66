"""Account changes: registrations, profile patches and overwrites, member upserts, user deletes.

Registrations insert a user row and a role row under one new id, derived from
one accepted DataFrame so both tables get exactly the same ids. Patches take,
per user and field, the last non-NULL value among accepted requests;
overwrites take the last accepted whole form.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import canonical_enum, in_domain_any_case, in_domain_ci
from carelake.functions.values import has_at_most_decimals, phone_ok
from carelake.operators.batch import exists_in, first_failure, first_per_key, last_non_null, last_row, settle
from carelake.operators.cascade import delete_users_everywhere
from carelake.operators.ids import assign_ids, high_water_mark
from carelake.schema import CARE_TYPES, DEFAULTS, GENDERS, SCHEMAS
from carelake.session import new_run_dir
from carelake.sources.snapshots import materialize, write_snapshot, write_table
from carelake.tables import Tables, load_tables, read_table

DEFAULT_AS_OF = dt.datetime(2024, 1, 1)

USER_FIELDS = ["given_name", "surname", "city", "phone_number", "profile_description"]
CAREGIVER_FIELDS = ["gender", "caregiving_type", "hourly_rate"]
MEMBER_FIELDS = ["house_rules", "dependent_description"]


def _stamp(as_of) -> Column:
    return F.lit(str(as_of)).cast("timestamp_ntz")


def rows_for(table: str, df: DataFrame) -> DataFrame:
    """Project ``df`` onto a table schema; omitted columns take their default, else NULL."""
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(DEFAULTS.get(table, {}).get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _rate_ok(c: str = "hourly_rate") -> Column:
    return (F.col(c) >= 0) & has_at_most_decimals(c, 2)


# Registrations -----------------------------------------------------------------

def _register(t: Tables, requests: DataFrame, required: list[str], role_checks: list[Column],
              as_of) -> DataFrame:
    """Decide registration requests and number the accepted ones.

    Guards: invalid_phone, then constraint_violation (a missing required
    field, an email without an @ and a later dot, a role rule, or an email taken, ignoring case, by an existing user
    or an earlier accepted request). Returns requests with ``outcome`` and
    ``user_id`` (NULL unless ok).
    """
    # A registration creates the id; any id the request carries is not the new user's.
    reqs = (requests.drop("user_id").dropDuplicates(["request_seq"])
            .withColumn("_email", F.lower("email")))
    reqs = exists_in(reqs, t.users.select(F.lower("email").alias("_email")), "_email", "_email", "_taken")
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    broken = missing | F.col("_taken")
    for check in [F.col("email").like("%@%.%"), *role_checks]:
        broken = broken | ~F.coalesce(check, F.lit(False))
    judged = settle(reqs.withColumn("_pre", first_failure([
        ("invalid_phone", ~F.coalesce(phone_ok("phone_number"), F.lit(False))),
        ("constraint_violation", broken),
    ])))
    contenders = first_per_key(judged.where(F.col("_pre") == "ok"), ["_email"], flag="_first")
    accepted = assign_ids(contenders.where("_first"), "request_seq", "user_id", high_water_mark(t.users, "user_id"))
    accepted = (accepted.withColumn("outcome", F.lit("ok"))
                .withColumn("created_at", _stamp(as_of)).withColumn("updated_at", _stamp(as_of)))
    late = contenders.where(~F.col("_first")).withColumn("outcome", F.lit("constraint_violation"))
    rejected = judged.where(F.col("_pre") != "ok").withColumn("outcome", F.col("_pre"))
    return accepted.unionByName(late, allowMissingColumns=True).unionByName(rejected, allowMissingColumns=True)


def register_caregivers(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decide caregiver registrations (user fields, password, gender, type, rate)."""
    checks = [in_domain_any_case("gender", GENDERS), in_domain_any_case("caregiving_type", CARE_TYPES), _rate_ok()]
    required = ["email", "given_name", "surname", "city", "phone_number", "password", "gender", "caregiving_type",
                "hourly_rate"]
    return _register(t, requests, required, checks, as_of)


def register_members(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decide member registrations (user fields, password, optional house rules and dependant)."""
    required = ["email", "given_name", "surname", "city", "phone_number", "password"]
    return _register(t, requests, required, [], as_of)


def register_users(t: Tables, requests: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decide caregiver and member registrations of one log together, so an email goes to the first of either role."""
    carer = F.col("role") == "caregiver"
    checks = [F.col("role").isin("caregiver", "member")]
    checks += [~carer | check for check in (in_domain_any_case("gender", GENDERS),
                                            in_domain_any_case("caregiving_type", CARE_TYPES), _rate_ok())]
    required = ["email", "given_name", "surname", "city", "phone_number", "password"]
    return _register(t, requests, required, checks, as_of)


def add_registered(t: Tables, decisions: DataFrame) -> Tables:
    """The snapshot with the user and role rows of the accepted requests of :func:`register_users`."""
    carers, caregivers = new_caregiver_rows(decisions.where(F.col("role") == "caregiver"))
    seekers, members = new_member_rows(decisions.where(F.col("role") == "member"))
    return t.with_tables(users=rows_for("users", t.users).unionByName(carers).unionByName(seekers),
                         caregivers=rows_for("caregivers", t.caregivers).unionByName(caregivers),
                         members=rows_for("members", t.members).unionByName(members))


def new_caregiver_rows(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = accepted.where(F.col("outcome") == "ok")
    users = rows_for("users", ok)
    carers = rows_for("caregivers", ok.withColumn("caregiver_user_id", F.col("user_id"))
                      .withColumn("gender", canonical_enum("gender", GENDERS))
                      .withColumn("caregiving_type", canonical_enum("caregiving_type", CARE_TYPES)))
    return users, carers


def new_member_rows(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = accepted.where(F.col("outcome") == "ok")
    return rows_for("users", ok), rows_for("members", ok.withColumn("member_user_id", F.col("user_id")))


def commit_registrations(spark: SparkSession, path: str, requests: DataFrame, role: str) -> DataFrame:
    """Decide registrations, then write the users and role snapshots from the same accepted rows."""
    t = load_tables(spark, path)
    judged = (register_caregivers if role == "caregiver" else register_members)(t, requests)
    run = new_run_dir(spark, f"register_{role}s")
    saved = materialize(judged, run, "decisions")
    users, role_rows = (new_caregiver_rows if role == "caregiver" else new_member_rows)(saved)
    table = "caregivers" if role == "caregiver" else "members"
    write_table(rows_for("users", t.users).unionByName(users), run, "users")
    write_table(rows_for(table, t.get(table)).unionByName(role_rows), run, table)
    return saved.select("request_seq", "outcome", F.col("user_id").alias("row_id"))


def run_register_caregivers(spark: SparkSession, path: str) -> DataFrame:
    requests = read_table(spark, path, "sign_up_requests").where(F.col("role") == "caregiver")
    return commit_registrations(spark, path, requests, "caregiver")


def run_register_members(spark: SparkSession, path: str) -> DataFrame:
    requests = read_table(spark, path, "sign_up_requests").where(F.col("role") == "member")
    return commit_registrations(spark, path, requests, "member")


# Patches and overwrites --------------------------------------------------------

def caregiver_patch_outcomes(t: Tables, updates: DataFrame) -> DataFrame:
    """Decide caregiver profile patches: invalid_input, not_found, else ok."""
    reqs = exists_in(updates.dropDuplicates(["request_seq"]), t.caregivers, "user_id", "caregiver_user_id", "_carer")
    bad = (~F.coalesce(in_domain_ci("gender", GENDERS), F.lit(True))
           | ~F.coalesce(in_domain_ci("caregiving_type", CARE_TYPES), F.lit(True))
           | ~F.coalesce(_rate_ok(), F.lit(True))
           | ~F.coalesce(phone_ok("phone_number"), F.lit(True)))
    return reqs.withColumn("outcome", first_failure([("invalid_input", bad), ("not_found", ~F.col("_carer"))]))


def patch_caregivers(t: Tables, updates: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Apply partial caregiver updates: each non-NULL field of an ok request replaces the stored one.

    Returns (new snapshot, per-request outcomes, per-caregiver result rows).
    """
    judged = caregiver_patch_outcomes(t, updates)
    ok = judged.where(F.col("outcome") == "ok").withColumn("hourly_rate", F.col("hourly_rate").cast("decimal(10,2)"))
    latest = last_non_null(ok, "user_id", USER_FIELDS + CAREGIVER_FIELDS)
    new_users = _patch(t.users, "user_id", latest, USER_FIELDS)
    new_carers = _patch(t.caregivers, "caregiver_user_id", latest.withColumnRenamed("user_id", "caregiver_user_id"),
                        CAREGIVER_FIELDS)
    result = (latest.select(F.col("user_id").alias("caregiver_user_id"), F.col("_requests").alias("updated"))
              .join(new_carers.select("caregiver_user_id", *CAREGIVER_FIELDS), "caregiver_user_id", "left")
              .join(new_users.select(F.col("user_id").alias("caregiver_user_id"), *USER_FIELDS), "caregiver_user_id",
                    "left")
              .select("caregiver_user_id", *USER_FIELDS, *CAREGIVER_FIELDS, F.col("updated").cast("bigint")))
    outcomes = judged.select("request_seq", "outcome", F.col("user_id").alias("row_id"))
    return t.with_tables(users=new_users, caregivers=new_carers), outcomes, result


def _patch(table: DataFrame, key: str, latest: DataFrame, fields: list[str]) -> DataFrame:
    """Replace ``fields`` of matching rows by the non-NULL patched values."""
    new = latest.select(key, *[F.col(f).alias(f"_p_{f}") for f in fields])
    j = table.join(new, key, "left")
    return j.select(*[F.coalesce(F.col(f"_p_{c}"), F.col(c)).cast(table.schema[c].dataType).alias(c)
                      if c in fields else F.col(c) for c in table.columns])


def _overwrite(table: DataFrame, key: str, forms: DataFrame, fields: list[str]) -> DataFrame:
    """Replace ``fields`` of rows that have a form, NULLs included."""
    new = forms.select(key, F.lit(True).alias("_hit"), *[F.col(f).alias(f"_w_{f}") for f in fields])
    j = table.join(new, key, "left")
    return j.select(*[F.when(F.col("_hit"), F.col(f"_w_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType)
                      .alias(c) if c in fields else F.col(c) for c in table.columns])


def _complete_forms(forms: DataFrame) -> DataFrame:
    """Distinct forms with both names, a city and a valid phone."""
    return (forms.dropDuplicates(["request_seq"]).dropna(subset=["given_name", "surname", "city"])
            .where(phone_ok("phone_number")))


def overwrite_caregivers(t: Tables, forms: DataFrame) -> tuple[Tables, DataFrame]:
    """Replace whole caregiver records; NULL clears the description; no existence check.

    Per user the last valid form wins (invalid: a missing name, city, phone,
    gender, type or rate, an enum outside its domain, rate below 0, phone not
    11 digits). The user row is replaced if it exists, the
    caregiver row's gender, type and rate if that exists. A blank or missing
    password keeps the old one; a form without email keeps the old email.
    """
    valid = _complete_forms(forms).where(
        in_domain_any_case("gender", GENDERS) & in_domain_any_case("caregiving_type", CARE_TYPES)
        & (F.col("hourly_rate") >= 0))
    valid = (valid.withColumn("gender", canonical_enum("gender", GENDERS))
             .withColumn("caregiving_type", canonical_enum("caregiving_type", CARE_TYPES))
             .withColumn("hourly_rate", F.col("hourly_rate").cast("decimal(10,2)")))
    user_fields = USER_FIELDS + [c for c in ("email",) if c in forms.columns]
    winners = last_row(valid.select("user_id", "request_seq", *user_fields, *CAREGIVER_FIELDS,
                                    *([F.col("password")] if "password" in forms.columns else [])), "user_id")
    users = _overwrite(t.users, "user_id", winners, user_fields)
    if "password" in forms.columns:
        pw = winners.where(F.length(F.trim("password")) > 0).select("user_id", "password")
        users = _patch(users, "user_id", pw, ["password"])
    carers = _overwrite(t.caregivers, "caregiver_user_id", winners.withColumnRenamed("user_id", "caregiver_user_id"),
                        CAREGIVER_FIELDS)
    result = (winners.select("user_id").join(users.select("user_id", *USER_FIELDS), "user_id")
              .join(t.caregivers.select(F.col("caregiver_user_id").alias("user_id"), F.lit(True).alias("_c"))
                    .distinct(), "user_id", "left")
              .select("user_id", *USER_FIELDS, F.coalesce("_c", F.lit(False)).alias("is_caregiver")))
    return t.with_tables(users=users, caregivers=carers), result


def overwrite_members(t: Tables, forms: DataFrame) -> tuple[Tables, DataFrame]:
    """Replace whole member records; NULL clears house rules and dependent description.

    Per user the last valid form wins (invalid: a missing name, city or phone,
    or a phone that is not 11 digits). Member fields are set only where a
    member row exists.
    """
    winners = last_row(_complete_forms(forms)
                       .select("user_id", "request_seq", *USER_FIELDS, *MEMBER_FIELDS), "user_id")
    users = _overwrite(t.users, "user_id", winners, USER_FIELDS)
    members = _overwrite(t.members, "member_user_id", winners.withColumnRenamed("user_id", "member_user_id"),
                         MEMBER_FIELDS)
    result = (winners.select("user_id").join(users.select("user_id", *USER_FIELDS[:4]), "user_id")
              .join(members.select(F.col("member_user_id").alias("user_id"), F.lit(True).alias("_m"),
                                   *MEMBER_FIELDS).dropDuplicates(["user_id"]), "user_id", "left")
              .select("user_id", *USER_FIELDS[:4], "house_rules", "dependent_description",
                      F.coalesce("_m", F.lit(False)).alias("is_member")))
    return t.with_tables(users=users, members=members), result


def upsert_members(t: Tables, updates: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Create missing member rows for existing users, then patch user and member fields.

    Guards: not_found (no user row), invalid_input (phone given, not 11
    digits). Returns (new snapshot, outcomes, per-user result rows).
    """
    reqs = exists_in(updates.dropDuplicates(["request_seq"]), t.users, "user_id", "user_id", "_user")
    judged = reqs.withColumn("outcome", first_failure([
        ("not_found", ~F.col("_user")),
        ("invalid_input", ~F.coalesce(phone_ok("phone_number"), F.lit(True))),
    ]))
    fields = ["city", "phone_number", "profile_description"]
    latest = last_non_null(judged.where(F.col("outcome") == "ok"), "user_id", fields + MEMBER_FIELDS)
    existing = t.members.select(F.col("member_user_id").alias("user_id")).distinct().withColumn("_had", F.lit(True))
    tagged = latest.join(existing, "user_id", "left").withColumn("created", F.col("_had").isNull())
    created = rows_for("members", tagged.where("created").withColumn("member_user_id", F.col("user_id"))
                       .select("member_user_id", *[F.lit(None).cast("string").alias(f) for f in MEMBER_FIELDS]))
    members = rows_for("members", t.members).unionByName(created)
    members = _patch(members, "member_user_id", latest.withColumnRenamed("user_id", "member_user_id"), MEMBER_FIELDS)
    users = _patch(t.users, "user_id", latest, fields)
    result = (tagged.select("user_id", "created")
              .join(users.select("user_id", *fields), "user_id")
              .join(members.select(F.col("member_user_id").alias("user_id"), *MEMBER_FIELDS)
                    .dropDuplicates(["user_id"]), "user_id", "left")
              .select(F.col("user_id").alias("member_user_id"), *fields, *MEMBER_FIELDS, "created"))
    outcomes = judged.select("request_seq", "outcome", F.col("user_id").alias("row_id"))
    return t.with_tables(users=users, members=members), outcomes, result


def delete_users(t: Tables, ids: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete users with both roles, every dependent row and every appointment naming them; unknown ids are ignored."""
    return delete_users_everywhere(t, ids, "user_id")


# Runners ---------------------------------------------------------------------------

def _role_updates(spark: SparkSession, path: str, role: str) -> DataFrame:
    return read_table(spark, path, "profile_updates").where(F.col("role") == role)


def run_patch_caregivers(spark: SparkSession, path: str) -> DataFrame:
    new, outcomes, result = patch_caregivers(load_tables(spark, path), _role_updates(spark, path, "caregiver"))
    run = new_run_dir(spark, "patch_caregivers")
    materialize(outcomes, run, "outcomes")
    saved = materialize(result, run, "result")
    write_snapshot(new, run, ("users", "caregivers"))
    return saved


def run_upsert_members(spark: SparkSession, path: str) -> DataFrame:
    new, outcomes, result = upsert_members(load_tables(spark, path), _role_updates(spark, path, "member"))
    run = new_run_dir(spark, "upsert_members")
    materialize(outcomes, run, "outcomes")
    saved = materialize(result, run, "result")
    write_snapshot(new, run, ("users", "members"))
    return saved


def run_overwrite_caregivers(spark: SparkSession, path: str) -> DataFrame:
    forms = read_table(spark, path, "profile_forms").where(F.col("role") == "caregiver")
    new, result = overwrite_caregivers(load_tables(spark, path), forms)
    run = new_run_dir(spark, "overwrite_caregivers")
    saved = materialize(result, run, "result")
    write_snapshot(new, run, ("users", "caregivers"))
    return saved


def run_overwrite_members(spark: SparkSession, path: str) -> DataFrame:
    forms = read_table(spark, path, "profile_forms").where(F.col("role") == "member")
    new, result = overwrite_members(load_tables(spark, path), forms)
    run = new_run_dir(spark, "overwrite_members")
    saved = materialize(result, run, "result")
    write_snapshot(new, run, ("users", "members"))
    return saved


def commit_delete_users(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    new, counts = delete_users(load_tables(spark, path), ids)
    run = new_run_dir(spark, "delete_users")
    saved = materialize(counts, run, "counts")
    write_snapshot(new, run)
    return saved
