"""Integrity and data-quality audits, and validated loading of raw tables.

The source database enforced keys, NOT NULL, lengths, enums, checks and
foreign keys; the raw extracts did not. Each audit states one family of those
rules as Column expressions and reports violations as
``(table_name, row_key, rule)`` rows. Every audit is a single scan per table
(rules are evaluated together and exploded), plus grouped counts or anti-joins
for the rules that span rows.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import canonical_enum, col, in_domain_ci, in_domain_exact
from carelake.functions.values import email_ok, has_at_most_decimals, phone_ok
from carelake.schema import (CARE_TYPES, DEFAULTS, ENTITY_TABLES, ENUMS, FOREIGN_KEYS, GENDERS, MAX_LENGTHS,
                             NOT_NULL, PRIMARY_KEYS, SCHEMAS)
from carelake.session import new_run_dir, resumable_dir
from carelake.sources.snapshots import complete_attempts, materialize, write_once
from carelake.tables import Tables, load_tables, read_table, table_path


def _violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (row, broken rule) from a map of rule name to 'is broken' Column.

    A rule whose test is NULL (a NULL input) is not broken.
    """
    key = PRIMARY_KEYS[table]
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, row_key bigint, rule string")
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return (df.select(F.col(key).cast("bigint").alias("row_key"), names.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_rules").alias("rule")))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Check rules ----------------------------------------------------------------

def check_rules(table: str) -> dict[str, Column]:
    """The eight schema CHECK rules, as 'is broken' expressions per table."""
    if table == "users":
        return {"email_format": ~email_ok("email"),
                "phone_length": ~phone_ok("phone_number")}
    if table == "caregivers":
        return {"rate_nonnegative": col("hourly_rate") < 0,
                "rating_range": (col("rating") < 0) | (col("rating") > 5)}
    if table == "jobs":
        return {"age_range": (col("dependent_age") < 0) | (col("dependent_age") > 200),
                "time_range": col("preferred_time_start") >= col("preferred_time_end")}
    if table == "appointments":
        return {"hours_range": (col("work_hours") <= 0) | (col("work_hours") > 24),
                "cost_nonnegative": col("total_cost") < 0}
    return {}


def column_rules(table: str) -> dict[str, Column]:
    """NOT NULL, maximum length and enum-domain rules, as 'is broken' expressions."""
    rules: dict[str, Column] = {}
    for c in NOT_NULL[table]:
        rules[f"not_null:{c}"] = col(c).isNull()
    for c, limit in MAX_LENGTHS[table].items():
        rules[f"too_long:{c}"] = F.length(col(c)) > limit
    for c, domain in ENUMS[table].items():
        rules[f"bad_enum:{c}"] = ~in_domain_ci(c, domain)
    return rules


def check_violations(t: Tables) -> DataFrame:
    """Rows breaking the eight CHECK rules (email, phone, rate, rating, age, times, hours, cost)."""
    frames = [_violations(t.get(name), name, check_rules(name))
              for name in ("users", "caregivers", "jobs", "appointments")]
    return _union(frames).distinct()


def column_violations(t: Tables) -> DataFrame:
    """Rows with a NULL in a required column, a too-long text or an enum outside its domain."""
    frames = [_violations(t.get(name), name, column_rules(name))
              for name in ENTITY_TABLES if column_rules(name)]
    return _union(frames).distinct()


def uniqueness_violations(t: Tables) -> DataFrame:
    """Rows sharing a primary key, an email (any case) or a (caregiver, job) pair with another row.

    All values are first counted by their hash, which takes little memory
    however long they are. Only rows whose hash occurs twice are then grouped by the value itself.
    """
    def valued(table: str, rule: str, *value: Column) -> DataFrame:
        text = F.to_json(F.array(*[v.cast("string") for v in value])) if len(value) > 1 else value[0].cast("string")
        return (t.get(table).select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).cast("bigint").alias("row_key"),
                                    F.lit(rule).alias("rule"), text.alias("value")).where("value IS NOT NULL"))

    rows = _union([*[valued(name, "duplicate_key", F.col(PRIMARY_KEYS[name])) for name in ENTITY_TABLES],
                   valued("users", "duplicate_email", F.lower("email")),
                   valued("applications", "duplicate_application", F.col("caregiver_user_id"), F.col("job_id"))])
    rows = rows.withColumn("hash", F.xxhash64("table_name", "rule", "value"))
    repeated = materialize(rows.groupBy("hash").count().where("count > 1").select("hash"),
                           new_run_dir(t.users.sparkSession, "uniqueness_violations"), "repeated")
    suspects = rows.join(repeated, "hash", "left_semi")
    keys = ["table_name", "rule", "value"]
    shared = suspects.groupBy(*keys).count().where("count > 1").select(*keys)
    return suspects.join(shared, keys, "left_semi").select("table_name", "row_key", "rule").distinct()


def orphan_rows(t: Tables) -> DataFrame:
    """Rows whose (non-NULL) foreign key has no parent row, for the eight foreign keys."""
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        parents = t.get(parent).select(F.col(parent_key).alias(column))
        frames.append(t.get(child).where(F.col(column).isNotNull())
                      .join(parents, column, "left_anti")
                      .select(F.lit(child).alias("table_name"),
                              F.col(PRIMARY_KEYS[child]).cast("bigint").alias("row_key"),
                              F.lit(f"orphan:{column}").alias("rule")))
    return _union(frames).distinct()


def _key_text(*columns: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])


def _named_keys(table: str) -> Column:
    """The keys a row has or refers to: which kind of key, its value, and the rule that is broken if it is not one of a kind."""
    own = PRIMARY_KEYS[table]
    keys = [(table, F.col(own).cast("string"), "duplicate_key")]
    if table == "users":
        keys.append(("email", F.lower("email"), "duplicate_email"))
    if table == "applications":
        keys.append(("pair", _key_text("caregiver_user_id", "job_id"), "duplicate_application"))
    keys += [(parent, F.col(column).cast("string"), f"orphan:{column}") for child, column, parent, _ in FOREIGN_KEYS if child == table]
    return F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.lit(rule).alias("rule")) for kind, value, rule in keys])


def integrity_audit(t: Tables) -> DataFrame:
    """Every broken rule of every entity table, with no repeats.

    Each table is scanned once. The scan notes the row's broken single-row
    rules and the keys it has or refers to. One grouping of all keys then finds
    those that several rows have and those that rows refer to but none has, and
    only rows with such keys are looked at again.
    """
    def noted(table: str) -> DataFrame:
        rules = {**column_rules(table), **check_rules(table)}
        broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()])) if rules else F.array().cast("array<string>")
        return t.get(table).select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).cast("bigint").alias("row_key"),
                                   broken.alias("rules"), _named_keys(table).alias("keys"))

    run = new_run_dir(t.users.sparkSession, "integrity_audit")
    notes = materialize(_union([noted(table) for table in ENTITY_TABLES]), run, "notes")
    keys = notes.select("table_name", "row_key", F.inline("keys")).where(F.col("value").isNotNull())
    owned = F.col("rule").startswith("duplicate")
    # written, so that its size is known and a short list is broadcast instead of shuffling all keys again
    faulty = materialize(keys.groupBy("kind", "value").agg(F.sum(owned.cast("int")).alias("owners")).where("owners != 1"), run, "faulty")
    spanning = keys.join(faulty, ["kind", "value"]).where(owned == (F.col("owners") > 1)).select("table_name", "row_key", "rule")
    return notes.select("table_name", "row_key", F.explode("rules").alias("rule")).unionByName(spanning).distinct()


# Request payload rules ---------------------------------------------------

def request_violations(profile_updates: DataFrame) -> DataFrame:
    """Payload rule breaks of profile update requests; NULL fields pass, enums need exact case."""
    rules = {
        "bad_gender": F.col("gender").isNotNull() & ~in_domain_exact("gender", GENDERS),
        "bad_type": F.col("caregiving_type").isNotNull() & ~in_domain_exact("caregiving_type", CARE_TYPES),
        "bad_rate": (F.col("hourly_rate") < 0) | ~has_at_most_decimals("hourly_rate", 2),
        "bad_phone": F.col("phone_number").isNotNull() & ~phone_ok("phone_number"),
        "missing_role": ~F.coalesce(F.col("role").isin("caregiver", "member"), F.lit(False)),
    }
    names = F.array_compact(F.array(*[F.when(b, F.lit(n)) for n, b in rules.items()]))
    return (profile_updates.select("request_seq", names.alias("_rules"))
            .select("request_seq", F.explode("_rules").alias("rule")))


# Presence and size audits --------------------------------------------------

def _readable(spark: SparkSession, path: str, name: str) -> bool:
    """Whether rows of the table can be read; a missing and a damaged table both count as absent."""
    try:
        read_table(spark, path, name).limit(1).collect()
    except (PySparkException, Py4JJavaError):  # the second from a file that breaks while it is read
        return False
    return True


def table_presence(spark: SparkSession, path: str, required: tuple[str, ...] = ENTITY_TABLES) -> DataFrame:
    """The required tables, each flagged present when it exists and can be read."""
    rows = [(name, _readable(spark, path, name)) for name in required]
    return spark.createDataFrame(rows, "table_name string, present boolean")


def _counts(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    frames = [read_table(spark, path, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return _union(frames)


def row_count_audit(spark: SparkSession, path: str, min_rows: int = 10) -> DataFrame:
    """Row count of each entity table, passed when it holds at least ``min_rows``."""
    return (_counts(spark, path, list(ENTITY_TABLES))
            .select("table_name", "row_count", (F.col("row_count") >= min_rows).alias("passed")))


def setup_check(spark: SparkSession, path: str, min_rows: int = 10) -> DataFrame:
    """Presence and row count of the seven required tables; passed when present and large enough."""
    present = [n for n in ENTITY_TABLES if _readable(spark, path, n)]
    presence = spark.createDataFrame([(n, n in present) for n in ENTITY_TABLES], "table_name string, present boolean")
    counts = _counts(spark, path, present)
    return (presence.join(counts, "table_name", "left")
            .select("table_name", "present", "row_count",
                    (F.col("present") & F.coalesce(F.col("row_count") >= min_rows, F.lit(False))).alias("passed")))


# Validated loading -------------------------------------------------------

def _with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add omitted columns with their defaults (or NULL), in schema order and types."""
    schema = SCHEMAS[table]
    out = df
    for field in schema.fields:
        if field.name not in out.columns:
            default = DEFAULTS.get(table, {}).get(field.name)
            out = out.withColumn(field.name, F.lit(default).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _canonical(df: DataFrame, table: str) -> DataFrame:
    for c, domain in ENUMS[table].items():
        df = df.withColumn(c, F.when(F.col(c).isNull(), F.lit(None)).otherwise(canonical_enum(c, domain)))
    return df


def validate_table(df: DataFrame, table: str, keep=None) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into rows passing every single-row rule and rejected (key, rule) rows.

    ``keep`` (name, DataFrame) -> DataFrame may write the rows with the rules they break, so that the
    raw table is read once and both sides are split from what was written.
    """
    rules = {**column_rules(table), **check_rules(table)}
    key = PRIMARY_KEYS[table]
    names = F.array_compact(F.array(*[F.when(b, F.lit(n)) for n, b in rules.items()])) if rules \
        else F.array().cast("array<string>")
    tagged = df.withColumn("_rules", names)
    tagged = keep(table, tagged) if keep else tagged
    good = tagged.where(F.size("_rules") == 0).drop("_rules")
    bad = (tagged.where(F.size("_rules") > 0)
           .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                   F.explode("_rules").alias("rule")))
    return good, bad


def _one_per_key(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """One row per key; among rows with one of the ``repeated`` keys the smallest row wins, deterministically."""
    others = [c for c in df.columns if c != key]
    single = df.join(repeated, key, "left_anti")
    doubled = df.join(repeated, key, "left_semi")
    if not others:
        return single.unionByName(doubled.select(key).distinct())
    smallest = (doubled.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
                .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))
    return single.unionByName(smallest)


def clean_tables(raw: Tables, persist=None, keep=None) -> tuple[Tables, DataFrame]:
    """Validated tables and the quarantine of rejected rows.

    The quarantine has an entry for every rejected row and rule it breaks, also
    where several rows share a key. Single-row rules go first; then, among passing rows, the lowest id wins per
    repeated key, email (any case) or application pair; then rows whose parent
    is missing or rejected are rejected, parents before children. ``persist``
    (name, DataFrame) -> DataFrame may write each clean table as soon as it is
    known, so children join against written parents instead of re-deriving them;
    ``keep`` may write the judged rows before (see :func:`validate_table`).

    Only key columns are compared with each other. That finds the repeated keys
    and the missing parents, which ``keep`` may write too; a list of them is
    usually small enough to be broadcast, so that whole rows aren't shuffled.
    """
    clean: dict[str, DataFrame] = {}
    rejected: list[DataFrame] = []
    listed = keep or (lambda name, df: df)
    for table in ENTITY_TABLES:
        key = PRIMARY_KEYS[table]
        good, bad = validate_table(raw.get(table), table, keep)
        rejected.append(bad)
        repeated = listed(f"{table}_repeated", good.groupBy(key).count().where("count > 1"))
        rejected.append(repeated.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                                        F.explode(F.array_repeat(F.lit("duplicate"), (F.col("count") - 1).cast("int"))).alias("rule")))
        rows, broken = _one_per_key(good, key, repeated.select(key)), F.lit(None).cast("string")
        own = {"users": [F.lower("email")], "applications": [F.col("caregiver_user_id"), F.col("job_id")]}.get(table)
        if own:
            names = [f"_g{k}" for k in range(len(own))]
            rows = rows.select("*", *[g.alias(n) for g, n in zip(own, names)])
            shared = listed(f"{table}_shared", rows.groupBy(*names).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("n"))
                            .where("n > 1").drop("n"))
            rows = rows.join(shared, names, "left").drop(*names)
            broken = F.when(F.col(key).isNull() | (F.col(key) != F.col("_first")), F.lit("duplicate"))
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child == table:
                missing = listed(f"{table}_{column}_missing", rows.select(column).distinct()
                                 .join(clean[parent].select(F.col(parent_key).alias(column)), column, "left_anti"))
                rows = rows.join(missing.withColumn(f"_no_{column}", F.lit(True)), column, "left")
                broken = F.coalesce(broken, F.when(F.col(column).isNull() | F.col(f"_no_{column}"), F.lit(f"orphan:{column}")))
        rows = rows.withColumn("_broken", broken)
        rejected.append(rows.where("_broken IS NOT NULL")
                        .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"), F.col("_broken").alias("rule")))
        loaded = _canonical(_with_defaults(rows.where("_broken IS NULL"), table), table)
        clean[table] = persist(table, loaded) if persist else loaded
    return Tables(**clean), _union(rejected)


def load_tables_validated(spark: SparkSession, raw_path: str, target: str) -> DataFrame:
    """Validate the raw tables under ``raw_path`` and load the clean rows under ``target``.

    Every raw table is read once, to write its rows with the rules they break
    under ``target/_judged``, beside the lists of repeated keys and missing parents. Each table and the ``quarantine`` of rejected rows (table, key, rule) are
    written once under ``target/<name>`` (see :func:`write_once`); a rerun
    after a stop reuses every table already complete and writes only the
    rest, so nothing loads twice and nothing is deleted. Returns per-table
    counts; :func:`loaded_tables` reads the loaded snapshot.
    """
    raw = load_tables(spark, raw_path)
    written: dict[str, DataFrame] = {}

    def persist(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_once(df, f"{target.rstrip('/')}/{name}")
        return written[name]

    judged: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        judged[name] = write_once(df, f"{target.rstrip('/')}/_judged/{name}")
        return judged[name]

    _, rejected = clean_tables(raw, persist, keep)
    write_once(rejected, f"{target.rstrip('/')}/quarantine")
    read = _union([judged[n].agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(n).alias("table_name"),
                                                                                "rows_read")
                   for n in ENTITY_TABLES])
    kept = _union([written[n].agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(n).alias("table_name"),
                                                                                 "rows_loaded")
                   for n in ENTITY_TABLES])
    return (read.join(kept, "table_name")
            .select("table_name", "rows_read", "rows_loaded",
                    (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected")))


def loaded_tables(spark: SparkSession, target: str) -> Tables:
    """The snapshot written by :func:`load_tables_validated` under ``target``."""
    return Tables(**{n: spark.read.parquet(complete_attempts(spark, f"{target.rstrip('/')}/{n}")[0])
                     for n in ENTITY_TABLES})


def run_check_violations(spark: SparkSession, path: str) -> DataFrame:
    return check_violations(load_tables(spark, path))


def run_column_violations(spark: SparkSession, path: str) -> DataFrame:
    return column_violations(load_tables(spark, path))


def run_uniqueness_violations(spark: SparkSession, path: str) -> DataFrame:
    return uniqueness_violations(load_tables(spark, path))


def run_orphan_rows(spark: SparkSession, path: str) -> DataFrame:
    return orphan_rows(load_tables(spark, path))


def run_integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    """Audit all seven tables and write the violations table to a new run folder."""
    out = new_run_dir(spark, "integrity_audit")
    integrity_audit(load_tables(spark, path)).write.parquet(table_path(out, "violations"))
    return read_table(spark, out, "violations")


def run_request_violations(spark: SparkSession, path: str) -> DataFrame:
    return request_violations(read_table(spark, path, "profile_updates"))


def run_table_presence(spark: SparkSession, path: str) -> DataFrame:
    return table_presence(spark, path)


def run_row_count_audit(spark: SparkSession, path: str) -> DataFrame:
    return row_count_audit(spark, path)


def run_setup_check(spark: SparkSession, path: str) -> DataFrame:
    return setup_check(spark, path)


def run_load_tables(spark: SparkSession, path: str) -> DataFrame:
    return load_tables_validated(spark, path, resumable_dir(spark, "load_tables"))


# Reference SQL (DuckDB dialect), used by the test suite.

CHECK_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, user_id AS row_key, 'email_format' AS rule FROM users
    WHERE NOT (email LIKE '%@_%._%')
  UNION ALL SELECT 'users', user_id, 'phone_length' FROM users
    WHERE NOT regexp_full_match(phone_number, '[0-9]{11}')
  UNION ALL SELECT 'caregivers', caregiver_user_id, 'rate_nonnegative' FROM caregivers WHERE hourly_rate < 0
  UNION ALL SELECT 'caregivers', caregiver_user_id, 'rating_range' FROM caregivers WHERE rating < 0 OR rating > 5
  UNION ALL SELECT 'jobs', job_id, 'age_range' FROM jobs WHERE dependent_age < 0 OR dependent_age > 200
  UNION ALL SELECT 'jobs', job_id, 'time_range' FROM jobs WHERE preferred_time_start >= preferred_time_end
  UNION ALL SELECT 'appointments', appointment_id, 'hours_range' FROM appointments
    WHERE work_hours <= 0 OR work_hours > 24
  UNION ALL SELECT 'appointments', appointment_id, 'cost_nonnegative' FROM appointments WHERE total_cost < 0
)
"""

ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'caregivers' AS table_name, caregiver_user_id AS row_key, 'orphan:caregiver_user_id' AS rule
    FROM caregivers c WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.caregiver_user_id)
  UNION ALL SELECT 'members', member_user_id, 'orphan:member_user_id'
    FROM members m WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = m.member_user_id)
  UNION ALL SELECT 'addresses', address_id, 'orphan:member_user_id'
    FROM addresses a WHERE a.member_user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_user_id = a.member_user_id)
  UNION ALL SELECT 'jobs', job_id, 'orphan:member_user_id'
    FROM jobs j WHERE j.member_user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_user_id = j.member_user_id)
  UNION ALL SELECT 'applications', application_id, 'orphan:caregiver_user_id'
    FROM applications a WHERE a.caregiver_user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM caregivers c WHERE c.caregiver_user_id = a.caregiver_user_id)
  UNION ALL SELECT 'applications', application_id, 'orphan:job_id'
    FROM applications a WHERE a.job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = a.job_id)
  UNION ALL SELECT 'appointments', appointment_id, 'orphan:caregiver_user_id'
    FROM appointments a WHERE a.caregiver_user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM caregivers c WHERE c.caregiver_user_id = a.caregiver_user_id)
  UNION ALL SELECT 'appointments', appointment_id, 'orphan:member_user_id'
    FROM appointments a WHERE a.member_user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_user_id = a.member_user_id)
)
"""

UNIQUENESS_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, user_id AS row_key, 'duplicate_email' AS rule FROM users
    WHERE lower(email) IN (SELECT lower(email) FROM users GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'applications', application_id, 'duplicate_application' FROM applications
    WHERE (caregiver_user_id, job_id) IN
      (SELECT (caregiver_user_id, job_id) FROM applications GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'users', user_id, 'duplicate_key' FROM users
    WHERE user_id IN (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'caregivers', caregiver_user_id, 'duplicate_key' FROM caregivers
    WHERE caregiver_user_id IN (SELECT caregiver_user_id FROM caregivers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'members', member_user_id, 'duplicate_key' FROM members
    WHERE member_user_id IN (SELECT member_user_id FROM members GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'addresses', address_id, 'duplicate_key' FROM addresses
    WHERE address_id IN (SELECT address_id FROM addresses GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'jobs', job_id, 'duplicate_key' FROM jobs
    WHERE job_id IN (SELECT job_id FROM jobs GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'applications', application_id, 'duplicate_key' FROM applications
    WHERE application_id IN (SELECT application_id FROM applications GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'appointments', appointment_id, 'duplicate_key' FROM appointments
    WHERE appointment_id IN (SELECT appointment_id FROM appointments GROUP BY 1 HAVING count(*) > 1)
)
"""

ROW_COUNT_AUDIT_SQL = """
SELECT * FROM (
  SELECT 'users' AS table_name, count(*) AS row_count FROM users
  UNION ALL SELECT 'caregivers', count(*) FROM caregivers
  UNION ALL SELECT 'members', count(*) FROM members
  UNION ALL SELECT 'addresses', count(*) FROM addresses
  UNION ALL SELECT 'jobs', count(*) FROM jobs
  UNION ALL SELECT 'applications', count(*) FROM applications
  UNION ALL SELECT 'appointments', count(*) FROM appointments
), LATERAL (SELECT row_count >= 10 AS passed)
"""

REQUEST_VIOLATIONS_SQL = """
SELECT request_seq, rule FROM (
  SELECT request_seq, 'bad_gender' AS rule FROM profile_updates
    WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other', 'Prefer not to say')
  UNION ALL SELECT request_seq, 'bad_type' FROM profile_updates
    WHERE caregiving_type IS NOT NULL
      AND caregiving_type NOT IN ('babysitter', 'caregiver for elderly', 'playmate for children')
  UNION ALL SELECT request_seq, 'bad_rate' FROM profile_updates
    WHERE hourly_rate < 0 OR hourly_rate <> round(hourly_rate, 2)
  UNION ALL SELECT request_seq, 'bad_phone' FROM profile_updates
    WHERE phone_number IS NOT NULL AND NOT regexp_full_match(phone_number, '[0-9]{11}')
  UNION ALL SELECT request_seq, 'missing_role' FROM profile_updates
    WHERE role IS NULL OR role NOT IN ('caregiver', 'member')
)
"""
