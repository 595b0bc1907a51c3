"""Data-quality checks of the catalogue: broken references, repeated rows, unusable
periods and values, each row tagged with every reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import is_status
from lotwatch.operators.joins import bounded_broadcast
from lotwatch.params import AlertParams
from lotwatch.sources.tables import Tables


def reasons_array(*tagged: tuple[Column, str]) -> Column:
    """The alphabetically sorted tags whose condition holds (NULL counts as false)."""
    tags = [F.when(cond, F.lit(tag)) for cond, tag in tagged]
    return F.array_sort(F.filter(F.array(*tags), lambda x: x.isNotNull()))


def hierarchy_anomalies(t: Tables) -> DataFrame:
    """Listings whose parent link is broken: self-parented, a missing parent, or a parent
    that is itself a child."""
    parents = t.listing.select(F.col("listing_id").alias("parent_id"),
                               F.col("parent_id").alias("grand_id"), F.lit(True).alias("__found"))
    linked = t.listing.filter(F.col("parent_id").isNotNull()).select("listing_id", "parent_id")
    rows = linked.join(parents, "parent_id", "left")
    reason = (F.when(F.col("parent_id") == F.col("listing_id"), F.lit("self_parent"))
              .when(F.col("__found").isNull(), F.lit("missing_parent"))
              .when(F.col("grand_id").isNotNull(), F.lit("parent_is_child")))
    return (rows.select("listing_id", "parent_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def parents_without_airport(t: Tables) -> DataFrame:
    """Parents with children but no bridge row to an existing airport."""
    roots = t.listing.filter(F.col("parent_id").isNull()).select("listing_id")
    children = (t.listing.filter(F.col("parent_id").isNotNull())
                .filter(F.col("parent_id") != F.col("listing_id"))
                .groupBy(F.col("parent_id").alias("listing_id"))
                .agg(F.count(F.lit(1)).alias("children")))
    parents = roots.join(children, "listing_id")
    places = bounded_broadcast(t.place.select("place_id"))
    valid = t.listing_place.join(places, "place_id", "left_semi").select("listing_id")
    bridge_rows = t.listing_place.groupBy("listing_id").agg(F.count(F.lit(1)).alias("bridge_rows"))
    return (parents.join(valid, "listing_id", "left_anti").join(bridge_rows, "listing_id", "left")
            .select("listing_id", "children",
                    F.coalesce("bridge_rows", F.lit(0)).cast("long").alias("bridge_rows")))


# Every reference column of the catalogue and the key it should name.
REFERENCES = [
    ("listing", "parent_id", "listing", "listing_id"),
    ("listing_price", "listing_id", "listing", "listing_id"),
    ("schedule", "listing_id", "listing", "listing_id"),
    ("listing_attr", "listing_id", "listing", "listing_id"),
    ("listing_place", "listing_id", "listing", "listing_id"),
    ("schedule_price", "schedule_id", "schedule", "schedule_id"),
    ("availability", "schedule_id", "schedule", "schedule_id"),
    ("listing_place", "place_id", "place", "place_id"),
]


def dangling_references(t: Tables) -> DataFrame:
    """Rows and distinct values of each reference column that name no existing row.

    Values are reduced to ``(value, rows)`` before the anti-join, so a hot key crosses
    the shuffle as a single row."""
    parts = []
    for table, column, target, key in REFERENCES:
        values = (t.get(table).filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
        targets = t.get(target).select(F.col(key).alias("__v"))
        missing = values.join(targets, "__v", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("dangling_rows"),
                                 F.count(F.lit(1)).alias("dangling_values"))
                     .select(F.lit(table).alias("ref_table"), F.lit(column).alias("ref_column"),
                             "dangling_rows", "dangling_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conflicting_mode_flags(t: Tables, p: AlertParams) -> DataFrame:
    """Listings with the booking-mode attribute repeated, and whether the copies disagree."""
    flags = t.listing_attr.filter(F.col("attr_key") == F.lit(p.mode_attr_key))
    yes = F.coalesce(is_status("attr_value", p.yes_flag), F.lit(False))
    # Rows are counted per distinct value first (map-side), so a listing with very many
    # flag rows reaches the final aggregate as one row per spelling; the value array is
    # then rebuilt from the counts.
    per_value = flags.groupBy("listing_id", "attr_value").agg(F.count(F.lit(1)).alias("n"))
    repeated = F.when(F.col("attr_value").isNotNull(),
                      F.array_repeat("attr_value", F.col("n").cast("int")))
    return (per_value.groupBy("listing_id")
            .agg(F.sum("n").alias("flag_rows"),
                 (F.bool_or(yes) & F.bool_or(~yes)).alias("conflicting"),
                 F.array_sort(F.flatten(F.collect_list(repeated))).alias("values"))
            .filter(F.col("flag_rows") >= 2))


def duplicate_base_prices(t: Tables) -> DataFrame:
    """Listings with more than one base price row."""
    return (t.listing_price.groupBy("listing_id")
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.countDistinct("base_price").alias("distinct_prices"),
                 F.min("base_price").alias("min_price"), F.max("base_price").alias("max_price"))
            .filter(F.col("price_rows") >= 2))


AVAILABILITY_COLUMNS = ["schedule_id", "slot_date", "slot_end", "capacity", "booked", "available"]


def tag_availability(t: Tables) -> DataFrame:
    """Every availability row, repeats kept, with the sorted reasons it is suspect."""
    known = t.schedule.select("schedule_id", F.lit(True).alias("__known")).distinct()
    rows = t.availability.join(known, "schedule_id", "left")
    c, b, a = F.col("capacity"), F.col("booked"), F.col("available")
    reasons = reasons_array(
        (F.col("slot_date").isNull() | F.col("slot_end").isNull() | c.isNull() | b.isNull()
         | a.isNull(), "null_field"),
        ((c < 0) | (b < 0), "negative"),
        (b > c, "overbooked"),
        (a != c - b, "mismatch"),
        (F.col("__known").isNull(), "unknown_schedule"))
    return rows.select(*AVAILABILITY_COLUMNS, reasons.alias("reasons"))


def availability_quarantine(t: Tables) -> DataFrame:
    """Availability rows with at least one reason to distrust them."""
    return tag_availability(t).filter(F.size("reasons") > 0)


def split_availability(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows (the six columns, unchanged) and quarantined rows (with reasons)
    as two tables and return the quarantined table as written.

    Each table is one filtered pass over the source. Tagging is deterministic, so over
    immutable files (Parquet, or a landed snapshot of a changing source) the two passes
    split the same rows: every row lands in exactly one table. This reads the source
    twice and writes it once, where materializing the tagged rows first would copy the
    largest table an extra time."""
    tagged = tag_availability(t)
    tagged.filter(F.size("reasons") == 0).select(*AVAILABILITY_COLUMNS) \
        .write.mode("overwrite").parquet(clean_path)
    tagged.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    return t.availability.sparkSession.read.parquet(quarantine_path)


def invalid_schedules(t: Tables) -> DataFrame:
    """Schedules whose period or owner is unusable."""
    owners = t.listing.select("listing_id", F.col("parent_id").alias("__owner_parent"),
                              F.lit(True).alias("__exists"))
    rows = t.schedule.join(owners, "listing_id", "left")
    reasons = reasons_array(
        (F.col("ends_at").isNull(), "no_end"),
        (F.col("ends_at") <= F.col("starts_at"), "ends_first"),
        (F.col("listing_id").isNull(), "no_listing"),
        (F.col("listing_id").isNotNull() & F.col("__exists").isNull(), "unknown_listing"),
        (F.col("__exists") & F.col("__owner_parent").isNull(), "parent_listing"))
    return (rows.select("schedule_id", "listing_id", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def overlapping_schedules(t: Tables, bucket_days: int = 7) -> DataFrame:
    """Pairs of schedules of one listing whose half-open periods overlap.

    A self-join on the listing alone would pair every two schedules of a busy listing.
    Instead each period is spread over the ``bucket_days`` buckets it touches and
    schedules meet only within a shared bucket; a pair is kept once, in the bucket where
    its overlap starts."""
    valid = t.schedule.filter(F.col("listing_id").isNotNull() & F.col("starts_at").isNotNull()
                              & F.col("ends_at").isNotNull()
                              & (F.col("ends_at") > F.col("starts_at")))
    def bucket(ts):
        days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
        return F.floor(days / F.lit(bucket_days)).cast("long")

    spread = valid.select("schedule_id", "listing_id", "starts_at", "ends_at",
                          F.explode(F.sequence(bucket(F.col("starts_at")),
                                               bucket(F.col("ends_at")))).alias("bucket"))
    a = spread.select(*[F.col(c).alias(f"a_{c}") for c in spread.columns])
    b = spread.select(*[F.col(c).alias(f"b_{c}") for c in spread.columns])
    pairs = a.join(b, (F.col("a_listing_id") == F.col("b_listing_id"))
                   & (F.col("a_bucket") == F.col("b_bucket"))
                   & (F.col("a_schedule_id") < F.col("b_schedule_id"))
                   & (F.col("a_starts_at") < F.col("b_ends_at"))
                   & (F.col("b_starts_at") < F.col("a_ends_at")))
    start = F.greatest("a_starts_at", "b_starts_at")
    return (pairs.filter(F.col("a_bucket") == bucket(start))
            .select(F.col("a_schedule_id").alias("schedule_a"),
                    F.col("b_schedule_id").alias("schedule_b"),
                    F.col("a_listing_id").alias("listing_id"), start.alias("overlap_start"),
                    F.least("a_ends_at", "b_ends_at").alias("overlap_end")))


def place_code_issues(t: Tables) -> DataFrame:
    """Airports whose code is missing, not three upper-case letters, or shared."""
    code_key = F.upper(F.trim(F.col("place_code")))
    shared = (t.place.filter(F.col("place_code").isNotNull())
              .groupBy(code_key.alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") >= 2))
    rows = t.place.withColumn("__key", code_key).join(shared, "__key", "left")
    reasons = reasons_array(
        (F.col("place_code").isNull(), "no_code"),
        (F.col("place_code").isNotNull() & ~F.col("place_code").rlike(r"^[A-Z]{3}\z"), "not_canonical"),
        (F.col("__n").isNotNull(), "shared_code"),
        (F.col("place_name").isNull(), "no_name"))
    return (rows.select("place_id", "place_code", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


# Hours at which the alert job is scheduled, local time.
SCHEDULED_HOURS = (6, 11, 15)


def run_log_audit(t: Tables, hours: tuple[int, ...] = SCHEDULED_HOURS) -> DataFrame:
    """Scheduled runs missing from or repeated in the run log, and runs logged at other
    hours. The expected calendar is generated in Spark from the log's first and last
    dates."""
    logged = (t.run_log.groupBy(F.to_date("run_time").alias("run_date"),
                                F.hour("run_time").alias("run_hour"))
              .agg(F.count(F.lit(1)).alias("logged")))
    span = t.run_log.agg(F.min(F.to_date("run_time")).alias("lo"),
                         F.max(F.to_date("run_time")).alias("hi"))
    expected = (span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
                .select("run_date", F.explode(F.array(*[F.lit(h) for h in hours])).alias("run_hour"))
                .withColumn("__expected", F.lit(True)))
    rows = expected.join(logged, ["run_date", "run_hour"], "full_outer")
    count = F.coalesce("logged", F.lit(0)).cast("long")
    return (rows.filter((F.col("__expected").isNull()) | (count != 1))
            .select("run_date", F.col("run_hour").cast("int").alias("run_hour"),
                    count.alias("logged")))


HIERARCHY_ANOMALIES_SQL = """
SELECT l.listing_id, l.parent_id,
       CASE WHEN l.parent_id = l.listing_id THEN 'self_parent'
            WHEN p.listing_id IS NULL THEN 'missing_parent'
            WHEN p.parent_id IS NOT NULL THEN 'parent_is_child' END AS reason
FROM listing l LEFT JOIN listing p ON p.listing_id = l.parent_id
WHERE l.parent_id IS NOT NULL
  AND (l.parent_id = l.listing_id OR p.listing_id IS NULL OR p.parent_id IS NOT NULL)"""

PARENTS_WITHOUT_AIRPORT_SQL = """
SELECT p.listing_id, (SELECT count(*) FROM listing c WHERE c.parent_id = p.listing_id
                        AND c.listing_id <> p.listing_id) AS children,
       (SELECT count(*) FROM listing_place b WHERE b.listing_id = p.listing_id) AS bridge_rows
FROM listing p
WHERE p.parent_id IS NULL
  AND EXISTS (SELECT 1 FROM listing c WHERE c.parent_id = p.listing_id
              AND c.listing_id <> p.listing_id)
  AND NOT EXISTS (SELECT 1 FROM listing_place b JOIN place pl ON pl.place_id = b.place_id
                  WHERE b.listing_id = p.listing_id)"""

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS ref_table, '{column}' AS ref_column, count(*) AS dangling_rows,
       count(DISTINCT {column}) AS dangling_values
FROM {table} WHERE {column} IS NOT NULL
  AND {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)"""
    for table, column, target, key in REFERENCES)

CONFLICTING_MODE_FLAGS_SQL = """
SELECT listing_id, count(*) AS flag_rows,
       bool_or(coalesce(lower(rtrim(attr_value)) = 'yes', false))
         AND bool_or(NOT coalesce(lower(rtrim(attr_value)) = 'yes', false)) AS conflicting,
       coalesce(list_sort(list(attr_value) FILTER (WHERE attr_value IS NOT NULL)),
                []::VARCHAR[]) AS "values"
FROM listing_attr WHERE attr_key = 38 GROUP BY listing_id HAVING count(*) >= 2"""

DUPLICATE_BASE_PRICES_SQL = """
SELECT listing_id, count(*) AS price_rows, count(DISTINCT base_price) AS distinct_prices,
       min(base_price) AS min_price, max(base_price) AS max_price
FROM listing_price GROUP BY listing_id HAVING count(*) >= 2"""

AVAILABILITY_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT a.schedule_id, a.slot_date, a.slot_end, a.capacity, a.booked, a.available,
         list_sort(list_filter([
           CASE WHEN a.slot_date IS NULL OR a.slot_end IS NULL OR a.capacity IS NULL
                  OR a.booked IS NULL OR a.available IS NULL THEN 'null_field' END,
           CASE WHEN a.capacity < 0 OR a.booked < 0 THEN 'negative' END,
           CASE WHEN a.booked > a.capacity THEN 'overbooked' END,
           CASE WHEN a.available <> a.capacity - a.booked THEN 'mismatch' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM schedule s WHERE s.schedule_id = a.schedule_id)
                THEN 'unknown_schedule' END], lambda x: x IS NOT NULL)) AS reasons
  FROM availability a) WHERE len(reasons) > 0"""

INVALID_SCHEDULES_SQL = """
SELECT * FROM (
  SELECT s.schedule_id, s.listing_id,
         list_sort(list_filter([
           CASE WHEN s.ends_at IS NULL THEN 'no_end' END,
           CASE WHEN s.ends_at <= s.starts_at THEN 'ends_first' END,
           CASE WHEN s.listing_id IS NULL THEN 'no_listing' END,
           CASE WHEN s.listing_id IS NOT NULL AND l.listing_id IS NULL THEN 'unknown_listing' END,
           CASE WHEN l.listing_id IS NOT NULL AND l.parent_id IS NULL THEN 'parent_listing' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM schedule s LEFT JOIN listing l ON l.listing_id = s.listing_id) WHERE len(reasons) > 0"""

OVERLAPPING_SCHEDULES_SQL = """
WITH v AS (SELECT * FROM schedule WHERE listing_id IS NOT NULL AND starts_at IS NOT NULL
           AND ends_at IS NOT NULL AND ends_at > starts_at)
SELECT a.schedule_id AS schedule_a, b.schedule_id AS schedule_b, a.listing_id,
       greatest(a.starts_at, b.starts_at) AS overlap_start, least(a.ends_at, b.ends_at) AS overlap_end
FROM v a JOIN v b ON a.listing_id = b.listing_id AND a.schedule_id < b.schedule_id
 AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at"""

PLACE_CODE_ISSUES_SQL = """
SELECT * FROM (
  SELECT p.place_id, p.place_code,
         list_sort(list_filter([
           CASE WHEN p.place_code IS NULL THEN 'no_code' END,
           CASE WHEN p.place_code IS NOT NULL AND NOT regexp_full_match(p.place_code, '[A-Z]{3}')
                THEN 'not_canonical' END,
           CASE WHEN (SELECT count(*) FROM place q WHERE q.place_code IS NOT NULL
                      AND upper(trim(q.place_code)) = upper(trim(p.place_code))) >= 2
                THEN 'shared_code' END,
           CASE WHEN p.place_name IS NULL THEN 'no_name' END], lambda x: x IS NOT NULL)) AS reasons
  FROM place p) WHERE len(reasons) > 0"""

RUN_LOG_AUDIT_SQL = """
WITH logged AS (SELECT CAST(run_time AS DATE) AS run_date, CAST(hour(run_time) AS INTEGER) AS run_hour,
                       count(*) AS logged FROM run_log GROUP BY 1, 2),
  expected AS (SELECT CAST(d AS DATE) AS run_date, h AS run_hour
               FROM range((SELECT min(CAST(run_time AS DATE)) FROM run_log),
                          (SELECT max(CAST(run_time AS DATE)) FROM run_log) + INTERVAL 1 DAY,
                          INTERVAL 1 DAY) r(d),
                    (VALUES (6), (11), (15)) hrs(h))
SELECT coalesce(e.run_date, l.run_date) AS run_date, coalesce(e.run_hour, l.run_hour) AS run_hour,
       coalesce(l.logged, 0) AS logged
FROM expected e FULL OUTER JOIN logged l ON l.run_date = e.run_date AND l.run_hour = e.run_hour
WHERE e.run_date IS NULL OR coalesce(l.logged, 0) <> 1"""
