"""Table-level checks: schema, expected months, strict positivity, reconciliation, presence,
repeated and corrected copies, and drift between summaries and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.dates import month_range_of_file
from tripflow.quality.rules import FAIL, PASS, violations
from tripflow.schema import CANONICAL_COLUMNS, EXPECTED_RAW_TYPES, SERVING_TRIP_COLUMNS


def _status(ok) -> F.Column:
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def check_date_range(raw: DataFrame, file_col: str = "source_file", time_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Per delivered file, raw trips picked up outside the month its name announces.

    Rows are first counted per file and pickup month with a partial aggregate;
    since the expected range is a whole month, a row lies outside it exactly when
    its pickup month differs. File names are parsed on that small result only.
    """
    months = raw.groupBy(file_col, F.date_trunc("month", F.col(time_col)).alias("_month")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    start, end = month_range_of_file(F.col(file_col))
    ranged = months.withColumns({"range_start": start, "range_end": end})
    m = F.col("_month")
    outside = m.isNotNull() & ((m < F.col("range_start")) | (m >= F.col("range_end")))
    out = ranged.groupBy(file_col, "range_start", "range_end").agg(
        F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).cast("bigint").alias("observed")
    )
    return out.withColumn("status", _status(F.col("observed") == 0)).select(
        F.col(file_col).alias("source_file"), "range_start", "range_end", "observed", "status"
    )


def check_strict_positive(trips: DataFrame) -> DataFrame:
    """Opt-in: stored distances and fares must be strictly positive (NULLs not counted)."""
    counts = trips.agg(
        violations(F.col("trip_distance") <= 0).alias("distance_positive"),
        violations(F.col("fare_amount") <= 0).alias("fare_positive"),
    )
    rows = F.array(
        *[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("observed"))
          for n in ("distance_positive", "fare_positive")]
    )
    return counts.select(F.inline(rows)).withColumn("status", _status(F.col("observed") == 0))


def _type_name(t: T.DataType) -> str:
    return {
        T.IntegerType(): "int", T.LongType(): "bigint", T.DoubleType(): "double", T.StringType(): "string",
        T.TimestampNTZType(): "timestamp_ntz", T.TimestampType(): "timestamp",
    }.get(t, t.simpleString())


def _alike(expected: T.DataType, actual: T.DataType) -> bool:
    stamps = (T.TimestampNTZType(), T.TimestampType())
    return expected == actual or (expected in stamps and actual in stamps)


def check_schema(spark: SparkSession, raw: DataFrame, expected: dict[str, T.DataType] = EXPECTED_RAW_TYPES) -> DataFrame:
    """Compare the raw schema with the expected one and count values that cannot be cast.

    Names match ignoring case. A column is 'missing', 'extra', 'mistyped' or 'ok';
    ``uncastable`` counts non-NULL values that become NULL (NaN included) when
    cast to the expected type (a NaN cast to an integer included), all columns
    in one aggregate pass.
    """
    actual = {f.name.lower(): f for f in raw.schema.fields}
    wanted = {k.lower(): (k, v) for k, v in expected.items()}
    rows, probes = [], []
    for key, (name, etype) in wanted.items():
        field = actual.get(key)
        if field is None:
            rows.append((name, _type_name(etype), None, "missing"))
            continue
        issue = "ok" if _alike(etype, field.dataType) else "mistyped"
        rows.append((name, _type_name(etype), _type_name(field.dataType), issue))
        src = F.col(f"`{field.name}`")
        cast = src.try_cast(etype)
        lost = src.isNotNull() & cast.isNull()
        probes.append((name, F.count_if(lost)))
    for key, field in actual.items():
        if key not in wanted:
            rows.append((field.name, None, _type_name(field.dataType), "extra"))
    schema = "column_name string, expected_type string, actual_type string, issue string"
    listing = spark.createDataFrame(rows, schema)
    if not probes:
        return listing.withColumn("uncastable", F.lit(0).cast("bigint"))
    counts = raw.agg(*[c.alias(n) for n, c in probes])
    long = counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("bigint").alias("uncastable")) for n, _ in probes
    ])))
    out = listing.join(long, "column_name", "left")
    return out.withColumn("uncastable", F.coalesce("uncastable", F.lit(0)).cast("bigint"))


def dq_reconcile_totals(trips: DataFrame, daily: DataFrame) -> DataFrame:
    """Per pickup date, stored trip rows against the daily total of the latest stamp."""
    trip_rows = trips.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    stamped = daily.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date", "metric_date").agg(
        F.sum("total_trips").alias("_total")
    )
    latest = stamped.groupBy("pickup_date").agg(
        F.max_by("_total", "metric_date").alias("daily_total")
    )
    joined = trip_rows.join(latest, "pickup_date", "full_outer")
    t = F.coalesce("trip_rows", F.lit(0)).cast("bigint")
    d = F.coalesce("daily_total", F.lit(0)).cast("bigint")
    return joined.select("pickup_date", t.alias("trip_rows"), d.alias("daily_total"), _status(t == d).alias("status"))


def dq_tables_present(spark: SparkSession, tables: dict[str, str | None]) -> DataFrame:
    """Whether each serving table can be read, its row count, and PASS/FAIL.

    ``tables`` maps a table name to its Parquet location (None when unknown). The
    trips table must also hold rows. Counting a Parquet table reads only footers.
    """
    rows = []
    for name, path in tables.items():
        count = None
        if path is not None:
            try:
                count = spark.read.parquet(path).count()
            except Exception:
                count = None
        present = count is not None
        ok = present and (name != "served_trips" or count > 0)
        rows.append((name, present, count, PASS if ok else FAIL))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint, status string")


def served_duplicate_rows(trips: DataFrame, columns=None) -> DataFrame:
    """Per pickup date, serving-trip rows that repeat another row in every served column.

    Rows are first counted per distinct row (NULL equals NULL) with a partial
    aggregate, then per date: ``trip_rows``, ``distinct_trips``, ``surplus_rows``
    (copies beyond the first) and ``repeated_groups`` (rows stored more than once).
    """
    cols = list(columns or SERVING_TRIP_COLUMNS)
    groups = trips.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy("pickup_date").agg(
        F.sum("_n").cast("bigint").alias("trip_rows"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("surplus_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )


def corrected_copies(trips: DataFrame, varying=("tip_amount", "total_amount"), columns=CANONICAL_COLUMNS,
                     time_col: str = "pickup_datetime") -> DataFrame:
    """Per pickup date, trips kept in several versions that differ only in ``varying``.

    A corrected re-delivery of a trip changes only its tip and total, so
    whole-row deduplication keeps both versions and the trip is counted twice.
    The input must hold distinct rows (as cleaned trips do); rows that agree on
    every other column are then the versions of one trip. Per date:
    ``trip_rows``, ``trips`` (distinct trips ignoring the varying columns),
    ``corrected_trips`` (trips with more than one version), ``extra_versions``
    (rows beyond one per trip) and a status that fails when any trip has several
    versions. Versions are counted per trip with a partial aggregate, so a trip
    delivered very many times is combined inside each task before it moves.
    """
    key = [c for c in columns if c in trips.columns and c not in set(varying)]
    groups = trips.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    out = groups.groupBy(F.to_date(F.col(time_col)).alias("pickup_date")).agg(
        F.sum(n).cast("bigint").alias("trip_rows"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(n > 1).alias("corrected_trips"),
        F.sum(n - 1).cast("bigint").alias("extra_versions"),
    )
    return out.withColumn("status", _status(F.col("corrected_trips") == 0))


def _stamp_date(df: DataFrame, column: str) -> F.Column:
    """A run stamp as a date; serving tables keep it as YYYY-MM-DD text."""
    c = F.col(column)
    if dict(df.dtypes).get(column) == "string":
        return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    return c.cast("date")


def stale_summaries(trips: DataFrame, zone_hour: DataFrame, daily: DataFrame) -> DataFrame:
    """Per pickup date, stored trip rows loaded after the latest summary run of that date.

    A summary describes the trips stored when it ran; rows loaded later (late
    deliveries, reruns) are not in it until it is recomputed. For each pickup
    date with stored trips: ``trip_rows``, ``latest_trip_load`` (largest
    processing date), the latest zone-hour and daily run stamps, the rows loaded
    after each (all rows when the date has no summary row) and a status that
    fails when either count is not zero. Trips are first counted per pickup and
    processing date with a partial aggregate, so only that small table meets the
    per-date stamps.
    """
    loads = (
        trips.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date", "processing_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    zh = zone_hour.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date").agg(
        F.max(_stamp_date(zone_hour, "report_date")).alias("zone_hour_stamp")
    )
    dl = daily.where(F.col("pickup_date").isNotNull()).groupBy("pickup_date").agg(
        F.max(_stamp_date(daily, "metric_date")).alias("daily_stamp")
    )
    joined = loads.join(zh, "pickup_date", "left").join(dl, "pickup_date", "left")
    n, load = F.col("_n"), F.col("processing_date")

    def loaded_after(stamp: str) -> F.Column:
        late = F.col(stamp).isNull() | (load > F.col(stamp))
        return F.sum(F.when(late, n).otherwise(F.lit(0))).cast("bigint")

    out = joined.groupBy("pickup_date").agg(
        F.sum(n).cast("bigint").alias("trip_rows"),
        F.max(load).alias("latest_trip_load"),
        F.max("zone_hour_stamp").alias("zone_hour_stamp"),
        F.max("daily_stamp").alias("daily_stamp"),
        loaded_after("zone_hour_stamp").alias("rows_after_zone_hour"),
        loaded_after("daily_stamp").alias("rows_after_daily"),
    )
    ok = (F.col("rows_after_zone_hour") == 0) & (F.col("rows_after_daily") == 0)
    return out.withColumn("status", _status(ok))


def summary_agreement(zone_hour: DataFrame, daily: DataFrame) -> DataFrame:
    """Per pickup date, the daily table's trips against the sum of the zone-hour trip counts.

    Both summaries are read at their latest run: per zone-hour group the rows of
    its greatest ``report_date`` (largest count among them), per date the daily
    rows of its greatest ``metric_date`` (their totals added). Every date found in
    either table gets a row; a side without rows counts 0. ``difference`` is
    daily minus zone-hour trips and the status fails unless it is 0. Each side is
    reduced with partial aggregates before the per-date join.
    """
    keys = ["pickup_date", "pu_location_id", "pickup_hour"]
    groups = (
        zone_hour.where(F.col("pickup_date").isNotNull() & F.col("report_date").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by("trip_count", F.struct("report_date", "trip_count")).alias("_count"))
    )
    zh = groups.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("zone_hour_groups"), F.sum("_count").alias("zone_hour_trips")
    )
    per_run = (
        daily.where(F.col("pickup_date").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy("pickup_date", "metric_date")
        .agg(F.sum("total_trips").alias("_trips"))
    )
    dl = per_run.groupBy(F.col("pickup_date").alias("_date")).agg(
        F.max_by("_trips", "metric_date").alias("daily_trips")
    )
    both = zh.join(dl, zh["pickup_date"] == dl["_date"], "full_outer")
    zone_trips = F.coalesce(F.col("zone_hour_trips"), F.lit(0)).cast("bigint")
    daily_trips = F.coalesce(F.col("daily_trips"), F.lit(0)).cast("bigint")
    return both.select(
        F.coalesce(F.col("pickup_date"), F.col("_date")).alias("pickup_date"),
        F.coalesce(F.col("zone_hour_groups"), F.lit(0)).cast("bigint").alias("zone_hour_groups"),
        zone_trips.alias("zone_hour_trips"),
        daily_trips.alias("daily_trips"),
        (daily_trips - zone_trips).alias("difference"),
        _status(daily_trips == zone_trips).alias("status"),
    )


def zone_hour_drift(trips: DataFrame, zone_hour: DataFrame) -> DataFrame:
    """Per pickup date, zone-hour groups whose stored trip count disagrees with the trips.

    The stored side takes, per (date, zone, hour), the rows of its latest run
    stamp (largest ``report_date`` text) and their largest trip count; the
    recomputed side counts stored trips per group. ``missing_groups`` have trips
    but no stored row, ``extra_groups`` a stored row but no trips,
    ``changed_groups`` both with different counts. Trips and stored rows without
    a pickup date are left out.
    """
    keys = ["pickup_date", "pu_location_id", "pickup_hour"]
    # One aggregate finds the latest stamp and its largest count together: the
    # ordering struct compares the stamp first, then the count.
    stored = (
        zone_hour.where(F.col("pickup_date").isNotNull() & F.col("report_date").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by("trip_count", F.struct("report_date", "trip_count")).alias("stored_count"))
    )
    recomputed = trips.where(F.col("pickup_date").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    s, r = stored.alias("s"), recomputed.alias("r")
    both = s.join(r, [s[k].eqNullSafe(r[k]) for k in keys], "full_outer").select(
        F.coalesce(F.col("s.pickup_date"), F.col("r.pickup_date")).alias("pickup_date"),
        F.col("s.stored_count").alias("stored_count"),
        F.col("r.trip_rows").alias("trip_rows"),
    )
    out = both.groupBy("pickup_date").agg(
        F.count("stored_count").alias("stored_groups"),
        F.count("trip_rows").alias("recomputed_groups"),
        F.count_if(F.col("stored_count").isNull()).alias("missing_groups"),
        F.count_if(F.col("trip_rows").isNull()).alias("extra_groups"),
        F.count_if(F.col("stored_count") != F.col("trip_rows")).alias("changed_groups"),
    )
    ok = (F.col("missing_groups") + F.col("extra_groups") + F.col("changed_groups")) == 0
    return out.withColumn("status", _status(ok))
