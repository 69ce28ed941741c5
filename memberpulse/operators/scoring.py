"""Behaviour scoring: route events to models, keep running scores, take peaks.

Each member starts at a base score (10) in every model and gains the model's
points for each routed event. Three routings exist:

* by type: an event goes to every model with a rule for its exact type;
* all models: an event goes to every model, earning 0 where no rule applies;
* addressed: an event goes only to the model named in its `model_id` text.

Running scores use the skew-safe totals of `ordered`, so a member holding a large
share of all events is spread over many tasks. An event that scores in many
models is moved and sorted once, with its points in all of them side by side; it
becomes a row for each model only afterwards. There, members with few events stay
whole in one task, so only busy ones need totals of their earlier events. Peaks and
latest scores are aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberpulse.functions import is_decimal_integer, time_bucket
from memberpulse.operators.ordered import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    running_total,
    totals_before,
)
from memberpulse.operators.whole_members import members_to_spread
from memberpulse.sources.rules import model_ids, rule_totals

BASE_SCORE = 10

# Models whose scores are summed side by side; further models make further groups.
GROUP = "_group"
MODELS_A_GROUP = 32

ROUTED_COLUMNS = ["model_id", "member_id", "ts", "seq", "event_type", "points"]
RUNNING_COLUMNS = ["model_id", "member_id", "ts", "seq", "score"]
PEAK_COLUMNS = ["model_id", "member_id", "window_start", "window_end", "score"]


def _keyed(events: DataFrame) -> DataFrame:
    """The event columns scoring needs; narrower rows shuffle less."""
    return events.select("member_id", "event_type", "ts", "seq")


def route_to_models(events: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (event, model with a rule for its exact type), with summed points."""
    totals = rule_totals(rules)
    return _keyed(events).join(totals, "event_type").select(*ROUTED_COLUMNS)


def fan_out_all_models(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Every event copied to every model, with the model's points for its type or 0."""
    ids = model_ids(rules).agg(F.collect_set("model_id").alias("_models"))  # one row
    totals = rule_totals(rules)
    fanned = (_keyed(events).join(F.broadcast(ids))
              .select("member_id", "event_type", "ts", "seq", F.explode("_models").alias("model_id")))
    return (fanned.join(totals, ["model_id", "event_type"], "left")
            .withColumn("points", F.coalesce(F.col("points"), F.lit(0).cast("long")))
            .select(*ROUTED_COLUMNS))


def _addressed_model(events: DataFrame) -> DataFrame:
    text_ok = is_decimal_integer("model_id")
    return events.withColumn(
        "_addr", F.when(text_ok, F.trim(F.col("model_id")).try_cast("long")))


def unknown_model_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Events whose addressed model is missing, not an integer, or not in the rules."""
    known = (model_ids(rules).withColumnRenamed("model_id", "_addr")
             .withColumn("_known", F.lit(True)))
    reason = (F.when(F.col("model_id").isNull(), F.lit("missing"))
              .when(~is_decimal_integer("model_id"), F.lit("not_integer"))
              .when(F.col("_known").isNull(), F.lit("unknown")))
    return (_addressed_model(events).join(known, "_addr", "left")
            .select("seq", "member_id", "model_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def addressed_rule_lookup(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Events naming a known model, with that model's points for their type or 0."""
    known = model_ids(rules).withColumnRenamed("model_id", "_addr")
    totals = rule_totals(rules).withColumnRenamed("model_id", "_addr")
    addressed = _addressed_model(events.select("member_id", "event_type", "ts", "seq",
                                               "model_id"))
    return (addressed.join(known, "_addr")
            .join(totals, ["_addr", "event_type"], "left")
            .select(F.col("_addr").alias("model_id"), "member_id", "ts", "seq",
                    "event_type",
                    F.coalesce(F.col("points"), F.lit(0).cast("long")).alias("points")))


def running_from_routed(routed: DataFrame, base: int = BASE_SCORE,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Running score per (model, member) in `(ts, seq)` order, this event included.

    Identical repeated rows each add their points and get consecutive scores.
    `keep` carries further routed columns (for example `points`).
    """
    scored = running_total(routed, ["model_id", "member_id"], ["ts", "seq"], "points",
                           "_total", time_bucket("ts", bucket_seconds), keep_bucket=True)
    return scored.select(*RUNNING_COLUMNS[:4],
                         (F.lit(base).cast("long") + F.col("_total")).alias("score"),
                         *keep, BUCKET)


def running_scores(events: DataFrame, rules: DataFrame, base: int = BASE_SCORE) -> DataFrame:
    """Running scores under by-type routing."""
    return scored(events, rules, "by_type", base).select(*RUNNING_COLUMNS)


def _slots(vector: str) -> list[Column]:
    return [F.get(vector, F.lit(i)) for i in range(MODELS_A_GROUP)]


def _part(whole: Column) -> Column:
    return F.slice(whole, F.col(GROUP) * MODELS_A_GROUP + 1, F.lit(MODELS_A_GROUP))


def _points_by_type(rules: DataFrame, all_models: bool) -> Column:
    """The rules as one value: `models`, for each event type its `points` in these models, and those of an `unknown` type."""
    missing = F.lit(0 if all_models else None).cast("long")
    models = model_ids(rules).agg(F.array_sort(F.collect_set("model_id")).alias("models"))
    by_type = (rule_totals(rules).where("model_id IS NOT NULL").groupBy("event_type")
               .agg(F.map_from_entries(F.collect_list(F.struct("model_id", "points"))).alias("_of")))
    lists = by_type.crossJoin(models).select("event_type", F.transform(
        "models", lambda m: F.coalesce(F.col("_of")[m], missing)).alias("_points"))
    points = lists.agg(F.map_from_entries(F.collect_list(F.struct("event_type", "_points"))).alias("points"))
    unknown = F.transform("models", lambda m: F.lit(0).cast("long")) if all_models else F.lit(None).cast("array<long>")
    return models.crossJoin(points).select(F.struct("models", "points", unknown.alias("unknown"))).scalar()


def _grouped(events: DataFrame, rules: DataFrame, routing: str, columns: list[str]) -> tuple[DataFrame, Column, Column]:
    """A row for each event that scores and each group of models, and how to look up its points and its models."""
    table = _points_by_type(rules, routing == "all")
    known = F.coalesce(table["points"][F.col("event_type")], table["unknown"])
    groups = F.sequence(F.lit(0), F.floor((F.size(table["models"]) - 1) / MODELS_A_GROUP).cast("int"))
    rows = events.select(*columns, "event_type").where(known.isNotNull()).withColumn(GROUP, F.explode(groups))
    return rows, _part(known), _part(table["models"])


def score_vectors(events: DataFrame, rules: DataFrame, routing: str = "by_type", keys: tuple[str, ...] = ("member_id",),
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per event and group of models: `models`, its `points` there and the running totals `before` + `upto`.

    `nth` is the event's place in its bucket, the same in all groups.

    Totals run over the events with the same `keys`, of which `member_id` is one,
    this event included. `points` is null for a model that the event does not go to.
    A member with few events has one bucket, and nothing before it.
    """
    place = [*keys, GROUP, BUCKET]
    busy = F.broadcast(members_to_spread(events).withColumn("_busy", F.lit(True)))
    bucket = F.when(F.col("_busy"), time_bucket("ts", bucket_seconds)).otherwise(0)
    rows, points, models = _grouped(events.join(busy, "member_id", "left").withColumn(BUCKET, bucket), rules, routing,
                                    [*keys, BUCKET, "ts", "seq"])
    spread, _, _ = _grouped(events.join(busy, "member_id").withColumn(BUCKET, bucket), rules, routing, [*keys, BUCKET])
    # Moved and sorted while they are narrow; the points are looked up where they are summed.
    ordered = rows.repartition(*place).sortWithinPartitions(*place, "ts", "seq").withColumn("points", points)
    upto = Window.partitionBy(*place).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ordered.select(*place, "ts", "seq", "points", F.row_number().over(upto).alias("nth"), F.array(*[F.sum(p).over(upto) for p in _slots("points")]).alias("upto"))
    before = totals_before(spread.withColumn("points", points), [*keys, GROUP], _slots("points"))
    nothing = F.array(*[F.lit(0).cast("long")] * MODELS_A_GROUP)
    return (summed.join(before, place, "left").withColumn("before", F.coalesce("before", nothing))
            .withColumn("models", models))


def vector_sums(events: DataFrame, rules: DataFrame, routing: str, keys: tuple[str, ...]) -> DataFrame:
    """All points of the events with the same `keys`, in each group of `models`."""
    rows, points, models = _grouped(events, rules, routing, list(keys))
    sums = [F.sum(p).alias(f"_p{i}") for i, p in enumerate(_slots("points"))]
    return (rows.withColumn("points", points).groupBy(*keys, GROUP).agg(*sums)
            .select(*keys, models.alias("models"), F.array(*[f"_p{i}" for i in range(len(sums))]).alias("points")))


def reached(i: Column) -> Column:
    """The running total of the `i`-th model of a score vector."""
    return F.get("before", i) + F.get("upto", i)


def one_row_a_model(vectors: DataFrame, columns: list[str], score: Column, vector: str = "points") -> DataFrame:
    """Vectors as rows with `model_id`, `score` and the value of `vector`, one for each model where that is not null.

    `score` may take its own place in other vectors from `_i`.
    """
    return (vectors.select("*", F.posexplode(vector).alias("_i", "_value")).where("_value IS NOT NULL")
            .select(F.get("models", F.col("_i")).alias("model_id"), *columns, score.cast("long").alias("score"),
                    F.col("_value").alias(vector)))


def vector_peaks(vectors: DataFrame, rules: DataFrame, window_seconds: int, keys: tuple[str, ...] = ("member_id",),
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, with_sums: bool = False) -> DataFrame:
    """Largest totals of score vectors in each window, as `points` beside their `models`; null where nothing scored.

    `with_sums` adds what the events of the window give, as `sums`.
    """
    window = F.window("ts", f"{window_seconds} seconds").alias("w")
    place = [*keys, GROUP, *([BUCKET] if bucket_seconds % window_seconds == 0 else [])]
    peaks = [F.max(F.when(p.isNotNull(), reached(F.lit(i)))).alias(f"_p{i}") for i, p in enumerate(_slots("points"))]
    sums = [F.sum(p).alias(f"_s{i}") for i, p in enumerate(_slots("points"))] if with_sums else []
    return vectors.groupBy(*place, window).agg(*peaks, *sums).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        _part(_points_by_type(rules, False)["models"]).alias("models"),
        F.array(*[f"_p{i}" for i in range(len(peaks))]).alias("points"),
        *([F.array(*[f"_s{i}" for i in range(len(sums))]).alias("sums")] if with_sums else []))


def peaks_of(events: DataFrame, rules: DataFrame, window_seconds: int, routing: str = "by_type",
             base: int = BASE_SCORE) -> DataFrame:
    """Peak scores of events (see `peak_scores`), found for all models of an event at once."""
    if routing == "addressed":
        return peak_scores(scored(events, rules, routing, base), window_seconds)
    peaks = vector_peaks(score_vectors(events, rules, routing), rules, window_seconds)
    return one_row_a_model(peaks, PEAK_COLUMNS[1:4], F.col("_value") + base).select(*PEAK_COLUMNS)


def scored(events: DataFrame, rules: DataFrame, routing: str = "by_type",
           base: int = BASE_SCORE) -> DataFrame:
    """Running scores with `points` and the ordering bucket, for peaks and summaries."""
    if routing == "addressed":
        return running_from_routed(addressed_rule_lookup(events, rules), base, keep=("points",))
    vectors = score_vectors(events, rules, routing)
    return one_row_a_model(vectors, ["member_id", "ts", "seq", BUCKET, GROUP], reached(F.col("_i")) + base)


def all_model_running_scores(events: DataFrame, rules: DataFrame,
                             base: int = BASE_SCORE) -> DataFrame:
    """Running scores of every event in every model (zero-point events repeat)."""
    return scored(events, rules, "all", base).select(*RUNNING_COLUMNS)


def addressed_running_scores(events: DataFrame, rules: DataFrame,
                             base: int = BASE_SCORE) -> DataFrame:
    """Running scores in the model each event names; one row per addressed event."""
    return running_from_routed(addressed_rule_lookup(events, rules), base).select(*RUNNING_COLUMNS)


def peak_scores(running: DataFrame, window_seconds: int,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Largest running score per (model, member, epoch-aligned window of ts).

    Windows are half-open and empty ones give no row. When the running scores
    still carry their ordering bucket and the window nests inside it, the
    grouping reuses the running-score partitioning and adds no shuffle.
    """
    w = F.window("ts", f"{window_seconds} seconds")
    nested = BUCKET in running.columns and bucket_seconds % window_seconds == 0
    placed = [c for c in (BUCKET, GROUP) if nested and c in running.columns]
    keys = ["model_id", "member_id", *placed]
    return (running.groupBy(*keys, w.alias("w"))
            .agg(F.max("score").alias("score"))
            .select("model_id", "member_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "score"))


def latest_from_routed(routed: DataFrame, base: int = BASE_SCORE) -> DataFrame:
    """Final score (base plus all points) and last event time per (model, member).

    Order-free: a sum and a max, partially aggregated before the shuffle.
    """
    return (routed.groupBy("model_id", "member_id")
            .agg((F.lit(base).cast("long") + F.sum("points")).alias("score"),
                 F.max("ts").alias("last_ts")))


def latest_scores(events: DataFrame, rules: DataFrame, base: int = BASE_SCORE) -> DataFrame:
    """Latest score per (model, member) under by-type routing."""
    return latest_from_routed(route_to_models(events, rules), base)


def lifetime_peak_and_latest(events: DataFrame, rules: DataFrame,
                             base: int = BASE_SCORE) -> DataFrame:
    """Per (model, member): highest running score, final score and routed event count."""
    running = scored(events, rules, "by_type", base)
    return (running.groupBy("model_id", "member_id")
            .agg(F.max("score").alias("peak_score"),
                 (F.lit(base).cast("long") + F.sum("points")).alias("latest_score"),
                 F.count(F.lit(1)).alias("events")))


def score_lists_per_event(events: DataFrame, rules: DataFrame,
                          base: int = BASE_SCORE) -> DataFrame:
    """Each routed event with its running scores in all its models, by model id.

    Exact repeats stay separate rows. An event has its scores side by side from
    the start; only with more models than one group holds are they brought together.
    """
    def score(points: Column, i: Column) -> Column:
        return F.when(points.isNotNull(), F.struct(F.get("models", i).alias("model_id"),
                                                   (reached(i) + base).cast("long").alias("score")))

    event = ["member_id", "ts", "seq"]
    lists = score_vectors(events, rules).select(*event, BUCKET, GROUP, "nth", F.array_compact(
        F.transform("points", score)).alias("scores"))
    if model_ids(rules).count() > MODELS_A_GROUP:
        lists = lists.groupBy(*event, BUCKET, "nth").agg(F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct(GROUP, "scores"))), lambda part: part["scores"])).alias("scores"))
    return lists.select(*event, "scores")


def upsert_current_scores(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge latest scores into a current-score table, replacing scores by key.

    New rows win with `updated_at = last_ts`; keys without a new score keep
    their snapshot row. Merging the same latest scores again changes nothing.
    """
    new = latest.select("model_id", "member_id", F.col("score").alias("_new_score"),
                        F.col("last_ts").alias("_new_at"))
    merged = snapshot.join(new, ["model_id", "member_id"], "full_outer")
    return merged.select(
        "model_id", "member_id",
        F.when(F.col("_new_score").isNotNull(), F.col("_new_score"))
        .otherwise(F.col("score")).alias("score"),
        F.when(F.col("_new_score").isNotNull(), F.col("_new_at"))
        .otherwise(F.col("updated_at")).alias("updated_at"))


def add_new_events(saved: DataFrame, arrived: DataFrame, rules: DataFrame,
                   base: int = BASE_SCORE) -> DataFrame:
    """Saved scores continued with the events that arrived after each was saved.

    `arrived` are canonical events with their `ingest_time`. Keys without a
    saved score start at `base`. Adding the same events again changes nothing.
    """
    # Summed per arrival time before the join, which then moves fewer rows of a busy member.
    points = (arrived.select("member_id", "event_type", "ingest_time").join(rule_totals(rules), "event_type")
              .groupBy("model_id", "member_id", "ingest_time")
              .agg(F.sum("points").alias("_points")))
    known = saved.select("model_id", "member_id", F.col("updated_at").alias("_saved_at"))
    new = (points.join(known, ["model_id", "member_id"], "left")
           .where(F.col("_saved_at").isNull() | (F.col("ingest_time") > F.col("_saved_at")))
           .groupBy("model_id", "member_id")
           .agg(F.sum("_points").alias("_points"), F.max("ingest_time").alias("_at")))
    return saved.join(new, ["model_id", "member_id"], "full_outer").select(
        "model_id", "member_id",
        (F.coalesce("score", F.lit(base).cast("long")) + F.coalesce("_points", F.lit(0))).alias("score"),
        F.coalesce("_at", "updated_at").alias("updated_at"))
