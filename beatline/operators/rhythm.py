"""Heart rhythm from ordered beats: intervals, pauses and ventricular runs per hour, and episodes of one rhythm.

A recording may hold a large share of all beats, so nothing here orders a whole
recording.  Beats are ordered within their hour; what an hour must know about its
neighbours (the beat before it and the next two beats) comes from a table of one
row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.functions.classes import beat_class
from beatline.functions.joins import small_side
from beatline.session import stage

SAMPLES_PER_SECOND = 360
HOUR = 3600 * SAMPLES_PER_SECOND

#: Annotation symbols that mark a beat without belonging to one of the five classes.
UNCLASSED_BEATS = ["/", "f", "n"]
SUPRAVENTRICULAR, VENTRICULAR = 1, 2


def all_beats(parsed: DataFrame) -> DataFrame:
    """Valid annotation lines that mark a heartbeat, with ``label`` (null for beats outside the classes)."""
    return (parsed.withColumn("label", beat_class(F.col("symbol")))
            .filter(F.col("label").isNotNull() | F.col("symbol").isin(UNCLASSED_BEATS)))


def _neighbours_of_hours(placed: DataFrame) -> DataFrame:
    """Per record and hour with beats: ``before`` (the previous beat) and ``after`` (whether each of the next two beats is ventricular)."""
    edges = placed.groupBy("record_name", "hour").agg(
        F.max(F.struct("pos", "line_no", "ventricular")).alias("last"),
        F.min_by(F.array_compact(F.array("ventricular", "_next1")), F.struct("pos", "line_no")).alias("head"))
    hours = Window.partitionBy("record_name").orderBy("hour")
    none = F.array().cast("array<boolean>")
    following = F.concat(F.coalesce(F.lead("head", 1).over(hours), none), F.coalesce(F.lead("head", 2).over(hours), none))
    return edges.select("record_name", "hour", F.lag("last").over(hours).alias("before"), following.alias("after"))


def hourly_rhythm(beats: DataFrame) -> DataFrame:
    """One row per record and hour that has a beat, from ``(record_name, line_no, pos, label)`` beats.

    ``beats``, ``supraventricular`` and ``ventricular`` count beats;
    ``mean_bpm`` and ``longest_pause_seconds`` come from the intervals that end
    in the hour, also those that began before it.  ``ventricular_runs`` counts
    series of three or more successive ventricular beats that begin in the hour.
    """
    is_ventricular = F.coalesce(F.col("label") == VENTRICULAR, F.lit(False))
    order = Window.partitionBy("record_name", "hour").orderBy("pos", "line_no")
    ahead = lambda k: F.lead("ventricular", k).over(order)
    placed = stage(beats.select("record_name", "line_no", "pos", "label", is_ventricular.alias("ventricular"),
                                F.floor(F.col("pos") / HOUR).cast("long").alias("hour"))
                   .withColumn("_pos0", F.lag("pos").over(order)).withColumn("_last", F.lag("ventricular").over(order))
                   .withColumn("_next1", ahead(1)).withColumn("_next2", ahead(2)), "rhythm-beats")

    # Beats that the hour itself does not show are taken from its neighbours, null where the record ends.
    after = lambda k: F.get("after", F.lit(k))
    next1 = F.coalesce("_next1", after(0))
    next2 = F.when(F.col("_next1").isNull(), after(1)).otherwise(F.coalesce("_next2", after(0)))
    interval = F.col("pos") - F.coalesce("_pos0", "before.pos")
    begins = F.col("ventricular") & ~F.coalesce("_last", "before.ventricular", F.lit(False)) & next1 & next2

    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    bpm: Column = F.when(F.col("_total") > 0, 60.0 * SAMPLES_PER_SECOND * F.col("_intervals") / F.col("_total"))
    return (placed.join(_neighbours_of_hours(placed), ["record_name", "hour"])
            .withColumn("_interval", interval)
            .groupBy("record_name", "hour")
            .agg(F.count("*").alias("beats"), count(F.col("label") == SUPRAVENTRICULAR).alias("supraventricular"),
                 count(F.col("ventricular")).alias("ventricular"), F.count("_interval").alias("_intervals"),
                 F.sum("_interval").alias("_total"), F.max("_interval").alias("_longest"), count(begins).alias("ventricular_runs"))
            .select("record_name", "hour", "beats", "supraventricular", "ventricular", bpm.alias("mean_bpm"),
                    (F.col("_longest") / SAMPLES_PER_SECOND).alias("longest_pause_seconds"), "ventricular_runs"))


#: White space around a mark's text; some files end their lines with a carriage return.
_BLANKS = " \t\r\n\f\v"


def rhythm_marks(records: DataFrame) -> DataFrame:
    """``(record_name, line_no, pos, rhythm)`` of the annotation lines that announce a rhythm, such as ``(AFIB``.

    ``records`` are parsed annotation lines with their ``line``.  The rhythm is what
    follows the line's first tab; a text without an opening bracket is a note.
    """
    tab = F.locate("\t", F.col("line"))
    text = F.btrim(F.substring(F.col("line"), tab + 1, F.length("line")), F.lit(_BLANKS))
    return (records.filter(F.col("valid") & (F.col("symbol") == "+") & (tab > 0))
            .select("record_name", "line_no", "pos", text.alias("rhythm")).filter(F.col("rhythm").startswith("(")))


def _nearest_other(rows: DataFrame, value: str, order: list[str], out: str, later: bool = False, own: bool = False) -> DataFrame:
    """Add ``out``: the closest value before each row of its record (or after it, if ``later``), skipping nulls.

    With ``own`` the row's own value comes first.  Rows are ordered within their
    ``hour``; one row per hour carries values across hours.
    """
    key = F.struct(*order)
    edge = (F.min_by if later else F.max_by)(F.col(value), F.when(F.col(value).isNotNull(), key))
    direction = (lambda c: F.col(c).desc()) if later else (lambda c: F.col(c).asc())
    hours = Window.partitionBy("record_name").orderBy(direction("hour")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("record_name", "hour").agg(edge.alias("_edge"))
               .select("record_name", "hour", F.last("_edge", ignorenulls=True).over(hours).alias("_carried")))
    within = (Window.partitionBy("record_name", "hour").orderBy(*[direction(c) for c in order])
              .rowsBetween(Window.unboundedPreceding, 0 if own else -1))
    return (rows.join(carried, ["record_name", "hour"])
            .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(within), "_carried")).drop("_carried"))


def rhythm_episodes(marks: DataFrame, beats: DataFrame, lengths: DataFrame) -> DataFrame:
    """Stretches of one rhythm with their beats: one row per record and ``start_pos``.

    ``marks`` are :func:`rhythm_marks`, ``beats`` are :func:`all_beats`, and ``lengths``
    holds the samples ``n`` of each record that has a signal.  Of marks at one position
    the last line counts, marks past the signal do not, and a repeated mark goes on with
    its episode.  The last episode ends with the signal; without one its ``end_pos`` is
    null and it holds all beats to come.
    """
    lengths = small_side(lengths.select("record_name", "n"), "rhythm-lengths")
    hour = F.floor(F.col("pos") / HOUR).cast("long")
    placed = stage(marks.join(lengths, "record_name", "left").filter("n is null or pos < n")
                   .groupBy("record_name", "n", "pos").agg(F.max(F.struct("line_no", "rhythm"))["rhythm"].alias("rhythm"))
                   .withColumn("hour", hour), "rhythm-marks")
    changes = stage(_nearest_other(placed, "rhythm", ["pos"], "previous")
                    .filter(~F.col("rhythm").eqNullSafe(F.col("previous"))).drop("previous"), "rhythm-changes")
    episodes = (_nearest_other(changes, "pos", ["pos"], "next", later=True)
                .select("record_name", F.col("pos").alias("start_pos"), F.coalesce("next", "n").alias("end_pos"), "rhythm"))

    # Starts sort before beats at the same position, so each beat finds the episode that holds it.
    starts = changes.select("record_name", "hour", "pos", F.lit(0).alias("is_beat"), F.col("pos").alias("start"), F.lit(None).cast("int").alias("label"))
    events = (beats.join(lengths, "record_name", "left").filter("n is null or pos < n")
              .select("record_name", hour.alias("hour"), "pos", F.lit(1).alias("is_beat"), F.lit(None).cast("long").alias("start"), "label"))
    held = (_nearest_other(stage(starts.unionByName(events), "rhythm-events"), "start", ["pos", "is_beat"], "start_pos", own=True)
            .filter("is_beat = 1 and start_pos is not null").groupBy("record_name", "start_pos")
            .agg(F.count("*").alias("beats"), F.count_if(F.coalesce(F.col("label") == VENTRICULAR, F.lit(False))).alias("ventricular"),
                 (F.max("pos") - F.min("pos")).alias("_span")))
    none = F.lit(0).cast("long")
    bpm = F.when(F.col("_span") > 0, 60.0 * SAMPLES_PER_SECOND * (F.col("beats") - 1) / F.col("_span"))
    return (episodes.join(held, ["record_name", "start_pos"], "left")
            .select("record_name", "start_pos", "end_pos", "rhythm", F.coalesce("beats", none).alias("beats"),
                    F.coalesce("ventricular", none).alias("ventricular"), bpm.alias("mean_bpm")))


def rhythm_shares(episodes: DataFrame, lengths: DataFrame) -> DataFrame:
    """Each rhythm's ``samples`` and its ``share`` of the time that episodes cover, per record with a signal."""
    signals = small_side(lengths.filter("n is not null").select("record_name"), "rhythm-signals")
    per_rhythm = (episodes.join(signals, "record_name", "left_semi").groupBy("record_name", "rhythm")
                  .agg(F.sum(F.col("end_pos") - F.col("start_pos")).alias("samples")))
    return per_rhythm.withColumn("share", F.col("samples") / F.sum("samples").over(Window.partitionBy("record_name")))
