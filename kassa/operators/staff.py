"""Staff on duty for store-days, by matching POS store names to rota labels.

Rota labels are short or upper-case forms of POS names. A store's candidates are its own
trimmed upper-cased name plus its rota aliases. Exact matches win; only where a store-day has
none, labels that contain a candidate or are contained in one count.

Both tiers are equi-joins: the substring tier explodes every substring of the (short) labels
and candidates and joins on equality, so no pairs of schedule rows and store-days are formed
beyond those that match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.periods import date_range_filter
from kassa.functions.text import strip_ws, substrings
from kassa.sources.rota import latest_downloads, unpivot_rota

BLANK_SHIFTS = ("", "nan", "-")
NO_STAFF = "Unscheduled"
EMPTY_SCHEDULE = "—"


def schedule_with_fallback(rows: DataFrame, date_from, date_to, use_snapshots: bool = True,
                           stored: DataFrame | None = None) -> DataFrame:
    """Snapshot rows in range; if there are none at all, the latest downloads' rows in range.

    Snapshots are those of the ``stored`` schedule table, or without it every download in ``rows``.
    """
    rng = date_range_filter(F.col("date"), date_from, date_to)
    cols = ["date", "store", "shift", "employee"]
    fallback = unpivot_rota(latest_downloads(rows)).filter(rng).select(*cols)
    if not use_snapshots:
        return fallback
    snapshots = unpivot_rota(rows) if stored is None else stored
    any_snapshot = snapshots.limit(1).select(F.lit(1).alias("_any"))
    used_fallback = fallback.join(any_snapshot, how="left_anti")
    return snapshots.filter(rng).select(*cols).unionByName(used_fallback)


def _norm(col):
    return F.upper(strip_ws(col))


def store_candidates(store_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """(store_name, cand): the store's own normalised name and its rota aliases."""
    own = store_names.select("store_name", _norm(F.col("store_name")).alias("cand"))
    rota = aliases.filter(F.col("kind") == "rota").select(
        _norm(F.col("store")).alias("_s"), _norm(F.col("alias")).alias("cand"))
    extra = store_names.join(rota, _norm(F.col("store_name")) == F.col("_s")).select("store_name", "cand")
    return own.unionByName(extra).distinct()


def label_matches(cands: DataFrame, labels: DataFrame) -> DataFrame:
    """(store_name, label, tier): tier 1 exact, tier 2 substring either way; best tier per pair."""
    exact = cands.join(labels, F.col("cand") == F.col("label")).select("store_name", "label", F.lit(1).alias("tier"))
    label_subs = labels.select("label", F.explode(substrings(F.col("label"))).alias("sub")).distinct()
    in_label = cands.join(label_subs, F.col("cand") == F.col("sub")).select(
        "store_name", "label", F.lit(2).alias("tier"))
    cand_subs = cands.select("store_name", F.explode(substrings(F.col("cand"))).alias("sub")).distinct()
    in_cand = cand_subs.join(labels, F.col("sub") == F.col("label")).select(
        "store_name", "label", F.lit(2).alias("tier"))
    return exact.unionByName(in_label).unionByName(in_cand).groupBy("store_name", "label").agg(
        F.min("tier").alias("tier"))


def on_duty(days: DataFrame, schedule: DataFrame, aliases: DataFrame) -> DataFrame:
    """The rota rows that belong to each distinct (store_name, date) of ``days``, with trimmed ``employee`` and ``shift``."""
    keys = days.select("store_name", "date").distinct()
    sched = schedule.select(
        "date", _norm(F.col("store")).alias("label"), strip_ws(F.col("shift")).alias("shift"), strip_ws(F.col("employee")).alias("employee"),
        "ordinal", "snapshot_date", "sheet_id", "row_no")
    labels = sched.select("label").distinct()
    names = keys.select("store_name").distinct()
    matches = label_matches(store_candidates(names, aliases.select("alias", "store", "kind")), labels)
    hits = keys.join(matches, "store_name").join(sched, ["label", "date"])
    best = Window.partitionBy("store_name", "date")
    hits = hits.withColumn("_best", F.min("tier").over(best)).filter(F.col("tier") == F.col("_best"))
    return hits.filter((F.col("employee") != "") & (F.lower("employee") != "nan"))


def staff_for_days(days: DataFrame, schedule: DataFrame, aliases: DataFrame) -> DataFrame:
    """``staff`` for each distinct (store_name, date) of ``days``.

    ``schedule`` holds unpivoted rota rows (date, store, shift, employee, ordinal, snapshot_date,
    sheet_id, row_no). Entries are 'employee (shift)' (or just the employee when the shift is
    blank), distinct, in rota order, joined by ', '. A day with no entry is 'Unscheduled'; with
    an empty schedule every day is '—'.
    """
    keys = days.select("store_name", "date").distinct()
    emp, shift = F.col("employee"), F.col("shift")
    entry = F.when(shift.isNull() | F.lower(shift).isin(*BLANK_SHIFTS), emp).otherwise(
        F.concat(emp, F.lit(" ("), shift, F.lit(")")))
    hits = on_duty(days, schedule, aliases).withColumn("entry", entry)
    rank = F.struct("ordinal", "snapshot_date", "sheet_id", "row_no")
    firsts = hits.groupBy("store_name", "date", "entry").agg(F.min(rank).alias("_rank"))
    listed = firsts.groupBy("store_name", "date").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col("entry")))),
                                 lambda x: x["entry"]), ", ").alias("_staff"))
    empty = schedule.limit(1).agg(F.count(F.lit(1)).alias("_n"))
    out = keys.join(listed, ["store_name", "date"], "left").crossJoin(empty)
    staff = F.when(F.col("_n") == 0, F.lit(EMPTY_SCHEDULE)).otherwise(F.coalesce(F.col("_staff"), F.lit(NO_STAFF)))
    return out.select("store_name", "date", staff.alias("staff"))


def attach_staff(findings: DataFrame, schedule: DataFrame, aliases: DataFrame, store_col: str = "store",
                 date_col: str = "date", days: DataFrame | None = None) -> DataFrame:
    """Add ``staff`` to rows keyed by a store and a date.

    ``days`` (store_name, date) may list a superset of the findings' keys, e.g. every store-day
    of the week; then the findings themselves are computed only once, in the final join.
    """
    if days is None:
        days = findings.select(F.col(store_col).alias("store_name"), F.col(date_col).alias("date"))
    staff = staff_for_days(days, schedule, aliases).withColumnRenamed("store_name", store_col).withColumnRenamed(
        "date", date_col)
    return findings.join(staff, [store_col, date_col], "left")


def staff_on_duty(lines: DataFrame, rows: DataFrame, aliases: DataFrame, date_from, date_to) -> DataFrame:
    """Every (store_name, date) with a line in range, with the staff on its rota."""
    days = lines.filter(date_range_filter(F.col("date"), date_from, date_to)).select("store_name", "date")
    return staff_for_days(days, unpivot_rota(rows), aliases)
