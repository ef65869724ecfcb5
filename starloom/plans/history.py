"""Track each star's validity periods (SCD Type 2), which a full refresh would lose."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit, row_number, zeroifnull

from starloom.models.snapshots import RUN_ORDER, snapshots_for_runs, successful_runs
from starloom.models.stars import distinct_user_repo_pairs
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialized
from starloom.sources.tables import StoredTable
from starloom.sources.warehouse import TableSpec, Warehouse

STAR_HISTORY = TableSpec(
    "star_history",
    "repo string, user_id bigint, version int, valid_from timestamp, valid_to timestamp",
    key=("repo", "user_id", "version"),
)
REGISTERED_RUNS = TableSpec(
    "star_history_runs", "repo string, run_id bigint, started_at timestamp, batch int"
)


def update_history(
    warehouse: Warehouse,
    initial_stars: DataFrame,
    runs: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Merge new successful runs, which may arrive out of order, and return the full history.

    New runs are first registered as a numbered batch, and the history write is tagged with that number. This makes
    the merge idempotent: a resubmitted run is merged once, and an interrupted batch is completed on the next call.
    A late-arriving run (older than one already merged) triggers a rebuild of its repo, which requires
    ``snapshots`` to still contain all of that repo's runs.
    """
    history = warehouse.table(STAR_HISTORY).start_with(
        lambda: _initial_history(initial_stars)
    )
    registered_runs = warehouse.table(REGISTERED_RUNS)
    last_batch_id = int(registered_runs.last_tag() or 0)
    if last_batch_id:
        _merge_batch(history, registered_runs, snapshots, last_batch_id)

    new_runs = successful_runs(runs).join(registered_runs.read(), "run_id", "left_anti")
    registered_runs.append(
        new_runs.withColumn("batch", lit(last_batch_id + 1)), tag=str(last_batch_id + 1)
    )
    _merge_batch(history, registered_runs, snapshots, last_batch_id + 1)
    return history.read()


def changed_periods(
    history: DataFrame, new_runs: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the history rows that ``new_runs`` close or insert.

    Uses gaps and islands: a repo's new runs are numbered as listings 1, 2 and so on, and its open periods count
    as listing 0. Each sequence of consecutive listings that contain the user is one period.
    """
    listings = new_runs.withColumn(
        "listing", row_number().over(Window.partitionBy("repo").orderBy(*RUN_ORDER))
    )
    snapshot_stars = snapshots_for_runs(
        snapshots.filter("user_id IS NOT NULL"), listings
    ).select("repo", "user_id", "listing", col("started_at").alias("valid_from"))
    # Closed periods are included as listing -1 only to supply their version numbers.
    existing_periods = lookup(
        history, new_runs.select("repo").distinct(), "repo", "left_semi"
    ).selectExpr(
        "repo",
        "user_id",
        "IF(valid_to IS NULL, 0, -1) AS listing",
        "valid_from",
        "version AS stored_version",
    )

    listing_window = Window.partitionBy("repo", "user_id").orderBy("listing")
    is_period_start = (col("listing") > 0) & (
        lag("listing", default=-1).over(listing_window) < col("listing") - 1
    )
    version = zeroifnull(F.max("stored_version").over(listing_window)) + count_if(
        "begins"
    ).over(listing_window)
    periods = (
        existing_periods.unionByName(
            snapshot_stars.distinct(), allowMissingColumns=True
        )
        .withColumn("begins", is_period_start)
        .withColumn("version", version.cast("int"))
        .filter("listing >= 0")
        .groupBy("repo", "user_id", "version")
        .agg(
            expr("min_by(valid_from, listing) AS valid_from"),
            expr("bool_or(begins) AS is_new"),
            expr("max(listing) + 1 AS ending_listing"),
        )
    )
    end_times = listings.selectExpr(
        "repo", "listing AS ending_listing", "started_at AS valid_to"
    )
    return (
        lookup(periods, end_times, ["repo", "ending_listing"], "left")
        .filter("is_new OR valid_to IS NOT NULL")
        .select("repo", "user_id", "version", "valid_from", "valid_to")
    )


def _initial_history(stars: DataFrame) -> DataFrame:
    return distinct_user_repo_pairs(stars).selectExpr(
        "repo",
        "user_id",
        "1 AS version",
        "CAST(NULL AS timestamp) AS valid_from",
        "CAST(NULL AS timestamp) AS valid_to",
    )


def _merge_batch(
    history: StoredTable,
    registered_runs: StoredTable,
    snapshots: DataFrame,
    batch_id: int,
) -> None:
    if history.last_tag() == str(batch_id):
        return
    runs = registered_runs.read()
    existing_periods = history.read()
    sort_key = f"struct({', '.join(RUN_ORDER)})"
    is_late = f"min({sort_key}) FILTER (WHERE batch = {batch_id}) < max({sort_key}) FILTER (WHERE batch < {batch_id})"
    with materialized(
        runs.groupBy("repo").agg(expr(f"{is_late} AS rebuilt")).filter("rebuilt")
    ) as repos_to_rebuild:
        runs_to_merge = (
            runs.join(repos_to_rebuild, "repo", "left")
            .filter(f"rebuilt OR batch = {batch_id}")
            .drop("rebuilt")
        )
        # Reset rebuilt repos to their initial periods. Adding a listing never merges two periods, so every
        # existing version for those repos is overwritten.
        base_history = (
            lookup(existing_periods, repos_to_rebuild, "repo", "left")
            .filter("rebuilt IS NULL OR valid_from IS NULL")
            .withColumn("valid_to", expr("IF(rebuilt, NULL, valid_to)"))
        )
        history.upsert(
            changed_periods(base_history, runs_to_merge, snapshots), tag=str(batch_id)
        )
