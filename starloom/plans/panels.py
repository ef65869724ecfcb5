"""Publish dashboard data as one relation per panel, independent of the front end."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.analytics.dashboard import (
    get_default_login,
    build_drilldown,
    build_gap_histogram,
    compute_headline_metrics,
    build_leaderboard,
    login_choices,
)
from starloom.models.catalog import sort_for_serving
from starloom.plans.building import CurrentTables
from starloom.session import run_concurrently
from starloom.sources.warehouse import Warehouse


def publish_panels(
    tables: CurrentTables, target: Warehouse, login: str | None = None
) -> dict[str, DataFrame]:
    """Build each panel from ``tables``, register it as the temp view ``dashboard_NAME`` and return all by name.

    Repo panels are simple views of published tables, so they are not stored again. User panels are written to
    ``target``. The drill-down shows ``login``, which defaults to the first login choice.
    """
    facts = tables.read("star_facts")
    activity = tables.read("user_activity", repeatedly=True)
    user_panels = {
        "headline": lambda: compute_headline_metrics(facts, activity),
        "gap_histogram": lambda: build_gap_histogram(activity),
        "leaderboard": lambda: build_leaderboard(activity),
        "login_choices": lambda: login_choices(activity),
        "drilldown": lambda: build_drilldown(
            facts, activity, get_default_login(activity) if login is None else login
        ),
    }

    def publish_panel(name: str) -> DataFrame:
        return target.publish(name, user_panels[name]())

    overlap = sort_for_serving("audience_overlap", tables.read("audience_overlap"))
    panels = run_concurrently(
        target.spark, {name: partial(publish_panel, name) for name in user_panels}
    ) | {
        "repo_totals": sort_for_serving(
            "stars_per_repo", tables.read("stars_per_repo")
        ),
        "cumulative_stars": tables.read("stars_over_time").select(
            "repo", "starred_date", "cumulative_stars"
        ),
        "overlap": overlap.selectExpr(
            "*", "CAST(repos_starred_count AS string) AS label"
        ),
    }
    for name, df in panels.items():
        df.createOrReplaceTempView(f"dashboard_{name}")
    return panels
